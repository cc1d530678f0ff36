"""Extract the main text of web pages as the maximum-scoring token subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags negative. Each token kind is weighted by its log-odds of appearing in the
main text of labelled pages, plus the log-odds for its location inside or outside the page's declared article
element. A single linear scan then finds the contiguous run of whole blocks with the highest total score.

Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated
by two newlines. Boilerplate within the region, such as an advert between two paragraphs, is removed. Null pages
and pages with no words outside boilerplate produce an empty string. Ties go to the first region. Each page is
processed in full and independently, so duplicate rows do not affect each other, empty input gives empty output
and extraction needs no shuffle. ``text`` is overwritten; other columns pass through, including nulls.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrow_text import map_texts
from tillhouse.llm.page_segments import Segment, segment_page
from tillhouse.llm.selection import bounded_sample
from tillhouse.sources.scratch import materialize

# Token weights, keyed by token kind and the segment's ``in_article`` flag.
Weights = Mapping[tuple[str, bool | None], float]

BLOCK_SEPARATOR = "\n\n"

# Approximate token frequencies (in the main text, elsewhere) for typical pages, by kind and by location. Observed
# counts are smoothed with these priors so a sample with few pages or layouts does not rule out unseen features.
_KIND_PRIORS = {
    "word": (0.900, 0.45),
    "link_word": (0.030, 0.17),
    "paragraph": (0.030, 0.03),
    "inline": (0.015, 0.04),
    "link": (0.012, 0.12),
    "list": (0.008, 0.09),
    "box": (0.004, 0.07),
    "clutter": (0.001, 0.03),
}
_LOCATION_PRIORS = {"inside": (0.99, 0.05), "outside": (0.01, 0.95)}
_USUAL_TOKENS, _USUAL_PART = 5000, 0.25
_LOCATION_LABELS = {True: "inside", False: "outside"}
_MIN_WEIGHT = 0.001


def label_declared_articles(pages: DataFrame, sample_size: int = 2000) -> DataFrame:
    """Sample up to ``sample_size`` pages and return those that declare an article element, labelled with its text."""

    def extract_article(page: str) -> str | None:
        return (
            _join_segment_text(
                segment for segment in segment_page(page) if segment.in_article
            )
            or None
        )

    main_text = map_texts(
        lambda batch: pa.array(map(extract_article, batch.to_pylist()), pa.string()),
        "string",
        "html",
    )
    sample = bounded_sample(pages.select("html"), sample_size, "html")
    return materialize(
        sample.withColumn("main_text", main_text), "labelled-pages"
    ).dropna()


def fit_weights(labelled: DataFrame) -> Weights:
    """Fit token weights from ``html`` and ground-truth ``main_text``. Rows with nulls are ignored; input may be empty."""

    @F.arrow_udf("array<struct<feature: string, is_main: boolean, tokens: bigint>>")
    def count_tokens(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        entry_type = pa.struct(
            {"feature": pa.string(), "is_main": pa.bool_(), "tokens": pa.int64()}
        )
        return pa.array(
            map(_count_labelled_tokens, pages.to_pylist(), main_texts.to_pylist()),
            pa.list_(entry_type),
        )

    entries = (
        labelled.select("html", "main_text")
        .dropna()
        .select(F.inline_outer(count_tokens("html", "main_text")))
    )
    totals = entries.groupBy("feature", "is_main").agg(F.sum("tokens")).collect()
    counts = Counter({(feature, is_main): count for feature, is_main, count in totals})
    location_log_odds = _compute_log_odds(counts, _LOCATION_PRIORS)
    weights = {}
    for kind, log_odds in _compute_log_odds(counts, _KIND_PRIORS).items():
        sign = 1 if kind.endswith("word") else -1
        for in_article in (None, True, False):
            # Links get no in-article boost because many articles begin or end with a list of links.
            is_neutral = in_article is None or in_article and kind.startswith("link")
            weight = (
                log_odds
                if is_neutral
                else log_odds + location_log_odds[_LOCATION_LABELS[in_article]]
            )
            weights[kind, in_article] = sign * max(sign * weight, _MIN_WEIGHT)
    return weights


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each row's ``html``."""

    def extract_text(page: str) -> str:
        segments = segment_page(page)
        scores = (
            sum(weights[kind, in_article] * count for kind, count in tokens.items())
            for tokens, _, in_article in segments
        )
        return _join_segment_text(segments[find_max_score_region(scores)])

    text = map_texts(
        lambda batch: pa.array(map(extract_text, batch.to_pylist()), pa.string()),
        "string",
        "html",
    )
    return pages.withColumn("text", text)


def find_max_score_region(scores: Iterable[float]) -> slice:
    """Return the slice of the first maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_region, best_sum = slice(0, 0), 0.0
    start, running_sum = 0, 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, index + 1)
            best_sum = running_sum
    return best_region


def _join_segment_text(segments: Iterable[Segment]) -> str:
    return BLOCK_SEPARATOR.join(segment.text for segment in segments if segment.text)


def _count_labelled_tokens(page: str, main_text: str) -> list[tuple[str, bool, int]]:
    """Return (kind or location, is_main, token count) tuples. The main region is the best match for ``main_text``."""
    segments = segment_page(page)
    main_blocks = {
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    }
    region = find_max_score_region(
        len(text) if text in main_blocks else -len(text) for _, text, _ in segments
    )
    counts: Counter[tuple[str, bool]] = Counter()
    for index, (tokens, _, in_article) in enumerate(segments):
        is_main = region.start <= index < region.stop
        counts.update({(kind, is_main): count for kind, count in tokens.items()})
        if in_article is not None:
            counts[_LOCATION_LABELS[in_article], is_main] += sum(tokens.values())
    return [(*key, count) for key, count in counts.items()]


def _compute_log_odds(
    counts: Counter, priors: Mapping[str, tuple[float, float]]
) -> dict[str, float]:
    def estimate_likelihood(feature: str, is_main: bool) -> float:
        prior = priors[feature][not is_main]
        total = sum(counts[name, is_main] for name in priors)
        smoothed = (counts[feature, is_main] + _USUAL_TOKENS * prior) / (
            total + _USUAL_TOKENS
        )
        return _USUAL_PART * prior + (1 - _USUAL_PART) * smoothed

    return {
        feature: math.log(
            estimate_likelihood(feature, True) / estimate_likelihood(feature, False)
        )
        for feature in priors
    }
