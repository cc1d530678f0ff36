"""Finding and redacting credentials.

Three fixed patterns find assigned values, access key ids and long hexadecimal strings. Passwords have no
such form, so a value that stands in a credential context ("pwd: ...", "the password is ...", a URL's user
part) is judged by what guessing it would cost. Ordinary words and placeholders are cheap and stay; a value
that is expensive to guess is a "password" span. What a word costs is learned from the whole corpus.

Spans count code points, exclude their end, and are ordered by start and then by kind. Those of different
kinds may overlap. A null or empty text has none, and long texts and values are scanned whole. Every row comes
back, repeated ones too, and no rows give no rows. Other columns pass through, but ``secrets`` is replaced.

From ``start`` on, a span is the secret alone. From ``match_start`` on, an assignment also includes its name.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrow_text import Pieces, map_texts, slices
from tillhouse.llm.columns import whole_text
from tillhouse.llm.guess_cost import LONGEST_WORD, SHORTEST_WORD, cheapest_parts
from tillhouse.sources.scratch import materialize_measuring

# By kind, the pattern whose last group is the secret, and that group's least length.
FIXED_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]{16,})"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
KINDS = (*FIXED_PATTERNS, "password")
REDACTED = "[SECRET]"

_CREDENTIAL = r"pass(?:word|wd|wort|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret)[_ -]?key"
# In a sentence such as "the secret is patience", a plain word is no value, however rare it is.
_PLAIN_WORD = r"[^\W\d_](?-i:[^\W\d_A-Z])*+[.,;:!?)]*+(?!\S)"
_CONTEXTS = re.compile(
    rf"""(?: (?:{_CREDENTIAL}) (?:["']|[ ]is|[ ]was)? [ \t]*+ (?:=>|:=|[:=]) | --(?:{_CREDENTIAL})[ ]
           | (?: (?:{_CREDENTIAL})[ ](?:is|was) | \bbearer )[ ] (?!{_PLAIN_WORD}) ) [ \t]*+
         (?: "([^"\n]++)" | '([^'\n]++)' | ["']?([^\s"']*[^\s"'.,;:)]) )
       | ://[^\s:/@]++:([^\s/@]++)@""",
    re.IGNORECASE | re.VERBOSE,
)
# Only a text that matches this can hold a secret. Arrow tests it many times faster than Python could.
_ANY_SIGN = rf"""(?i:{_CREDENTIAL}|bearer )|://[^/@]+@|AKIA|[0-9a-f]{{24}}"""
# A variable, a template's gap or an earlier redaction stands where the value would.
_STAND_IN = re.compile(r"\$[A-Z_]+$|\$?\{.*\}|<.*>|\[.*\]|%\w+%$|[\w.]+[(\[]$")

# Words of examples, forms and error messages, which any corpus may lack.
_PLACEHOLDER_WORDS = (
    "admin api change changeme default dummy empty example expired false here hidden incorrect invalid key missing "
    "none null optional password placeholder redacted required sample secret string test token true undefined your"
).split()
_PLACEHOLDER_COST = 1.0

_SPANS = "array<struct<kind: string, start: int, end: int, match_start: int, guess_cost: double, patterns: array<string>>>"
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "match_start": pa.int32(),
        "guess_cost": pa.float64(),
        "patterns": pa.list_(pa.string()),
    }
)


class Span(NamedTuple):
    """A secret. One in a credential context has the log10 of its guesses and the patterns it is made of."""

    kind: str
    start: int
    end: int
    match_start: int
    guess_cost: float | None = None
    patterns: list[str] | None = None


@dataclass(frozen=True)
class Scanner:
    """What guessing each word costs, and the cost from which a value is a password; both as log10 of guesses."""

    word_costs: Mapping[str, float]
    min_cost: float

    def spans(self, text: str) -> list[Span]:
        found = [
            (
                self._rated(kind, text, *span, match.start())
                if kind == "assign"
                else Span(kind, *span, match.start())
            )
            for kind, (pattern, least) in FIXED_PATTERNS.items()
            for match in pattern.finditer(text)
            if (span := match.span(pattern.groups))[1] - span[0] >= least
        ]
        covered = bytearray(len(text))
        for span in found:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        for match in _CONTEXTS.finditer(text):
            start, end = match.span(match.lastindex)
            if 0 in covered[start:end] and not _STAND_IN.match(text[start:end]):
                if (
                    span := self._rated("password", text, start, end, start)
                ).guess_cost >= self.min_cost:
                    found.append(span)
        return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))

    def _rated(
        self, kind: str, text: str, start: int, end: int, match_start: int
    ) -> Span:
        parts = cheapest_parts(text[start:end], self.word_costs)
        return Span(
            kind,
            start,
            end,
            match_start,
            sum(part.cost for part in parts),
            [part.pattern for part in parts],
        )


def learn_scanner(documents: DataFrame, min_guesses: int = 1_000_000) -> Scanner:
    """A scanner for which a word takes as many guesses as the corpus has words for each use of it.

    A word rarer than one in ``min_guesses`` cannot make a value cheap, so leaving it out changes no verdict. Fewer
    than ``min_guesses`` words are commoner than that, which bounds what is collected and sent to the tasks.
    """
    texts = documents.select(F.make_valid_utf8(whole_text()))
    counts = (
        texts.mapInArrow(_count_words, "word string, uses bigint")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    counts, total = materialize_measuring(
        counts, "word-counts", F.coalesce(F.sum("uses"), F.lit(0))
    )
    is_common = F.col("uses") > max(total / min_guesses, 1)
    common = (
        counts.filter(is_common & F.length("word").between(SHORTEST_WORD, LONGEST_WORD))
        .toArrow()
        .to_pydict()
    )
    costs = {
        word: math.log10(total / uses)
        for word, uses in zip(common["word"], common["uses"], strict=True)
    }
    return Scanner(
        costs | dict.fromkeys(_PLACEHOLDER_WORDS, _PLACEHOLDER_COST),
        math.log10(min_guesses),
    )


def find_secrets(documents: DataFrame, scanner: Scanner) -> DataFrame:
    """Every row with ``secrets``, an array of (kind, start, end, match_start, guess_cost, patterns)."""

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text) if text else [] for text in _suspects(texts)],
            pa.list_(_SPAN),
        )

    return documents.withColumn("secrets", map_texts(scan, _SPANS))


def redact_secrets(
    documents: DataFrame, scanner: Scanner, replacement: str = REDACTED
) -> DataFrame:
    """Every row with each secret, or run of overlapping secrets, replaced. Other texts stay as they are, even null."""

    def redact(text: str) -> str | None:
        kept, position = [], 0
        for span in scanner.spans(text):
            if span.start >= position:
                kept.append(text[position : span.start])
            position = max(position, span.end)
        return replacement.join([*kept, text[position:]]) if kept else None

    def changed(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and redact(text) for text in _suspects(texts)], pa.string()
        )

    return documents.withColumn(
        "text", F.coalesce(map_texts(changed, "string"), "text")
    )


def _suspects(texts: pa.Array) -> list[str | None]:
    """The texts, with None in place of those that cannot hold a secret."""
    has_sign = np.asarray(pc.match_substring_regex(texts, _ANY_SIGN))
    return [
        text.as_py() if suspect else None
        for text, suspect in zip(texts, has_sign, strict=True)
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of the words of letters. Credentials are left out, or a much copied one would become a word."""
    for batch in batches:
        for texts in slices(batch[0], 8 << 20):
            cleared = pa.array(
                [text and _CONTEXTS.sub(" ", text) for text in _suspects(texts)],
                texts.type,
            )
            pieces = Pieces.words(pc.coalesce(cleared, texts))
            words = pc.utf8_trim(pieces.distinct, string.punctuation)
            uses = np.bincount(pieces.codes, minlength=len(words))
            yield pa.record_batch({"word": words, "uses": uses}).filter(
                pc.utf8_is_alpha(words)
            )
