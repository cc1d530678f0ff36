"""Select a small subset of a large, wide DataFrame without shuffling the remaining rows.

The Bloom filter is built from plain DataFrame operations as a table of at most ``BLOOM_FILTER_WORDS`` 64-bit
words, which bounds its broadcast size. More keys only pass more false positives to the exact match that follows.
The default size suits up to ten million keys; for more, raise the session config ``BLOOM_FILTER_WORDS_KEY``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS_KEY = "tillhouse.llm.sieveWords"
BLOOM_FILTER_WORDS = 1 << 20

MAY_MATCH = "_may_match"

_SAMPLE_STEPS = 1 << 50


def mark_possible_matches(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Add a ``MAY_MATCH`` flag that is true for all rows with keys in ``lookup_df``, plus some false positives."""
    num_words = int(
        df.sparkSession.conf.get(BLOOM_FILTER_WORDS_KEY, str(BLOOM_FILTER_WORDS))
    )
    word_index = F.pmod(F.shiftright("_hash", 18), F.lit(num_words))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    hashes = lookup_df.select(F.xxhash64(*keys).alias("_hash"))
    bloom = hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    probed = df.withColumn("_hash", F.xxhash64(*keys)).join(
        F.broadcast(bloom), word_index == F.col("_word"), "left"
    )
    all_bits_set = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.withColumn(MAY_MATCH, all_bits_set).drop("_hash", "_word", "_bits")


def split_possible_matches(
    df: DataFrame, lookup_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``lookup_df`` and rows whose keys definitely are not."""
    marked = mark_possible_matches(df, lookup_df, *keys)
    return marked.filter(MAY_MATCH).drop(MAY_MATCH), marked.filter(
        ~F.col(MAY_MATCH)
    ).drop(MAY_MATCH)


def left_join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Left join with a Bloom prefilter, scanning ``df`` twice so that only possible matches are shuffled."""
    candidates, unmatched = split_possible_matches(df, lookup_df, key)
    return candidates.join(lookup_df, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes. The sample is independent of partitioning."""
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_SAMPLE_STEPS))
    # Prefilter so that each task does not emit its own ``max_rows`` rows to the global limit.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < fraction * _SAMPLE_STEPS).orderBy(key_hash).limit(max_rows)
    )
