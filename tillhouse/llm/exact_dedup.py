"""Exact deduplication with multi-stage blocking, using only DataFrame operations.

Texts are grouped by length, then by prefix hash. Only texts that share both blocking keys are normalised
and hashed in full. Each stage aggregates before the shuffle, so large duplicate groups do not cause skew.

Texts are duplicates if they are identical after lowercasing A-Z, or case-sensitively when ``fold_case`` is
False; null is treated as empty. Exactly one row is kept per group: the one with the largest ``doc_id``, with
null ids ranked lowest and ties broken arbitrarily. Texts are compared in full regardless of length, and empty
input gives empty output. Other columns pass through unless replaced by a result column with the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    PASSTHROUGH_COLUMN,
    digest,
    fold_ascii_case,
    unpack_columns,
    text_or_empty,
    pack_columns,
)
from tillhouse.llm.selection import (
    MAY_MATCH,
    mark_possible_matches,
    split_possible_matches,
)
from tillhouse.operators.repeats import keep_first
from tillhouse.sources.scratch import materialize

PREFIX_LENGTH = 128


def find_exact_duplicates(
    documents: DataFrame, *, fold_case: bool = True, prefix_length: int = PREFIX_LENGTH
) -> DataFrame:
    """Return all rows without ``text``, adding ``keep_id`` (the group's retained id), ``group_size`` and ``kept``."""
    keyed = _with_blocking_keys(
        documents, pack_columns(documents, "text"), fold_case, prefix_length
    )
    flagged = mark_possible_matches(
        keyed, _find_candidate_groups(keyed), "length", "prefix"
    )
    full_hash = F.when(
        F.col(MAY_MATCH), digest(_normalise_text(F.col("text"), fold_case))
    )
    rank = F.struct(
        f"{PASSTHROUGH_COLUMN}.doc_id", F.monotonically_increasing_id().alias("serial")
    )
    hashed = materialize(
        flagged.select(
            PASSTHROUGH_COLUMN, full_hash.alias("digest"), rank.alias("rank")
        ),
        "text-digests",
    )

    candidates = hashed.filter(F.col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.max("rank").alias("keeper"), F.count("*").alias("copies")
    )
    unique_rows = hashed.filter(F.col("digest").isNull()).withColumns(
        {"keeper": F.col("rank"), "copies": F.lit(1)}
    )
    annotated = candidates.join(
        materialize(groups, "copy-groups"), "digest"
    ).unionByName(unique_rows)
    return unpack_columns(
        annotated,
        {
            "keep_id": F.col("keeper.doc_id"),
            "group_size": F.col("copies"),
            "kept": F.col("keeper") == F.col("rank"),
        },
    )


def drop_exact_duplicates(
    documents: DataFrame, *, fold_case: bool = True, prefix_length: int = PREFIX_LENGTH
) -> DataFrame:
    """Deduplicate by text, leaving retained rows unchanged. Only candidates are shuffled, one per text per task."""
    keyed = _with_blocking_keys(
        documents, pack_columns(documents), fold_case, prefix_length
    )
    candidates, unique_rows = split_possible_matches(
        keyed, _find_candidate_groups(keyed), "length", "prefix"
    )
    hashed = candidates.select(
        PASSTHROUGH_COLUMN,
        digest(_normalise_text(F.col("text"), fold_case)).alias("digest"),
    )
    deduplicated = keep_first(
        hashed, ["digest"], [F.desc(f"{PASSTHROUGH_COLUMN}.doc_id")]
    )
    return unpack_columns(
        unique_rows.select(PASSTHROUGH_COLUMN).union(
            deduplicated.select(PASSTHROUGH_COLUMN)
        )
    )


def _normalise_text(text: Column, fold_case: bool) -> Column:
    return fold_ascii_case(text) if fold_case else text


def _with_blocking_keys(
    documents: DataFrame, passthrough: Column, fold_case: bool, prefix_length: int
) -> DataFrame:
    text = text_or_empty()
    prefix_hash = F.xxhash64(
        _normalise_text(F.substring(text, 1, prefix_length), fold_case)
    )
    return documents.select(
        passthrough,
        text.alias("text"),
        F.octet_length(text).alias("length"),
        prefix_hash.alias("prefix"),
    )


def _find_candidate_groups(df: DataFrame) -> DataFrame:
    """Return the (length, prefix hash) pairs shared by multiple rows. Both keys are computed in a single scan."""
    keys = materialize(df.select("length", "prefix"), "text-keys")
    same_length, _ = split_possible_matches(
        keys, _find_duplicate_keys(keys, "length"), "length"
    )
    return materialize(
        _find_duplicate_keys(same_length, "length", "prefix"), "surviving-groups"
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter(F.col("count") > 1).drop("count")
