"""Plan training batches that minimise padding for a given number of length buckets.

Documents longer than the context window are split into multiple sequences, so no tokens are lost and the
length histogram has at most ``max_length`` entries. Bucket boundaries are chosen by dynamic programming over
that histogram. Within each bucket, a distributed sort puts sequences in a deterministic pseudo-random order
before they are assigned to batches, so bucket sizes can be arbitrarily skewed.

Null and empty texts have no tokens, and empty input produces no batches. Null ids are preserved, and other
columns pass through unless an output column has the same name.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    PASSTHROUGH_COLUMN,
    unpack_columns,
    text_or_empty,
    pack_columns,
)
from tillhouse.operators.ordered import number_rows
from tillhouse.sources.scratch import materialize


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+"))


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` ascending bucket upper bounds that minimise total padding.

    ``histogram`` maps each length to its sequence count. Ties resolve to the lower boundary.
    """
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    buckets = min(buckets, len(lengths))
    # costs[k, j] is the minimum padded size of the j shortest lengths in k buckets; the last starts at splits[k, j].
    costs = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    costs[0, 0], splits = 0, np.zeros_like(costs)
    for end, length in enumerate(lengths, 1):
        candidate_costs = costs[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        costs[1:, end], splits[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    boundaries, end = [], len(lengths)
    for remaining_buckets in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = splits[remaining_buckets, end]
    return boundaries[::-1]


def plan_batches(
    documents: DataFrame,
    length: Column | None = None,
    *,
    buckets: int = 16,
    max_length: int = 2048,
    token_budget: int = 32768,
) -> DataFrame:
    """Return one row per sequence with its batch assignment and all document columns except ``text``.

    ``length`` is the document's token count and defaults to ``word_count``. Each sequence covers ``n_tokens``
    tokens from ``token_start``, is padded to the ``padded_length`` of its ``bucket``, and is row ``batch_row`` of
    batch ``batch_id``. All indices are zero-based. A batch holds as many padded sequences as fit in
    ``token_budget``; only the last batch in a bucket may be partial. A document with a null or non-positive
    length yields one row with zero tokens and a null assignment. Duplicate rows are packed separately.
    """
    if buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError(
            "there must be a bucket, and a sequence of max_length must fit into the token budget"
        )
    total_tokens = F.greatest(
        (word_count() if length is None else length).cast("bigint"), F.lit(0)
    )
    lengths_df = materialize(
        documents.select(pack_columns(documents, "text"), total_tokens.alias("total")),
        "lengths",
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    sequences = lengths_df.select("*", F.explode(starts).alias("token_start"))
    sequences = sequences.withColumn(
        "n_tokens", F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    )
    non_empty_df = sequences.filter(F.col("total") > 0)
    empty_df = sequences.filter(F.col("total") == 0)

    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    boundaries = np.array(find_optimal_boundaries(histogram, buckets) or [max_length])
    bucket_sizes = np.zeros_like(boundaries)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    rows_per_batch = token_budget // boundaries
    num_batches = -(-bucket_sizes // rows_per_batch)

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.get(F.lit(values.tolist()), F.col("bucket"))

    bucket = F.size(
        F.filter(
            F.lit(boundaries.tolist()), lambda boundary: boundary < F.col("n_tokens")
        )
    )
    sort_keys = [
        "bucket",
        F.xxhash64(f"{PASSTHROUGH_COLUMN}.doc_id", "token_start", "total"),
        "serial",
    ]
    bucketed_df = non_empty_df.withColumns(
        {"bucket": bucket, "serial": F.monotonically_increasing_id()}
    )
    rank = (
        F.col("number") - 1 - lookup_by_bucket(np.cumsum(bucket_sizes) - bucket_sizes)
    )
    return unpack_columns(
        number_rows(bucketed_df, sort_keys, "number").unionByName(
            empty_df, allowMissingColumns=True
        ),
        {
            "token_start": F.col("token_start"),
            "n_tokens": F.col("n_tokens"),
            "bucket": F.col("bucket"),
            "padded_length": lookup_by_bucket(boundaries),
            "batch_id": lookup_by_bucket(np.cumsum(num_batches) - num_batches)
            + F.floor(rank / lookup_by_bucket(rows_per_batch)),
            "batch_row": (rank % lookup_by_bucket(rows_per_batch)).cast("int"),
        },
    )


def collate_batches(
    plan_df: DataFrame, encoded_df: DataFrame, padding_id: int
) -> DataFrame:
    """Collate a plan into batches of (batch_id, doc_ids, lengths, input_ids), with padded rows in ``input_ids``.

    ``encoded_df`` has one row per ``doc_id``, with an ``ids`` array whose size matches the planned length. Each
    task collects one batch at a time, and the token budget bounds its size.
    """
    sequences = plan_df.select(
        "doc_id", "token_start", "n_tokens", "padded_length", "batch_id", "batch_row"
    )
    sequences = sequences.filter(F.col("batch_id").isNotNull()).join(
        encoded_df.select("doc_id", "ids"), "doc_id"
    )
    start = F.col("token_start").cast("int")
    length = F.col("n_tokens").cast("int")
    padding = F.array_repeat(F.lit(padding_id), F.col("padded_length") - length)
    padded_ids = F.concat(F.slice("ids", start + 1, length), padding)
    rows = F.array_sort(
        F.collect_list(
            F.struct("batch_row", "doc_id", "n_tokens", padded_ids.alias("ids"))
        )
    )
    batches = sequences.groupBy("batch_id").agg(rows.alias("rows"))
    return batches.selectExpr(
        "batch_id",
        "rows.doc_id AS doc_ids",
        "rows.n_tokens AS lengths",
        "rows.ids AS input_ids",
    )
