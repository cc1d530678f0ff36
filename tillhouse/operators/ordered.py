"""Row numbering and running totals over ordered groups of any size, up to a whole table.

A window function processes each group in a single task. These operators instead range-partition the rows into
similarly sized slices, so a large group spans many slices. Each slice is processed independently and then
adjusted by the aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize

_TABLE = "_table"
_SLICE = "_slice"
_POSITION = "_position"


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive bigint row numbers in the given order, starting at ``after + 1``."""
    sliced = _slice(df, order_by)
    # There is one offset per slice, so the broadcast is bounded by the number of shuffle partitions.
    numbered = sliced.join(F.broadcast(_compute_slice_offsets(sliced)), _SLICE)
    return numbered.select(
        (F.col(_POSITION) + F.col("_shift") + after).alias(name), *df.columns
    )


def number_stored_rows(table: DataFrame, name: str) -> DataFrame:
    """Add 1-based bigint row numbers to an unfiltered Parquet table, in storage order.

    A row's number is its position in its file plus the row count of the preceding files. The rows are neither
    sorted nor copied, and task retries produce the same numbers.
    """
    if not table.inputFiles():
        return table.withColumn(name, F.lit(None).cast("bigint"))
    indexed = table.withColumns(
        {_SLICE: F.col("_metadata.file_path"), _POSITION: F.col("_metadata.row_index")}
    )
    # Materialize the per-file offsets so that Spark has size statistics to decide whether to broadcast them.
    offsets = materialize(
        _compute_slice_offsets(indexed.withColumn(_TABLE, F.lit(0))), "file-shifts"
    )
    return indexed.join(offsets, _SLICE).select(
        *table.columns, (F.col(_POSITION) + F.col("_shift")).alias(name)
    )


def number_new_ids(
    df: DataFrame, ids: DataFrame, known_ids: DataFrame, name: str, after: int = 0
) -> DataFrame:
    """Add a bigint column numbering distinct new ``ids`` in ascending order from ``after + 1``; null for ``known_ids``.

    ``ids`` holds only the integer id column of ``df``. Each block of 64 ids is packed into one bitmap word and only
    the words are sorted, so ``df`` is evaluated once and never sorted or materialized. Sparse ids take one word each.
    """
    (key,) = ids.columns
    word_index = F.shiftright(key, 6).alias("_word")
    bit_index = f"int({key} & 63)"
    mask = F.expr(f"shiftleft(1L, {bit_index})")
    zero = F.lit(0).cast("bigint")
    masks = ids.select(word_index, mask.alias("given"), zero.alias("known")).union(
        known_ids.select(word_index, zero, mask)
    )
    new_bits = F.bit_or("given").bitwiseAND(F.bitwise_not(F.bit_or("known")))
    bitmap = materialize(
        masks.groupBy("_word").agg(new_bits.alias("_bits")), "id-words"
    )
    offsets = materialize(
        with_running_aggregates(
            bitmap, [], ["_word"], sums={"_earlier": F.bit_count("_bits")}
        ),
        "id-counts",
    )
    rank_in_word = F.bit_count(F.expr(f"shiftleft(_bits, 63 - {bit_index})"))
    number = F.when(
        F.col("_bits").bitwiseAND(mask) != 0, F.col("_earlier") + rank_in_word + after
    )
    return (
        df.select("*", word_index)
        .join(offsets, "_word", "left")
        .select(*df.columns, number.alias(name))
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column],
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, or of the whole table if ``keys`` is empty.

    Each expression in ``sums`` is summed over the preceding rows, giving 0 if there are none. Each expression in
    ``latest`` gives its last non-null value among them. ``order_by`` must have no ties within a group.
    """
    latest = latest or {}
    agg_columns = [*sums, *latest]
    group_keys = [_TABLE, *keys]
    sliced = _slice(df.withColumns({**sums, **latest}), [*keys, *order_by])

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            **{name: F.coalesce(F.sum(name).over(window), F.lit(0)) for name in sums},
            **{name: F.last(name, ignorenulls=True).over(window) for name in latest},
        }

    slice_totals = sliced.groupBy(*group_keys, _SLICE).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col(_POSITION))).alias(
                name
            )
            for name in latest
        ),
    )
    prior_slices = _earlier(group_keys, _SLICE)
    carryover = (
        slice_totals.withColumns(
            {
                "_continues": F.count("*").over(prior_slices) > 0,
                **aggregate_over(prior_slices),
            }
        )
        .filter("_continues")
        .select(*group_keys, _SLICE, F.struct(*agg_columns).alias("_carried"))
    )
    # Only a slice's first group can continue from a previous slice, so the broadcast has at most one row per slice.
    local_aggs = sliced.withColumns(
        aggregate_over(_earlier([*group_keys, _SLICE], _POSITION))
    )
    joined = join_null_safe(local_aggs, F.broadcast(carryover), [*group_keys, _SLICE])
    return joined.select(
        *df.columns,
        *(
            (F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0))).alias(name)
            for name in sums
        ),
        *(F.coalesce(name, f"_carried.{name}").alias(name) for name in latest),
    )


def _slice(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into sorted slices and materialize them, as recomputing would change the boundaries."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    slice_columns = {
        _TABLE: F.lit(0),
        _SLICE: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(slice_columns), "slices")


def _compute_slice_offsets(sliced: DataFrame) -> DataFrame:
    """Return the offset that converts each slice's consecutive positions to global row numbers."""
    sizes = sliced.groupBy(_TABLE, _SLICE).agg(
        F.count("*").alias("_rows"), F.min(_POSITION).alias("_start")
    )
    rows_before = F.coalesce(F.sum("_rows").over(_earlier([_TABLE], _SLICE)), F.lit(0))
    return sizes.select(_SLICE, (rows_before - F.col("_start") + 1).alias("_shift"))


def _earlier(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
