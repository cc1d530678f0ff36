"""Deduplication and top-N selection for skewed data, where one group may hold most of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe
from tillhouse.sources.scratch import materialize


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    ranked = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= n)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row of each group."""
    return top_n_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def repeated_groups(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    output_column: str,
    side_output: Column | None = None,
) -> DataFrame:
    """Return the duplicated keys, treating nulls as equal, with their minimum position in ``output_column``.

    The result is materialized so that Spark knows whether it is small enough for a broadcast join.

    ``side_output`` is a struct that is null for most rows. Its non-null values are also materialized to avoid a
    second scan. When it is given, the result must be passed through ``split_duplicate_groups``.
    """
    aggs = [F.min(position).alias(output_column), F.count("*").alias("_copies")]
    is_duplicate = F.col("_copies") > 1
    if side_output is None:
        groups = rows.groupBy(*keys).agg(*aggs).filter(is_duplicate).drop("_copies")
    else:
        # A row with a side output is counted twice: once in its key group and once under the side output value.
        entries = F.explode_outer(
            F.when(F.isnotnull("_aside"), F.array(F.lit(None), "_aside"))
        )
        exploded = rows.withColumn("_aside", side_output).withColumn("_aside", entries)
        groups = (
            exploded.groupBy(*keys, "_aside")
            .agg(*aggs)
            .filter(is_duplicate | F.isnotnull("_aside"))
        )
    return materialize(groups, "repeated-groups")


def split_duplicate_groups(combined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``repeated_groups`` result into duplicate groups and side output fields, one row per occurrence.

    The groups are materialized again because Spark underestimates the size of a narrow projection of a wide table.
    """
    groups = combined.filter(F.isnull("_aside")).drop("_aside", "_copies")
    side_output = combined.filter(F.isnotnull("_aside")).select(
        "_aside", F.explode(F.sequence(F.lit(1), "_copies"))
    )
    return materialize(groups, "repeated-groups"), side_output.select("_aside.*")


def mark_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    output_column: str,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_column`` with the group's minimum position for duplicates, and null for the first row.

    A window would process each group in a single task, so ``repeated_groups`` is aggregated from the keys alone
    and joined back instead. Pass precomputed ``groups`` if they also cover rows stored elsewhere.
    """
    if groups is None:
        groups = repeated_groups(rows, keys, position, output_column)
    marked = join_null_safe(rows, groups, keys)
    return marked.withColumn(
        output_column, F.when(position != F.col(output_column), F.col(output_column))
    )


def find_duplicate_rows(
    rows: DataFrame, keys: Sequence[str], position_column: str, output_column: str
) -> DataFrame:
    """Return all but the first row of each group, with the first row's position in ``output_column``."""
    return mark_duplicates(rows, keys, F.col(position_column), output_column).filter(
        F.col(output_column).isNotNull()
    )


def count_duplicate_ids(
    rows: DataFrame, id_column: str, group_by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Count ``rows`` and ``surplus`` (rows minus the exact number of distinct integer ids), overall or per group.

    Rows matching each of ``conditions`` are counted in the same scan. Each block of 64 ids is packed into one
    bitmap word, so sequential ids shuffle 1/64 as many rows as a distinct count would, and sparse ids shuffle
    at most as many.
    """
    word_counts = rows.groupBy(*group_by, F.shiftright(id_column, 6)).agg(
        F.count("*").alias("rows"),
        F.expr(
            f"count(*) - bit_count(bit_or(coalesce(shiftleft(1L, int({id_column} & 63)), 0)))"
        ).alias("surplus"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("rows", "surplus", *conditions)
    )
    return word_counts.groupBy(*group_by).agg(*totals)
