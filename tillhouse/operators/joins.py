"""Skew-tolerant many-to-one joins.

These helpers never force a broadcast. Spark broadcasts the one-row-per-key side when it is below the broadcast
threshold; otherwise it shuffles, and adaptive query execution (AQE) splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.schemas import DIMENSIONS
from tillhouse.sources.tables import Tables

# Maximum number of ranges used to cover a batch's keys. Fewer ranges only make the filter less selective.
_NUM_KEY_RANGES = 16


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by the join keys.

    By default Spark runs the final aggregation in the join stage, where AQE cannot split skewed partitions.
    Rebalancing the aggregate gives the join a plain shuffle on both sides.
    """
    return df.join(agg_df.hint("rebalance"), list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on null-safe key equality. Supports inner joins and all left join types."""
    aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a range predicate on an integer or string ``key`` that keeps every row that could match ``batch``.

    Ids increase over time, so Parquet statistics let a join with a recent batch skip most historical data. The
    batch is evaluated eagerly to cover its keys with a few tight ranges, so an old outlier id adds only its own
    range. Keys are grouped by progressively longer bit or character prefixes while the group count stays small.
    """
    if batch.schema[key].dataType == StringType():
        prefixes = [
            F.lit(""),
            *(
                F.left(key, F.length(key) - suffix_len)
                for suffix_len in (24, 16, 12, 8, 6, 4, 2)
            ),
        ]
    else:
        prefixes = [
            F.shiftright(F.col(key).cast("bigint"), bits)
            for bits in (63, 48, 40, *range(32, 7, -4))
        ]
    groups = (
        batch.select(key)
        .dropna()
        .select(key, F.posexplode(F.array(*prefixes)).alias("level", "stem"))
    )
    bounds = groups.groupBy("level", "stem").agg(
        F.min(key).alias("low"), F.max(key).alias("high")
    )
    ranges = []
    for _, level in groupby(
        bounds.orderBy("level").take(len(prefixes) * _NUM_KEY_RANGES + 1),
        lambda row: row.level,
    ):
        if len(finer_ranges := list(level)) > _NUM_KEY_RANGES:
            break
        ranges = finer_ranges
    return reduce(
        lambda acc, row: acc | F.col(key).between(row.low, row.high),
        ranges,
        F.lit(False),
    )


def with_dimension_attributes(
    df: DataFrame, tables: Tables, *attributes: str, how: str = "left"
) -> DataFrame:
    """Add the requested dimension attributes to ``df`` by joining on its surrogate keys.

    With ``how="inner"``, rows are dropped if their key is null or missing from any joined dimension.
    """
    # Join the large dimensions first so that rows are shuffled while they are still narrow.
    for dimension in DIMENSIONS:
        columns = [column for column in dimension.columns if column in attributes]
        if columns:
            df = df.join(
                tables[dimension.table].select(dimension.key, *columns),
                dimension.key,
                how,
            )
    return df
