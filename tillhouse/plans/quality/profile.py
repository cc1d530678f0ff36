"""Column profiling: null count, distinct count and min/max values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.schemas import FIELDS, STAGING
from tillhouse.sources.tables import read_table


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts and min/max values (ordered by type, returned as strings).

    A single scan reduces the table to distinct (column, value) pairs, from which all statistics are derived.
    Multiple distinct counts in one aggregation would expand every row, at full width, once per column.
    """
    string_df = df.select([df[name].cast("string") for name in df.columns])
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Ensure every column appears in the output, even when the table is empty.
    column_names = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )

    value = F.col("value")
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    numeric_value = F.when(
        F.col("column_name").isin(numeric_columns), value.try_cast("decimal(38,10)")
    )
    sort_key = F.when(value.isNotNull(), F.struct(numeric_value, value))
    by_column = value_counts.unionByName(
        column_names, allowMissingColumns=True
    ).groupBy("column_name")
    return by_column.agg(
        F.coalesce(F.sum(F.when(value.isNull(), F.col("count"))), F.lit(0)).alias(
            "null_count"
        ),
        F.count(value).alias("distinct_count"),
        F.min(sort_key)["value"].alias("min_value"),
        F.max(sort_key)["value"].alias("max_value"),
    )


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 21 order-line fields in staging."""
    return profile_columns(read_table(spark, data_dir, STAGING).select(*FIELDS))
