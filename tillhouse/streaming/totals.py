"""Streaming sales aggregates and data quality counters that accept arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import to_utc_date
from tillhouse.functions.measures import (
    combined_totals,
    line_totals,
    total,
    sum_or_zero,
)
from tillhouse.operators.joins import with_dimension_attributes
from tillhouse.plans.quality.checks import (
    INVALID_DISCOUNT,
    MISSING_KEY_RULES,
    NEGATIVE_VALUE_RULES,
    REQUIRED_NULL_RULES,
    SHIPPED_BEFORE_ORDER,
)
from tillhouse.plans.reports.trends import monthly_totals
from tillhouse.schemas import FACTS, STAGING
from tillhouse.sources.tables import Tables, open_tables
from tillhouse.sources.warehouse import Transaction, Warehouse, create_scratch_warehouse
from tillhouse.streaming.sink import (
    run_available_now,
    commit_batches,
    publish_aggregate,
)
from tillhouse.streaming.sources import replay_table

MONTHLY_TREND = "live_monthly_trend"
WEEKLY_SALES = "live_weekly_sales"
REGION_SALES = "live_region_sales"
QUALITY_COUNTERS = "live_quality_counters"

# Maps each counter to its failure conditions. A fact row is counted if it matches any of them.
QUALITY_COUNTER_RULES = {
    "missing_required_rows": REQUIRED_NULL_RULES.values(),
    "missing_key_rows": MISSING_KEY_RULES.values(),
    "negative_rows": NEGATIVE_VALUE_RULES.values(),
    "invalid_discount_rows": [INVALID_DISCOUNT],
    "ship_before_order_rows": [SHIPPED_BEFORE_ORDER],
}


def maintain_monthly_trend(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain line counts, sales, profit and margin per order month."""
    return publish_aggregate(monthly_totals(lines), warehouse, MONTHLY_TREND)


def maintain_weekly_sales(
    lines: DataFrame,
    warehouse: Warehouse,
    window_days: int = 7,
    late_after_days: int = 30,
) -> DataStreamWriter:
    """Maintain sales totals over a window that slides by one day, counting late-arriving lines separately.

    The state has one row per order date. These daily totals are exploded into windows, not the individual lines.
    """
    is_late = F.datediff(to_utc_date("loaded_at"), "order_date") > late_after_days
    daily_df = lines.groupBy("order_date").agg(
        F.count_if(~is_late).alias("line_items"),
        sum_or_zero(F.when(~is_late, F.col("sales"))).alias("total_sales"),
        F.count_if(is_late).alias("late_lines"),
        sum_or_zero(F.when(is_late, F.col("sales"))).alias("late_sales"),
    )

    def aggregate_sliding_windows(daily_totals_df: DataFrame) -> DataFrame:
        window_starts = F.explode(
            F.sequence(F.date_sub("order_date", window_days - 1), "order_date")
        )
        return (
            daily_totals_df.withColumn("window_start", window_starts)
            .groupBy("window_start")
            .agg(
                F.sum("line_items").alias("line_items"),
                total("total_sales").alias("total_sales"),
                F.sum("late_lines").alias("late_lines"),
                total("late_sales").alias("late_sales"),
            )
        )

    return publish_aggregate(
        daily_df, warehouse, WEEKLY_SALES, aggregate_sliding_windows
    )


def maintain_quality_counters(
    facts: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the fact row count and each check's failure count per UTC load date."""
    counters = (
        F.count_if(F.expr(" OR ".join(rules))).alias(name)
        for name, rules in QUALITY_COUNTER_RULES.items()
    )
    daily_df = facts.groupBy(to_utc_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("fact_rows"), *counters
    )
    return publish_aggregate(daily_df, warehouse, QUALITY_COUNTERS)


def maintain_region_sales(
    facts: DataFrame, dimensions: Tables, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain line counts, sales and profit per region and category, adding each batch to the stored totals.

    The dimensions are joined inside each micro-batch. A join upstream of a streaming aggregation would run
    without adaptive query execution, and data skew would send all of a best-selling product's facts to one task.
    """
    group_cols = ("region", "category")

    def update_totals(transaction: Transaction, batch: DataFrame) -> None:
        totals_df = (
            with_dimension_attributes(batch, dimensions, *group_cols, how="inner")
            .groupBy(*group_cols)
            .agg(*line_totals())
        )
        if REGION_SALES in transaction:
            totals_df = (
                totals_df.unionByName(transaction[REGION_SALES])
                .groupBy(*group_cols)
                .agg(*combined_totals())
            )
        transaction.replace(REGION_SALES, totals_df)

    return commit_batches(facts, warehouse, REGION_SALES, update_totals)


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staging table as a stream and return the monthly trend."""
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        maintain_monthly_trend(replay_table(spark, data_dir, STAGING), warehouse)
    )
    return warehouse[MONTHLY_TREND]


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staging table as a stream and return sales per seven-day sliding window."""
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        maintain_weekly_sales(replay_table(spark, data_dir, STAGING), warehouse)
    )
    return warehouse[WEEKLY_SALES]


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table as a stream and return the quality counters per load date."""
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        maintain_quality_counters(replay_table(spark, data_dir, FACTS), warehouse)
    )
    return warehouse[QUALITY_COUNTERS]


def stream_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table as a stream and return the totals per region and category."""
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        maintain_region_sales(
            replay_table(spark, data_dir, FACTS),
            open_tables(spark, data_dir),
            warehouse,
        )
    )
    return warehouse[REGION_SALES]
