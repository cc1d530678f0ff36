"""Approximate reports from mergeable sketches and samples, for when an exact answer is not worth a large shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.operators.joins import with_dimension_attributes
from tillhouse.schemas import FACTS, STAGING
from tillhouse.sources.tables import Tables, open_tables, read_table
from tillhouse.sources.warehouse import create_scratch_warehouse

CUSTOMER_SKETCHES = "customer_sketches"

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
LOG_REGISTERS = 14

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000

# With this many counters, the error in a key's count is below 0.035% of all rows.
TRACKED_KEYS = 10_000
# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def sketch_customers(star: Tables) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of customers per region and month."""
    facts = star[FACTS].filter(F.isnotnull("customer_key") & F.isnotnull("order_date"))
    return (
        with_dimension_attributes(facts, star, "region", how="inner")
        .filter(F.isnotnull("region"))
        .groupBy("region", truncate_to_month().alias("month"))
        .agg(
            F.count("*").alias("line_items"),
            F.hll_sketch_agg("customer_key", LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per region and month, per region, per month and overall, using only the sketches."""
    return sketches.cube("region", "month").agg(
        F.sum("line_items").alias("line_items"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )


def estimate_sales_quantiles(star: Tables) -> DataFrame:
    """Estimate quantiles of line sales per category. Each is an observed value, with no interpolation."""
    lines = with_dimension_attributes(
        star[FACTS].filter(F.isnotnull("sales")), star, "category", how="inner"
    )
    estimates = lines.groupBy("category").agg(
        F.count("*").alias("line_items"),
        F.percentile_approx("sales", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "values"
        ),
    )
    return estimates.withColumns(
        {name: F.get("values", i) for i, name in enumerate(QUANTILES)}
    ).drop("values")


def estimate_frequent_keys(
    df: DataFrame, key_columns: list[str], min_support: float = 0.0045
) -> DataFrame:
    """Return the values whose estimated share of their column's non-null rows is at least ``min_support``.

    Each task builds a fixed-size frequent-items sketch, so the raw keys are never shuffled.
    """
    keys = df.unpivot([], key_columns, "key_column", "key").filter(F.isnotnull("key"))
    partial_sketches = (
        keys.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("key_column", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(key, {TRACKED_KEYS})").alias("sketch"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_KEYS}), {math.ceil(2 / min_support)})"
    merged = partial_sketches.groupBy("key_column").agg(
        F.sum("rows").alias("rows"), F.expr(top_k_expr).alias("most")
    )
    candidates = merged.select(
        "key_column", "rows", F.inline("most").alias("key_value", "line_items")
    )
    return candidates.filter(F.col("line_items") >= F.col("rows") * min_support).drop(
        "rows"
    )


def sample_orders(lines: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample a fraction of the orders, keeping all their lines. Hashing the order id avoids a shuffle."""
    normalized_hash = F.xxhash64(F.lit(seed), "order_id") / 2.0**64 + 0.5
    return lines.filter(normalized_hash <= fraction)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by region and month, including totals, from stored sketches."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        transaction.replace(
            CUSTOMER_SKETCHES, sketch_customers(open_tables(spark, data_dir))
        )
    return estimate_customers(warehouse[CUSTOMER_SKETCHES])


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th, 90th and 99th percentiles of line sales per category."""
    return estimate_sales_quantiles(open_tables(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer, product and geography keys found in at least 0.5% of fact rows, and none below 0.4%."""
    return estimate_frequent_keys(
        read_table(spark, data_dir, FACTS), ["customer_key", "product_key", "geo_key"]
    )


def sample_whole_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the orders in staging."""
    sample = sample_orders(read_table(spark, data_dir, STAGING), 0.1)
    return sample.select(
        "row_id", "order_id", "order_date", "customer_id", "product_id", "sales"
    )
