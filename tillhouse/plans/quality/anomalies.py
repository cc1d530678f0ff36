"""Anomaly detection for order lines that satisfy all constraints but are likely incorrect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_null_safe, join_aggregate
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.operators.repeats import find_duplicate_rows
from tillhouse.plans.model.dimensions import select_dimension_columns
from tillhouse.schemas import FACTS, PRODUCT, STAGING
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table

# Order lines that match on these columns are treated as duplicates.
DUPLICATE_LINE_KEY = ("order_id", "product_id", "quantity", "discount", "sales")


def find_duplicate_lines(staging: DataFrame) -> DataFrame:
    """Return lines that duplicate an earlier line of the same order under a new row id, with the original row id."""
    duplicates_df = find_duplicate_rows(
        staging.filter(F.isnotnull("product_id")),
        DUPLICATE_LINE_KEY,
        "row_id",
        "first_row_id",
    )
    return duplicates_df.select(
        "row_id", "first_row_id", "order_id", "product_id", "sales"
    )


def find_product_conflicts(staging: DataFrame) -> DataFrame:
    """Return products with conflicting attributes and the number of lines whose values the dimension overrides.

    Attributes are resolved independently; ``mixed`` is true when no single line has the resulting combination.
    """
    variants_df = (
        select_dimension_columns(staging, PRODUCT)
        .groupBy(*PRODUCT.columns)
        .agg(F.count("*").alias("lines"))
    )
    resolved_df = variants_df.groupBy("product_id").agg(
        *(F.max(attribute).alias(attribute) for attribute in PRODUCT.attributes),
        F.count("*").alias("variants"),
        F.sum("lines").alias("line_items"),
    )
    return join_null_safe(
        resolved_df.filter("variants > 1"), variants_df, PRODUCT.columns
    ).select(
        "product_id",
        "variants",
        "line_items",
        (F.col("line_items") - F.coalesce("lines", F.lit(0))).alias("overridden_lines"),
        F.isnull("lines").alias("mixed"),
    )


def find_price_outliers(
    facts_df: DataFrame, factor: float = 3, min_lines: int = 5
) -> DataFrame:
    """Return sales whose undiscounted unit price is above ``median * factor`` or below ``median / factor``.

    Uses the exact lower median per product, computed from a running count over distinct prices. This
    avoids the skew of sorting all of a high-volume product's lines in a single task.
    """
    unit_price = F.col("sales").cast("double") / (
        F.col("quantity") * (1 - F.col("discount"))
    )
    unit_prices_df = facts_df.filter(
        "product_key IS NOT NULL AND sales > 0 AND quantity > 0 AND discount >= 0 AND discount < 1"
    ).select("sales_key", "product_key", unit_price.alias("unit_price"))

    price_counts_df = unit_prices_df.groupBy("product_key", "unit_price").agg(
        F.count("*").alias("lines")
    )
    running_counts_df = with_running_aggregates(
        price_counts_df,
        ["product_key"],
        ["unit_price"],
        sums={"cheaper": F.col("lines")},
    )
    product_counts_df = (
        running_counts_df.groupBy("product_key")
        .agg(F.sum("lines").alias("size"))
        .filter(F.col("size") >= min_lines)
    )
    medians_df = (
        join_aggregate(running_counts_df, product_counts_df, ["product_key"], "inner")
        .filter("2 * cheaper < size AND size <= 2 * (cheaper + lines)")
        .select("product_key", F.col("unit_price").alias("median_price"))
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    joined_df = unit_prices_df.join(
        materialize(medians_df, "median-prices"), "product_key"
    )
    return joined_df.filter(~price.between(median / factor, median * factor)).select(
        *unit_prices_df.columns, median
    )


def find_double_booked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging lines that duplicate an earlier line under a new row id."""
    return find_duplicate_lines(read_table(spark, data_dir, STAGING))


def audit_product_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ids with conflicting attributes in staging."""
    return find_product_conflicts(read_table(spark, data_dir, STAGING))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose unit price is over three times, or under a third of, their product's median."""
    return find_price_outliers(read_table(spark, data_dir, FACTS))
