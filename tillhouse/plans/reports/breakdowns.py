"""KPI breakdowns by region and year, by sub-category and discount, and by shipping delay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    DISCOUNT_BANDS,
    combined_totals,
    discount_band,
    line_totals,
    profit_margin,
    total,
)
from tillhouse.operators.joins import with_dimension_attributes
from tillhouse.operators.repeats import top_n_per_group
from tillhouse.schemas import FACTS
from tillhouse.sources.tables import Tables, open_tables

BAND_MARGINS = dict(
    zip(
        ("margin_0", "margin_10", "margin_20", "margin_30", "margin_over_30"),
        DISCOUNT_BANDS,
    )
)


def rank_products_by_region(star: Tables, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` product names by profit for each region and year, with null profit ranked first."""
    dated_facts = (
        star[FACTS]
        .filter(F.isnotnull("order_date"))
        .withColumn("order_year", F.year("order_date"))
    )
    group_keys = ["region", "order_year"]
    by_key = (
        with_dimension_attributes(dated_facts, star, "region", how="inner")
        .groupBy(*group_keys, "product_key")
        .agg(*line_totals())
    )
    enriched = with_dimension_attributes(by_key, star, "product_name", how="inner")
    by_name = enriched.groupBy(*group_keys, "product_name").agg(*combined_totals())
    sort_order = [F.desc_nulls_first("total_profit"), F.asc_nulls_last("product_name")]
    ranked = top_n_per_group(by_name, group_keys, sort_order, top_n, "profit_rank")
    return ranked.select(
        *group_keys, "profit_rank", "product_name", "total_profit", "total_sales"
    )


def compute_subcategory_margins(star: Tables) -> DataFrame:
    """Compute each sub-category's line count, loss-making line count and margin per discount band."""
    by_key = star[FACTS].groupBy("product_key", discount_band().alias("band"))
    by_key = by_key.agg(
        *line_totals(), F.count_if(F.col("profit") < 0).alias("loss_lines")
    )

    def band_margin(band: str) -> Column:
        in_band = F.col("band") == band
        return profit_margin(
            *(
                total(F.when(in_band, F.col(column)))
                for column in ("total_profit", "total_sales")
            )
        )

    group_keys = ("category", "sub_category")
    by_subcategory = with_dimension_attributes(
        by_key, star, *group_keys, how="inner"
    ).groupBy(*group_keys)
    return by_subcategory.agg(
        F.sum("line_items").alias("line_items"),
        F.sum("loss_lines").alias("loss_lines"),
        *(band_margin(band).alias(name) for name, band in BAND_MARGINS.items()),
    )


def compute_shipping_delays(star: Tables) -> DataFrame:
    """Summarize days from order to shipment per ship mode and region, counting null and negative delays separately.

    Percentiles are exact: they are computed from a histogram with one row per delay in days.
    """
    group_keys = ("ship_mode", "region")
    delay = F.col("delay")
    line_count = F.col("count")
    delays = star[FACTS].withColumn("delay", F.datediff("ship_date", "order_date"))
    histogram = (
        with_dimension_attributes(delays, star, *group_keys, how="inner")
        .groupBy(*group_keys, "delay")
        .count()
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, line_count).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                (delay >= 0) & (F.col("reached") * 100 >= F.col("shipped") * percent),
                delay,
            )
        )

    group_window = Window.partitionBy(*group_keys)
    shipped_count = count_lines_where(delay >= 0)
    cumulative_histogram = histogram.withColumns(
        {
            "reached": shipped_count.over(group_window.orderBy("delay")),
            "shipped": shipped_count.over(group_window),
        }
    )
    return cumulative_histogram.groupBy(*group_keys).agg(
        shipped_count.alias("shipped_lines"),
        count_lines_where(delay.isNull()).alias("undated_lines"),
        count_lines_where(delay < 0).alias("early_lines"),
        F.try_divide(
            F.sum(F.when(delay >= 0, delay * line_count)), shipped_count
        ).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        percentile(100).alias("max_days"),
    )


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable product names in each region and year."""
    return rank_products_by_region(open_tables(spark, data_dir))


def discount_margin_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profit margin per sub-category, pivoted on the five discount bands."""
    return compute_subcategory_margins(open_tables(spark, data_dir))


def shipping_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median, 90th percentile and maximum shipping delay per ship mode and region."""
    return compute_shipping_delays(open_tables(spark, data_dir))
