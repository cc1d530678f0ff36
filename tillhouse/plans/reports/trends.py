"""Sales trends. Windows run over monthly or daily aggregates, so the date range bounds their partition size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import in_months, to_month_index, truncate_to_month
from tillhouse.functions.measures import line_totals, profit_margin, sum_or_zero
from tillhouse.operators.joins import build_key_range_filter, with_dimension_attributes
from tillhouse.schemas import FACTS, STAGING, TOTAL
from tillhouse.sources.tables import Tables, open_tables
from tillhouse.sources.warehouse import Transaction, create_scratch_warehouse

MONTHLY_TOTALS = "monthly_totals"
TRAILING_DAYS = (7, 28)


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate batch or streaming fact or staging rows into line count, sales, profit and margin per order month."""
    return (
        lines.groupBy(truncate_to_month().alias("month"))
        .agg(*line_totals())
        .withColumn("profit_margin", profit_margin())
    )


def write_monthly_totals(transaction: Transaction, facts: DataFrame) -> None:
    """Overwrite the monthly totals table with totals computed from ``facts``, partitioned by month."""
    transaction.replace(MONTHLY_TOTALS, monthly_totals(facts), monthly_by="month")


def update_monthly_totals(
    transaction: Transaction, facts: DataFrame, staging: DataFrame
) -> list[date | None]:
    """Incrementally refresh the monthly totals with new and corrected lines, and return the overwritten months.

    A month is affected if it contains a staging row or a fact superseded by one. Affected months are
    fully recomputed, so the update is idempotent.
    """
    columns = ["row_id", "order_date", "sales", "profit"]
    facts, staging = facts.select(columns), staging.select(columns)
    superseded_facts = facts.filter(build_key_range_filter(staging, "row_id")).join(
        staging, "row_id", "left_semi"
    )
    # Safe to collect: one row per calendar month.
    months = [
        month
        for (month,) in staging.union(superseded_facts)
        .select(truncate_to_month())
        .distinct()
        .collect()
    ]
    unchanged_facts = facts.filter(in_months("order_date", months)).join(
        staging, "row_id", "left_anti"
    )
    transaction.replace_months(
        MONTHLY_TOTALS, months, monthly_totals(staging.union(unchanged_facts))
    )
    return months


def compute_category_growth(tables: Tables) -> DataFrame:
    """Return monthly sales per category with prior-month, prior-year and year-to-date sales, and YoY growth."""
    dated_facts = tables[FACTS].filter(F.isnotnull("order_date"))
    product_sales = dated_facts.groupBy(
        "product_key", truncate_to_month().alias("month")
    ).agg(F.sum("sales").alias("sales"))
    category_sales = (
        with_dimension_attributes(product_sales, tables, "category", how="inner")
        .groupBy("category", "month")
        .agg(sum_or_zero("sales").alias("total_sales"))
    )
    category_window = Window.partitionBy("category").orderBy(to_month_index("month"))
    ytd_window = Window.partitionBy("category", F.year("month")).orderBy("month")
    sales = F.col("total_sales")
    prior_year_sales = F.col("prior_year_sales")
    comparison_df = category_sales.withColumns(
        {
            "prior_month_sales": F.max(sales).over(
                category_window.rangeBetween(-1, -1)
            ),
            "prior_year_sales": F.max(sales).over(
                category_window.rangeBetween(-12, -12)
            ),
        }
    )
    return comparison_df.withColumns(
        {
            "year_growth": F.when(
                prior_year_sales > 0,
                (sales - prior_year_sales).cast("double") / prior_year_sales,
            ),
            "year_to_date_sales": F.sum(sales).over(ytd_window).cast(TOTAL),
        }
    )


def compute_rolling_region_sales(tables: Tables) -> DataFrame:
    """Return daily sales and rolling totals per region, zero-filling gaps between its first and last order."""
    dated_facts = tables[FACTS].filter(F.isnotnull("order_date"))
    daily_sales = (
        with_dimension_attributes(dated_facts, tables, "region", how="inner")
        .filter(F.isnotnull("region"))
        .groupBy("region", "order_date")
        .agg(F.count("*").alias("lines"), sum_or_zero("sales").alias("sales"))
    )
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("region").orderBy("order_date")
    )
    date_ranges = daily_sales.withColumn(
        "until", F.coalesce(F.date_sub(next_order_date, 1), "order_date")
    )
    has_orders = F.col("day") == F.col("order_date")
    gap_filled_df = date_ranges.withColumn(
        "day", F.explode(F.sequence("order_date", "until"))
    ).select(
        "region",
        "day",
        F.when(has_orders, F.col("lines")).otherwise(0).alias("line_items"),
        F.when(has_orders, F.col("sales")).otherwise(0).cast(TOTAL).alias("day_sales"),
    )
    region_window = Window.partitionBy("region").orderBy("day")
    return gap_filled_df.withColumns(
        {
            f"sales_{n}d": F.sum("day_sales")
            .over(region_window.rowsBetween(1 - n, 0))
            .cast(TOTAL)
            for n in TRAILING_DAYS
        }
    )


def refresh_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly totals from the facts, apply the staging rows, and flag the refreshed months."""
    tables = open_tables(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        write_monthly_totals(transaction, tables[FACTS])
    with warehouse.transaction() as transaction:
        months = update_monthly_totals(transaction, tables[FACTS], tables[STAGING])
    return warehouse[MONTHLY_TOTALS].withColumn("refreshed", in_months("month", months))


def monthly_growth_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year sales per category."""
    return compute_category_growth(open_tables(spark, data_dir))


def rolling_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily sales series per region, with 7-day and 28-day rolling totals."""
    return compute_rolling_region_sales(open_tables(spark, data_dir))
