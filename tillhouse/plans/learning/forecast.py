"""Forecast twelve months of sales per category.

Monthly sales are sensitive to a few high-value order lines, whereas line counts are strongly seasonal. The forecast
therefore multiplies more stable components: annual line count, growth, seasonal share and sales per line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_month_index
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.joins import with_dimension_attributes
from tillhouse.schemas import FACTS, TOTAL
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Tables, open_tables

# Prior strength: at this many lines per year, category and overall seasonality are weighted equally.
SEASON_PRIOR_LINES = 2000
# Annual decay factor for the weighted average of sales per line.
YEAR_WEIGHT = 0.7


def forecast_sales(star: Tables, first_month: date) -> DataFrame:
    """Forecast twelve months starting at ``first_month`` from earlier history, alongside actual sales."""
    offset = (to_month_index("order_date") - to_month_index(F.lit(first_month))).alias(
        "offset"
    )
    dated_facts = with_dimension_attributes(
        star[FACTS].filter(F.isnotnull("order_date")), star, "category", how="inner"
    )
    monthly = (
        dated_facts.filter(F.isnotnull("category"))
        .groupBy("category", offset)
        .agg(F.count("*").alias("lines"), sum_or_zero("sales").alias("sales"))
        .withColumns(
            {"year": F.floor(F.col("offset") / 12), "season": F.pmod("offset", 12)}
        )
    )
    monthly = materialize(monthly, "category-months")
    history = monthly.filter("year < 0")
    actuals = monthly.filter("year = 0").select("category", "season", "sales")
    overall_totals = _get_complete_year_totals(history)

    forecast = (
        F.col("yearly_sales")
        * _median_yoy_growth(overall_totals)
        * F.coalesce("share", F.lit(1 / 12))
    )
    return (
        _estimate_annual_sales(history)
        .withColumn("season", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .join(
            _compute_seasonal_shares(history, overall_totals),
            ["category", "season"],
            "left",
        )
        .join(actuals, ["category", "season"], "left")
        .select(
            "category",
            F.add_months(F.lit(first_month.replace(day=1)), "season").alias("month"),
            F.coalesce("sales", F.lit(0)).cast(TOTAL).alias("actual_sales"),
            forecast.alias("forecast_sales"),
        )
    )


def _get_complete_year_totals(history: DataFrame) -> DataFrame:
    """Return monthly line counts across all categories, for years with data in all twelve months."""
    year_window = Window.partitionBy("year")
    return (
        history.groupBy("year", "season")
        .agg(F.sum("lines").alias("all_lines"))
        .withColumn(
            "all_share", F.col("all_lines") / F.sum("all_lines").over(year_window)
        )
        .withColumn("months", F.count("*").over(year_window))
        .filter("months = 12")
    )


def _median_yoy_growth(overall_totals: DataFrame) -> Column:
    """Return the median year-over-year ratio of monthly line counts, or 1 if there are no consecutive years."""
    prior_year_lines = F.max("all_lines").over(
        Window.partitionBy("season").orderBy("year").rangeBetween(-1, -1)
    )
    ratios = overall_totals.select(
        (F.col("all_lines") / prior_year_lines).alias("ratio")
    )
    return ratios.agg(F.coalesce(F.median("ratio"), F.lit(1.0))).scalar()


def _compute_seasonal_shares(
    history: DataFrame, overall_totals: DataFrame
) -> DataFrame:
    """Compute each month's share of a category's annual lines, taking the median across years to resist outliers."""
    yearly = history.groupBy("category", "year").agg(F.sum("lines").alias("year_lines"))
    category_lines = F.coalesce("lines", F.lit(0))
    share = (category_lines + SEASON_PRIOR_LINES * F.col("all_share")) / (
        F.col("year_lines") + SEASON_PRIOR_LINES
    )
    monthly = yearly.join(overall_totals, "year").join(
        history, ["category", "year", "season"], "left"
    )
    return monthly.groupBy("category", "season").agg(F.median(share).alias("share"))


def _estimate_annual_sales(history: DataFrame) -> DataFrame:
    """Multiply last year's line count, annualised for categories under a year old, by weighted sales per line."""
    weight = F.pow(F.lit(YEAR_WEIGHT), -F.col("year"))
    sales_per_line = F.try_divide(
        F.sum(weight * F.col("sales")), F.sum(weight * F.col("lines"))
    )
    history_months = F.least(-F.min("offset"), F.lit(12))
    annual_lines = (
        F.sum(F.when(F.col("year") == -1, F.col("lines"))) * 12 / history_months
    )
    return history.groupBy("category").agg(
        F.coalesce(annual_lines * sales_per_line, F.lit(0.0)).alias("yearly_sales")
    )


def forecast_category_sales(
    spark: SparkSession, data_dir: str, first_month: date = date(2021, 1, 1)
) -> DataFrame:
    """Return one year of forecast and actual sales per category and month."""
    return forecast_sales(open_tables(spark, data_dir), first_month)
