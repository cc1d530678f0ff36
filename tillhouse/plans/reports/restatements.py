"""Restatements of monthly figures after the month-end close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month, to_utc_date
from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.repeats import mark_duplicates
from tillhouse.schemas import FACTS
from tillhouse.sources.tables import read_table

ARRIVAL_STATUSES = ("closed", "late", "reloaded")


def compute_restatements(facts: DataFrame, closing_days: int = 5) -> DataFrame:
    """Break down each order month's line count and sales by arrival status. The three parts sum to its KPI.

    ``closed`` covers facts loaded by the end of the UTC day ``closing_days`` after month end. Facts loaded
    after that are ``late`` if they are new, or ``reloaded`` if they duplicate an earlier fact's ``row_id``
    and therefore inflate the month's totals.
    """
    flagged_df = mark_duplicates(
        facts, ["row_id"], F.col("sales_key"), "first_key"
    ).filter(F.isnotnull("order_date"))
    closed, late, reloaded = ARRIVAL_STATUSES
    arrival_status = (
        F.when(
            to_utc_date("loaded_at")
            <= F.date_add(F.last_day("order_date"), closing_days),
            closed,
        )
        .when(F.isnull("first_key"), late)
        .otherwise(reloaded)
    )
    agg_exprs = []
    for status in ARRIVAL_STATUSES:
        has_status = F.col("arrival") == status
        agg_exprs.append(F.count_if(has_status).alias(f"{status}_lines"))
        agg_exprs.append(
            sum_or_zero(F.when(has_status, F.col("sales"))).alias(f"{status}_sales")
        )
    return (
        flagged_df.withColumn("arrival", arrival_status)
        .groupBy(truncate_to_month().alias("month"))
        .agg(*agg_exprs)
    )


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's sales at close, and the amounts since added by late-arriving and duplicate facts."""
    return compute_restatements(read_table(spark, data_dir, FACTS))
