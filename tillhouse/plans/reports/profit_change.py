"""Month-over-month profit change attribution."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.measures import discount_band, sum_or_zero
from tillhouse.operators.joins import with_dimension_attributes
from tillhouse.operators.repeats import keep_first
from tillhouse.schemas import FACTS, TOTAL
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Tables, open_tables

ATTRIBUTES = ("region", "category", "segment", "discount", "ship_mode")


def explain_changes(
    tables: Tables, max_explanations: int = 3, max_conditions: int = 2
) -> DataFrame:
    """Return the slices that best explain the profit change between consecutive months with facts.

    A slice filters on up to ``max_conditions`` attributes, e.g. ``category=Garden & discount=30%+``.
    ``volume_change`` is the part of the change due to the overall line count, such as seasonality. Slices
    are ranked by ``excess_change`` in the direction of the total change: how far they moved beyond what
    volume and their share of lines predict. Selection is greedy and excludes lines covered by earlier
    slices, so the explanations do not overlap and their changes are additive.
    """
    cells = materialize(_compare_monthly_cells(tables), "profit-cells")
    slices = [
        F.array(*map(F.col, attrs))
        for size in range(1, max_conditions + 1)
        for attrs in combinations(ATTRIBUTES, size)
    ]
    ranked_slices = []
    for rank in range(1, max_explanations + 1):
        top_slices = materialize(
            _select_top_slices(cells, F.array(*slices)), "best-slices"
        )
        ranked_slices.append(top_slices.withColumn("explanation_rank", F.lit(rank)))
        outside_slice = F.size(F.array_except("slice", F.array(*ATTRIBUTES))) > 0
        cells = (
            cells.join(top_slices.select("month", "slice"), "month")
            .filter(outside_slice)
            .drop("slice")
        )
    return reduce(DataFrame.union, ranked_slices).select(
        "month",
        "explanation_rank",
        F.array_join("slice", " & ").alias("explanation"),
        "prior_profit",
        "profit",
        "profit_change",
        "total_change",
        F.col("volume_change").cast(TOTAL),
        (F.col("profit_change").cast("double") / F.col("total_change")).alias(
            "share_of_change"
        ),
        (F.col("lines") / F.col("total_lines")).alias("share_of_lines"),
        "excess_change",
    )


def _compare_monthly_cells(tables: Tables) -> DataFrame:
    """Aggregate current and prior-month profit by month and attribute combination, and add monthly totals."""
    dated_facts = (
        tables[FACTS]
        .filter(F.isnotnull("order_date"))
        .withColumn("discount", discount_band())
    )
    monthly_profit = (
        with_dimension_attributes(dated_facts, tables, *ATTRIBUTES)
        .groupBy(truncate_to_month().alias("month"), *ATTRIBUTES)
        .agg(F.count("*").alias("lines"), F.sum("profit").alias("amount"))
        .withColumns(
            {
                name: F.concat(F.lit(f"{name}="), F.coalesce(name, F.lit("(unknown)")))
                for name in ATTRIBUTES
            }
        )
    )
    is_prior = F.col("months_ahead") == 1
    cells = (
        monthly_profit.withColumn("months_ahead", F.explode(F.lit([0, 1])))
        .groupBy(F.add_months("month", "months_ahead").alias("month"), *ATTRIBUTES)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.when(is_prior, F.col("lines"))).alias("prior_lines"),
            sum_or_zero(F.when(is_prior, F.col("amount"))).alias("prior_profit"),
            sum_or_zero(F.when(~is_prior, F.col("amount"))).alias("profit"),
        )
    )
    # Each window partition has one row per attribute combination, regardless of the month's line count.
    month_window = Window.partitionBy("month")
    total_lines, prior_lines = (
        F.sum(name).over(month_window) for name in ("lines", "prior_lines")
    )
    growth = (total_lines - prior_lines) / prior_lines - 1
    totals = {
        "total_lines": total_lines,
        "growth": growth,
        "volume_change": F.sum("prior_profit").over(month_window) * growth,
        "total_change": F.sum(F.col("profit") - F.col("prior_profit"))
        .over(month_window)
        .cast(TOTAL),
    }
    return cells.withColumns(totals).filter("growth > -1 AND total_change != 0")


def _select_top_slices(cells: DataFrame, slices: Column) -> DataFrame:
    """Return each month's slice with the largest excess change in the direction of the total change, if any."""
    residual_change = F.col("total_change") - F.col("volume_change")
    expected_change = F.col("prior_profit") * F.col("growth") + residual_change * F.col(
        "lines"
    ) / F.col("total_lines")
    scored_slices = (
        cells.withColumn("slice", F.explode(slices))
        .groupBy(
            "month", "total_lines", "growth", "volume_change", "total_change", "slice"
        )
        .agg(
            F.sum("lines").alias("lines"),
            *(sum_or_zero(name).alias(name) for name in ("prior_profit", "profit")),
        )
        .withColumn(
            "profit_change", (F.col("profit") - F.col("prior_profit")).cast(TOTAL)
        )
        .withColumn(
            "excess_change", (F.col("profit_change") - expected_change).cast(TOTAL)
        )
    )
    score = F.col("excess_change") * F.signum("total_change")
    return keep_first(
        scored_slices.filter(score > 0),
        ["month"],
        [score.desc(), F.size("slice"), "slice"],
    )


def explain_profit_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three non-overlapping explanations for each month's change in profit."""
    return explain_changes(open_tables(spark, data_dir))
