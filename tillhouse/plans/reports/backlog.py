"""Daily backlog of orders that have been placed but not yet shipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.joins import with_dimension_attributes
from tillhouse.schemas import FACTS, TOTAL
from tillhouse.sources.tables import Tables, open_tables

# Sentinel end day for lines without a ship date, later than any valid date.
_NEVER_SHIPPED_DAY = 2**31


def compute_backlog_by_region(star: Tables) -> DataFrame:
    """Compute open lines, orders and sales for each region and day on which a line is ordered or shipped.

    A line is open over [order date, ship date), or indefinitely if it has no ship date. Lines without an order
    date, or shipped before it, are excluded. Instead of exploding to one row per day, each line emits an open
    and a close event. Running sums give the backlog, with window size bounded by the number of calendar days.
    """
    lines = star[FACTS].filter(
        "order_date IS NOT NULL AND (ship_date IS NULL OR ship_date >= order_date)"
    )
    # Lines and sales are additive across orders, so their events need no order id. Only the third row has one:
    # it is the interval during which the line keeps its order open. Only the longest per order date is needed.
    events = with_dimension_attributes(lines, star, "region").selectExpr(
        "region",
        f"""stack(3,
            order_date,  1,  sales, NULL,     NULL,
            ship_date,  -1, -sales, NULL,     NULL,
            order_date,  0,   NULL, order_id, coalesce(unix_date(ship_date), {_NEVER_SHIPPED_DAY})
        ) AS (day, sign, sales, order_id, until)""",
    )
    is_delta = F.isnotnull("day") & (F.col("sign") != 0)
    is_interval = F.isnotnull("order_id") & (F.unix_date("day") < F.col("until"))
    order_days = (
        events.filter(is_delta | is_interval)
        .groupBy("region", "order_id", "day")
        .agg(
            F.count_if(F.col("sign") > 0).alias("ordered"),
            F.count_if(F.col("sign") < 0).alias("shipped"),
            F.sum("sales").alias("sales"),
            F.max("until").alias("until"),
        )
    )
    daily_deltas = (
        _build_open_order_deltas(order_days)
        .groupBy("region", "day")
        .agg(
            *(F.sum(name).alias(name) for name in ("ordered", "shipped", "orders")),
            sum_or_zero("sales").alias("sales"),
        )
    )
    running_window = Window.partitionBy("region").orderBy("day")
    return daily_deltas.select(
        "region",
        "day",
        F.col("ordered").alias("ordered_lines"),
        F.col("shipped").alias("shipped_lines"),
        F.sum(F.col("ordered") - F.col("shipped"))
        .over(running_window)
        .alias("open_lines"),
        F.sum("orders").over(running_window).alias("open_orders"),
        F.sum("sales").over(running_window).cast(TOTAL).alias("open_sales"),
    )


def _build_open_order_deltas(order_days: DataFrame) -> DataFrame:
    """Convert each order interval, from ``day`` to ``until``, into two rows with ``orders`` deltas of 1 and -1.

    Overlapping intervals are trimmed so an order is never double-counted. Rows without an order id pass
    through with a delta of 0 and are partitioned by day to avoid skew on the null key.
    """
    order_window = Window.partitionBy(
        "region", "order_id", F.when(F.isnull("order_id"), F.col("day"))
    )
    preceding_window = order_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        order_days.withColumn(
            "since",
            F.greatest(F.unix_date("day"), F.max("until").over(preceding_window)),
        )
        .filter("order_id IS NULL OR since < until")
        .selectExpr(
            "*",
            "stack(2, since, int(order_id IS NOT NULL), until, -1) AS (day_number, orders)",
        )
        .filter(F.col("day_number") < _NEVER_SHIPPED_DAY)
        .withColumn("day", F.date_from_unix_date(F.col("day_number").cast("int")))
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's unshipped lines, orders and sales over time."""
    return compute_backlog_by_region(open_tables(spark, data_dir))
