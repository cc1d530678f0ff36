"""Customer analysis: RFM scores, cohort retention, order sequences and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_month_index, truncate_to_month
from tillhouse.functions.measures import total, sum_or_zero
from tillhouse.functions.text import empty_as_null, normalise_name
from tillhouse.operators.components import with_component
from tillhouse.operators.joins import join_aggregate, with_dimension_attributes
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.schemas import FACTS, STAGING, TOTAL
from tillhouse.sources.scratch import materialize, materialize_with_count
from tillhouse.sources.tables import Tables, open_tables, read_table

MAX_RFM_SCORE = 5


def customer_activity(facts: DataFrame) -> DataFrame:
    """Aggregate dated facts into ``order_count``, ``total_sales`` and ``last_order_date`` per customer."""
    return (
        _filter_valid_facts(facts)
        .groupBy("customer_key")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            sum_or_zero("sales").alias("total_sales"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def with_recency(activity: DataFrame) -> DataFrame:
    """Replace ``last_order_date`` with ``recency_days``, relative to the latest order across all customers."""
    max_order_date = activity.agg(F.max("last_order_date")).scalar()
    return activity.withColumn(
        "recency_days", F.datediff(max_order_date, "last_order_date")
    ).drop("last_order_date")


def compute_rfm_scores(star: Tables) -> DataFrame:
    """Score each known customer by quintile (1 to 5) on recency, frequency and sales. Ties get the same score.

    To avoid a global ranking of customers, the quintile thresholds are computed from a cumulative
    histogram of each measure's distinct values and then applied to each customer.
    """
    known_customers = with_dimension_attributes(
        customer_activity(star[FACTS]), star, "customer_id", how="inner"
    )
    customers, customer_count = materialize_with_count(
        known_customers, "customer-activity"
    )
    measures = {
        "recency_score": F.unix_date("last_order_date").cast(TOTAL),
        "frequency_score": F.col("order_count").cast(TOTAL),
        "monetary_score": F.col("total_sales"),
    }
    values = customers.withColumns(measures).unpivot(
        [], list(measures), "measure", "merit"
    )
    histogram = values.groupBy("measure", "merit").count()
    cumulative_counts = with_running_aggregates(
        histogram, ["measure"], ["merit"], sums={"worse": F.col("count")}
    )

    def compute_thresholds(measure: str) -> Column:
        conditions = (
            (F.col("measure") == measure)
            & (F.col("worse") * MAX_RFM_SCORE >= quintile * customer_count)
            for quintile in range(1, MAX_RFM_SCORE)
        )
        return F.array(
            *(F.min(F.when(condition, F.col("merit"))) for condition in conditions)
        ).alias(measure)

    def compute_score(measure: str) -> Column:
        return (
            F.size(
                F.filter(
                    f"thresholds.{measure}", lambda cutoff: F.col(measure) >= cutoff
                )
            )
            + 1
        ).alias(measure)

    all_thresholds = cumulative_counts.agg(
        F.struct(*map(compute_thresholds, measures))
    ).scalar()
    scored = with_recency(customers.withColumns(measures)).withColumn(
        "thresholds", all_thresholds
    )
    return scored.select(
        "customer_id",
        "recency_days",
        "order_count",
        "total_sales",
        *map(compute_score, measures),
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for each cohort, defined by first order month."""
    by_month = _filter_valid_facts(facts).groupBy(
        "customer_key", truncate_to_month().alias("month")
    )
    active_months = by_month.agg(F.sum("sales").alias("sales"))
    # Both windows have at most one row per month in each partition, so partitions stay small.
    with_cohort = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
    )
    months_since = (to_month_index("month") - to_month_index("cohort_month")).alias(
        "months_since"
    )
    return (
        with_cohort.groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"), total("sales").alias("total_sales")
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "total_sales",
        )
    )


def build_order_sequences(facts: DataFrame) -> DataFrame:
    """Return each customer's orders with a sequence number, days since the previous order and running sales."""
    orders = (
        _filter_valid_facts(facts)
        .filter(F.isnotnull("order_id"))
        .groupBy("customer_key", "order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.count("*").alias("line_items"),
            sum_or_zero("sales").alias("order_sales"),
        )
    )
    sequenced_orders = with_running_aggregates(
        orders,
        ["customer_key"],
        ["order_date", "order_id"],
        sums={"earlier_orders": F.lit(1), "earlier_sales": F.col("order_sales")},
        latest={"previous_date": F.col("order_date")},
    )
    return sequenced_orders.select(
        *orders.columns,
        (F.col("earlier_orders") + 1).alias("order_number"),
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        (F.col("earlier_sales") + F.col("order_sales"))
        .cast(TOTAL)
        .alias("running_sales"),
    )


def buyers(staging: DataFrame) -> DataFrame:
    """Map each account to a buyer: a connected component of accounts linked by a shared name and postal code."""
    keys = (
        empty_as_null(normalise_name("customer_name")).alias("name"),
        empty_as_null("postal_code").alias("code"),
    )
    addresses = (
        staging.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id", "customer_name", "postal_code")
        .agg(F.sum("profit").alias("profit"))
        .select("customer_id", "profit", *keys)
    )
    addresses = materialize(addresses, "addresses")
    accounts = addresses.groupBy("customer_id").agg(F.sum("profit").alias("profit"))
    components = with_component(accounts, addresses, "customer_id", ["name", "code"])
    summaries = components.groupBy("component").agg(
        F.min("customer_id").alias("buyer_id"),
        F.count("*").alias("accounts"),
        total("profit").alias("buyer_profit"),
    )
    return join_aggregate(components, summaries, ["component"]).drop(
        "component", "profit"
    )


def _filter_valid_facts(facts: DataFrame) -> DataFrame:
    return facts.filter("customer_key IS NOT NULL AND order_date IS NOT NULL")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency, frequency and monetary (RFM) scores for each customer."""
    return compute_rfm_scores(open_tables(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and sales for each monthly cohort of new customers."""
    return compute_cohort_retention(read_table(spark, data_dir, FACTS))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its position in the customer's order history."""
    return build_order_sequences(read_table(spark, data_dir, FACTS))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts in staging into buyers and add each buyer's total profit."""
    return buyers(read_table(spark, data_dir, STAGING))
