"""The six routine data quality checks on staging and the fact table, run individually or as one persisted report."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.repeats import count_duplicate_ids
from tillhouse.schemas import DIMENSION_KEYS, FACTS, STAGING
from tillhouse.sources.tables import Tables, open_tables, read_table
from tillhouse.sources.warehouse import Transaction, create_scratch_warehouse

QUALITY_REPORT = "quality_report"

# Tables included in the row count checks, keyed by metric name prefix.
COUNTED_TABLES = {"stg": STAGING, "fact": FACTS}

# Each rule maps a metric name to the SQL predicate that matches violating facts.
REQUIRED_NULL_RULES = {
    f"null_{field}": f"{field} IS NULL" for field in ("order_id", "order_date")
}
MISSING_KEY_RULES = {f"null_{key}": f"{key} IS NULL" for key in DIMENSION_KEYS}
NEGATIVE_VALUE_RULES = {
    f"negative_{measure}_rows": f"{measure} < 0" for measure in ("sales", "quantity")
}
INVALID_DISCOUNT = "discount NOT BETWEEN 0 AND 1"
NUMERIC_SANITY_RULES = {
    **NEGATIVE_VALUE_RULES,
    "invalid_discount_rows": INVALID_DISCOUNT,
}
SHIPPED_BEFORE_ORDER = "ship_date < order_date"


def count_violations(rules: dict[str, str]) -> list[Column]:
    """Return one violation count aggregate per rule. An empty table yields null, to distinguish it from clean data."""
    return [
        F.when(F.count("*") > 0, F.count_if(F.expr(rule))).alias(name)
        for name, rule in rules.items()
    ]


def count_shipped_before_order() -> Column:
    """Return an aggregate that counts lines with a ship date before the order date."""
    return F.count_if(F.expr(SHIPPED_BEFORE_ORDER)).alias("ship_before_order_rows")


def get_row_counts(tables: Tables) -> DataFrame:
    """Return the row counts of staging and the fact table as a single row."""
    return _combine_summaries(
        *(
            tables[name].agg(F.count("*").alias(f"{prefix}_rows"))
            for prefix, name in COUNTED_TABLES.items()
        )
    )


def get_row_id_counts(tables: Tables) -> DataFrame:
    """Return the total and duplicate row counts of staging and the fact table as a single row.

    Every occurrence of a row id after the first counts as a duplicate.
    """
    return _combine_summaries(
        *(_count_rows(tables, prefix) for prefix in COUNTED_TABLES)
    )


def quality_report(tables: Tables) -> DataFrame:
    """Return (measure, value, passed) for all fourteen metrics, scanning each table once.

    The row counts pass if they are equal; the other metrics pass if there are no violations.
    """
    rules = {**REQUIRED_NULL_RULES, **MISSING_KEY_RULES, **NUMERIC_SANITY_RULES}
    fact_metrics_df = _count_rows(
        tables, "fact", **rules, ship_before_order_rows=SHIPPED_BEFORE_ORDER
    )
    fact_metrics_df = fact_metrics_df.withColumns(
        {name: F.when(F.col("fact_rows") > 0, F.col(name)) for name in rules}
    )
    metrics_df = _combine_summaries(_count_rows(tables, "stg"), fact_metrics_df)
    comparison_df = metrics_df.withColumn(
        "same_size", F.col("stg_rows") == F.col("fact_rows")
    )
    is_row_count = F.col("measure").isin("stg_rows", "fact_rows")
    passed = F.when(is_row_count, F.col("same_size")).otherwise(
        F.coalesce("value", F.lit(0)) == 0
    )
    unpivoted_df = comparison_df.unpivot(
        "same_size", metrics_df.columns, "measure", "value"
    )
    return unpivoted_df.select("measure", "value", passed.alias("passed"))


def publish_quality_report(transaction: Transaction, tables: Tables) -> None:
    """Overwrite the quality report table. Failed checks are recorded in the report and do not raise."""
    transaction.replace(QUALITY_REPORT, quality_report(tables))


def _count_rows(tables: Tables, prefix: str, **rules: str) -> DataFrame:
    counts_df = count_duplicate_ids(
        tables[COUNTED_TABLES[prefix]],
        "row_id",
        **{name: F.expr(rule) for name, rule in rules.items()},
    )
    return counts_df.toDF(f"{prefix}_rows", f"{prefix}_duplicate_row_id_count", *rules)


def _combine_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
    )
    return union_df.selectExpr(*(f"max({name}) AS {name}" for name in union_df.columns))


def dq_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of staging and the fact table, which match after a full rebuild."""
    return get_row_counts(open_tables(spark, data_dir))


def dq_row_id_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by row id in staging and in the fact table."""
    return get_row_id_counts(open_tables(spark, data_dir)).drop("stg_rows", "fact_rows")


def dq_required_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts with a null order id or order date."""
    return read_table(spark, data_dir, FACTS).agg(
        *count_violations(REQUIRED_NULL_RULES)
    )


def dq_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts with a null foreign key, per dimension."""
    return read_table(spark, data_dir, FACTS).agg(*count_violations(MISSING_KEY_RULES))


def dq_numeric_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts with negative sales, a negative quantity or a discount outside 0 to 1."""
    return read_table(spark, data_dir, FACTS).agg(
        *count_violations(NUMERIC_SANITY_RULES)
    )


def dq_ship_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts with a ship date before the order date."""
    return read_table(spark, data_dir, FACTS).agg(count_shipped_before_order())


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six checks, then write and return the pass/fail report."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        publish_quality_report(transaction, open_tables(spark, data_dir))
    return warehouse[QUALITY_REPORT]
