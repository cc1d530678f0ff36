"""Reconciliation of staging against the fact table, and of totals across KPI reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.differences import find_differing_fields
from tillhouse.functions.measures import combined_totals, line_totals
from tillhouse.plans.quality.constraints import aggregate_by_foreign_key
from tillhouse.schemas import DATE_FIELDS, FACTS, MEASURES, STAGING
from tillhouse.sources.tables import Tables, open_tables

COMPARED_COLUMNS = ("order_id", *DATE_FIELDS, *MEASURES)


def find_line_differences(staging: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the row ids that are missing from either table, differ between them, or are duplicated in the facts.

    Facts are first deduplicated to the earliest record per row id, so the join is one-to-one.
    """
    values = F.struct(*COMPARED_COLUMNS)
    deduped_facts = facts.groupBy("row_id").agg(
        F.min_by(values, "sales_key").alias("stored"), F.count("*").alias("fact_rows")
    )
    joined = staging.select("row_id", values.alias("staged")).join(
        deduped_facts, "row_id", "full"
    )

    in_both = F.isnotnull("staged") & F.isnotnull("stored")
    changed_columns = F.when(
        in_both, find_differing_fields("staged", "stored", COMPARED_COLUMNS)
    ).otherwise(F.array())
    status = (
        F.when(F.isnull("stored"), "staging_only")
        .when(F.isnull("staged"), "fact_only")
        .when(F.col("staged") != F.col("stored"), "changed")
        .when(F.col("fact_rows") > 1, "repeated")
    )
    classified = joined.select(
        "row_id",
        status.alias("status"),
        "fact_rows",
        changed_columns.alias("changed_columns"),
    )
    return classified.filter(F.isnotnull("status")).fillna({"fact_rows": 0})


def compute_totals_by_key_status(star: Tables) -> DataFrame:
    """Aggregate facts by dimension and foreign key status. A dimension's reports include only matched keys."""
    status = (
        F.when(F.isnull("key"), "null_key")
        .when(F.col("known"), "matched")
        .otherwise("unknown_key")
    )
    dimension = F.regexp_replace("key_column", "_key$", "")
    key_totals = aggregate_by_foreign_key(star, *line_totals())
    return key_totals.groupBy(dimension.alias("dimension"), status.alias("status")).agg(
        *combined_totals()
    )


def reconcile_staging_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level differences between staging and the fact table."""
    tables = open_tables(spark, data_dir)
    return find_line_differences(tables[STAGING], tables[FACTS])


def reconcile_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute differences between KPI report totals to each dimension's null and unknown keys."""
    return compute_totals_by_key_status(open_tables(spark, data_dir))
