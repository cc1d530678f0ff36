"""Audits for the not-null, unique and foreign key constraints that a database would normally enforce.

Each audit reports the violations it finds. Where supported, ``strict`` raises ``RuleViolationError`` instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import (
    MAX_ERROR_EXAMPLES,
    RuleViolationError,
    require_no_violations,
)
from tillhouse.operators.repeats import count_duplicate_ids
from tillhouse.plans.model.dimensions import select_dimension_columns
from tillhouse.schemas import (
    CUSTOMER,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACTS,
    GEO,
    ORDER_FIELDS,
    STAGING,
    WAREHOUSE_SCHEMAS,
    Dimension,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Tables, open_tables

_REQUIRED_NULL_MESSAGE = "required fields are null"
_ORPHAN_KEY_MESSAGE = "facts refer to members that do not exist"


def count_required_nulls(
    tables: Tables, table_names: Iterable[str] = WAREHOUSE_SCHEMAS
) -> DataFrame:
    """Return (table_name, column_name, table_rows, null_rows) for every column declared non-nullable."""

    def count_nulls(name: str) -> DataFrame:
        required_columns = [
            field.name for field in WAREHOUSE_SCHEMAS[name] if not field.nullable
        ]
        null_count_exprs = [
            f"count_if({column} IS NULL) AS {column}" for column in required_columns
        ]
        counts_df = tables[name].selectExpr(
            f"'{name}' AS table_name", "count(*) AS table_rows", *null_count_exprs
        )
        return counts_df.unpivot(
            ["table_name", "table_rows"], required_columns, "column_name", "null_rows"
        )

    return reduce(DataFrame.union, map(count_nulls, table_names)).select(
        "table_name", "column_name", "table_rows", "null_rows"
    )


def find_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], rule: str, shown_as: Column | None = None
) -> DataFrame:
    """Return (rule, key_value, occurrences) for each duplicate key, treating nulls as equal.

    ``shown_as`` is an optional aggregate expression to report as ``key_value`` instead of the key columns.
    """
    key_value = (
        F.concat_ws(", ", *(F.col(column).cast("string") for column in key_columns))
        if shown_as is None
        else shown_as
    )
    counts_df = df.groupBy(*key_columns).agg(
        key_value.cast("string").alias("key_value"), F.count("*").alias("occurrences")
    )
    return counts_df.filter("occurrences > 1").select(
        F.lit(rule).alias("rule"), "key_value", "occurrences"
    )


def broken_unique_keys(tables: Tables, *, strict: bool = False) -> DataFrame:
    """Return duplicate fact row ids, customers with conflicting attributes in staging, and duplicate locations."""
    customers_df = select_dimension_columns(tables[STAGING], CUSTOMER).distinct()
    locations_df = select_dimension_columns(tables[GEO.table], GEO, GEO.key)
    violations_df = (
        find_duplicate_keys(tables[FACTS], ["row_id"], "fact_row_id")
        .union(find_duplicate_keys(customers_df, CUSTOMER.natural_key, "customer_id"))
        .union(
            find_duplicate_keys(
                locations_df, GEO.natural_key, "geo_place", shown_as=F.min(GEO.key)
            )
        )
    )
    if strict:
        require_no_violations(violations_df, "keys are not unique")
    return violations_df


def aggregate_by_foreign_key(star: Tables, *aggregates: Column) -> DataFrame:
    """Aggregate the facts by each of their four foreign keys in a single scan.

    Returns (key_column, key, *aggregates, known), where ``known`` indicates whether the key exists in its
    dimension. Aggregation happens first, so only distinct keys are joined to the dimensions.
    """
    facts_df = star[FACTS]
    passthrough_columns = [
        column for column in facts_df.columns if column not in DIMENSION_KEYS
    ]
    grouped_facts = facts_df.unpivot(
        passthrough_columns, list(DIMENSION_KEYS), "key_column", "key"
    ).groupBy("key_column", "key")
    dimension_key_dfs = (
        star[dimension.table].selectExpr(
            f"'{dimension.key}' AS key_column",
            f"{dimension.key} AS key",
            "true AS known",
        )
        for dimension in DIMENSIONS
    )
    key_usage_df = grouped_facts.agg(*aggregates).join(
        reduce(DataFrame.union, dimension_key_dfs), ["key_column", "key"], "left"
    )
    return key_usage_df.fillna({"known": False})


def dangling_keys(star: Tables, *, strict: bool = False) -> DataFrame:
    """Return non-null foreign keys missing from their dimension, each with its fact count and lowest ``sales_key``."""
    key_usage_df = aggregate_by_foreign_key(
        star,
        F.count("*").alias("fact_rows"),
        F.min("sales_key").alias("first_sales_key"),
    )
    violations_df = (
        key_usage_df.filter("key IS NOT NULL AND NOT known")
        .drop("known")
        .withColumnRenamed("key", "missing_key")
    )
    if strict:
        require_no_violations(violations_df, _ORPHAN_KEY_MESSAGE)
    return violations_df


def validate_star(star: Tables) -> None:
    """Raise ``RuleViolationError`` if any of the five tables violates a declared constraint. Scans the facts twice."""
    orphaned_keys_df = dangling_keys(star).withColumn(
        "problem", F.lit(_ORPHAN_KEY_MESSAGE)
    )
    _require_no_violations(
        _find_fact_violations(star[FACTS], "sales_key", "row_id"),
        orphaned_keys_df,
        _find_dimension_violations(star),
    )


def validate_new_facts(lines: DataFrame) -> None:
    """Raise ``RuleViolationError`` if the lines have null required fields or duplicate row ids.

    No other checks are needed because their surrogate keys have just been looked up or generated.
    """
    _require_no_violations(_find_fact_violations(lines.select(*ORDER_FIELDS), "row_id"))


def _find_fact_violations(facts_df: DataFrame, *unique_keys: str) -> DataFrame:
    keys_df = facts_df.select(
        _has_null_required_field(facts_df, FACTS).alias("lacks"), *unique_keys
    )
    counts_df = count_duplicate_ids(
        keys_df.unpivot("lacks", None, "key", "id"),
        "id",
        ["key"],
        incomplete=F.col("lacks"),
    )
    violation = F.when(F.col("incomplete") > 0, _REQUIRED_NULL_MESSAGE).when(
        F.col("surplus") > 0, "fact keys are not unique"
    )
    return counts_df.withColumn("problem", violation)


def _find_dimension_violations(star: Tables) -> DataFrame:
    def explode_keys(dimension: Dimension) -> DataFrame:
        serialized_keys = (
            F.to_json(F.struct(*key))
            for key in ([dimension.key], dimension.natural_key)
        )
        is_incomplete = _has_null_required_field(
            star[dimension.table], dimension.table
        ).alias("lacks")
        return star[dimension.table].select(
            F.lit(dimension.table), F.explode(F.array(*serialized_keys)), is_incomplete
        )

    grouped_keys = (
        reduce(DataFrame.union, map(explode_keys, DIMENSIONS))
        .toDF("table", "key", "lacks")
        .groupBy("table", "key")
    )
    violation = F.when(F.some("lacks"), _REQUIRED_NULL_MESSAGE).when(
        F.count("*") > 1, "dimension keys are not unique"
    )
    return grouped_keys.agg(violation.alias("problem"))


def _has_null_required_field(df: DataFrame, table_name: str) -> Column:
    required_columns = (
        field.name for field in WAREHOUSE_SCHEMAS[table_name] if not field.nullable
    )
    return F.expr(
        " OR ".join(
            f"{name} IS NULL" for name in required_columns if name in df.columns
        )
    )


def _require_no_violations(*result_dfs: DataFrame) -> None:
    tasks = (
        partial(df.filter(F.isnotnull("problem")).take, MAX_ERROR_EXAMPLES)
        for df in result_dfs
    )
    for examples in run_concurrently(result_dfs[0].sparkSession, tasks):
        if examples:
            raise RuleViolationError(examples[0].problem, examples)


def audit_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every required column of staging, the dimensions and the fact table."""
    return count_required_nulls(open_tables(spark, data_dir))


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys that break the warehouse's uniqueness rules."""
    return broken_unique_keys(open_tables(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign keys in the fact table."""
    return dangling_keys(open_tables(spark, data_dir))
