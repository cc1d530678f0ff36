"""Build the dimension tables from staging and look up surrogate keys for order lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import require_no_violations
from tillhouse.functions.text import empty_as_null
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.ordered import number_rows
from tillhouse.schemas import (
    CUSTOMER,
    DIMENSION_KEYS,
    GEO,
    MEASURES,
    ORDER_FIELDS,
    PRODUCT,
    SHIP_MODE,
    STAGING,
    Dimension,
)
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.tables import Tables, open_tables, read_table
from tillhouse.sources.warehouse import Transaction, create_scratch_warehouse

CUSTOMER_CONFLICTS = "customer_conflicts"

logger = logging.getLogger(__name__)


def select_dimension_columns(
    df: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    """Select the dimension's columns plus any ``extra_columns``.

    Rows with a null natural key are dropped, except for geography, where incomplete locations are allowed
    and empty postal codes are normalized to null.
    """
    selected_df = df.select(*dimension.columns, *extra_columns)
    if dimension == GEO:
        return selected_df.withColumn("postal_code", empty_as_null("postal_code"))
    return selected_df.filter(F.isnotnull(*dimension.natural_key))


def deduplicate_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per natural key, resolving conflicts by taking the maximum of each attribute independently.

    For dimensions with attributes, ``variants`` counts the member's distinct attribute combinations.
    """
    # max() on strings needs a sort-based aggregate, so shrink the input with a hash-based distinct first.
    variants_df = select_dimension_columns(df, dimension).distinct()
    if not dimension.attributes:
        return variants_df
    return variants_df.groupBy(*dimension.natural_key).agg(
        *(F.max(attribute).alias(attribute) for attribute in dimension.attributes),
        F.count("*").alias("variants"),
    )


def rebuild_dimension(
    transaction: Transaction,
    staging: DataFrame,
    dimension: Dimension,
    *,
    strict: bool = False,
) -> None:
    """Overwrite a dimension from staging, assigning surrogate keys 1 to N in natural key order.

    Each customer should have one name and segment. Customers with conflicting values are written to
    ``customer_conflicts``, or fail the build if ``strict``.
    """
    keyed_df = number_rows(
        deduplicate_members(staging, dimension), dimension.natural_key, dimension.key
    )
    if dimension == CUSTOMER:
        report_conflicts(transaction, keyed_df, strict=strict)
    transaction.replace(
        dimension.table, keyed_df.withColumn("created_at", transaction.load_time)
    )


def report_conflicts(
    transaction: Transaction, customers_df: DataFrame, *, strict: bool
) -> None:
    """Write deduplicated customers with multiple ``variants`` to ``customer_conflicts``, or raise if ``strict``."""
    conflicts_df = customers_df.filter(F.col("variants") > 1).select(
        "customer_id", "variants"
    )
    if strict:
        require_no_violations(
            conflicts_df, "customers have conflicting names or segments"
        )
    logger.info(
        "%d customers have conflicting descriptions",
        transaction.replace(CUSTOMER_CONFLICTS, conflicts_df),
    )


def build_fact_rows(staging: DataFrame, star: Tables, *extra_columns: str) -> DataFrame:
    """Replace the dimension columns of order lines with surrogate keys, using null for missing or unmatched members.

    A location matches only if every field other than the postal code is non-null. If the dimension contains it
    with both a null and an empty postal code, the lower key is used to avoid join fan-out.
    """
    postal_code_default = {"postal_code": ""}
    geo_keys_df = (
        star[GEO.table]
        .fillna(postal_code_default)
        .groupBy(*GEO.natural_key)
        .agg(F.min(GEO.key).alias(GEO.key))
    )
    # Join the small dimensions first so their string columns are pruned before any shuffle join.
    lines_df = join_aggregate(
        staging.fillna(postal_code_default), geo_keys_df, GEO.natural_key
    )
    for dimension in (SHIP_MODE, PRODUCT, CUSTOMER):
        keys_df = star[dimension.table].select(*dimension.natural_key, dimension.key)
        lines_df = lines_df.join(keys_df, list(dimension.natural_key), "left")
    return lines_df.select(*extra_columns, *ORDER_FIELDS, *DIMENSION_KEYS, *MEASURES)


def _build_single_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> Snapshot:
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        rebuild_dimension(transaction, read_table(spark, data_dir, STAGING), dimension)
    return warehouse.snapshot()


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from staging, with each customer's number of attribute variants."""
    snapshot = _build_single_dimension(spark, data_dir, CUSTOMER)
    customers_df = snapshot[CUSTOMER.table].join(
        snapshot[CUSTOMER_CONFLICTS], "customer_id", "left"
    )
    return customers_df.select(CUSTOMER.key, *CUSTOMER.columns, "variants").fillna(
        {"variants": 1}
    )


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from staging."""
    return _build_single_dimension(spark, data_dir, PRODUCT)[PRODUCT.table].drop(
        "created_at"
    )


def build_dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from staging."""
    return _build_single_dimension(spark, data_dir, GEO)[GEO.table].drop("created_at")


def build_dim_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ship-mode dimension from staging."""
    return _build_single_dimension(spark, data_dir, SHIP_MODE)[SHIP_MODE.table].drop(
        "created_at"
    )


def lookup_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert staging rows to fact rows by looking up surrogate keys in the existing dimensions."""
    tables = open_tables(spark, data_dir)
    return build_fact_rows(tables[STAGING], tables)
