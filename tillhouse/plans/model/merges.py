"""Incremental loads from staging into an existing star schema. Surrogate keys never change once assigned."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    build_key_range_filter,
    join_null_safe,
    with_dimension_attributes,
)
from tillhouse.operators.ordered import number_new_ids, number_rows
from tillhouse.operators.repeats import keep_first, find_duplicate_rows
from tillhouse.plans.model.dimensions import (
    select_dimension_columns,
    deduplicate_members,
    build_fact_rows,
)
from tillhouse.plans.quality.constraints import validate_new_facts
from tillhouse.schemas import (
    CUSTOMER,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACTS,
    GEO,
    MEASURES,
    ORDER_FIELDS,
    PRODUCT,
    STAGING,
    STAR_TABLES,
    WAREHOUSE_SCHEMAS,
    Dimension,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, materialize_with_count
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Transaction, create_shallow_clone

# Metadata entry that marks the stored facts as unique by row id and records their maximum keys.
KEYS_IN_USE = "fact_keys_in_use"


def highest_keys(rows: DataFrame, *keys: str) -> dict[str, int]:
    """Return the maximum of each key column, or 0 if it has no non-null values."""
    return (
        rows.agg(*(F.coalesce(F.max(key), F.lit(0)).alias(key) for key in keys))
        .first()
        .asDict()
    )


def extend_dimension(
    transaction: Transaction, staging: DataFrame, dimension: Dimension, above: int = 0
) -> None:
    """Insert new members from staging, with surrogate keys greater than both the current maximum and ``above``."""
    transaction.create({dimension.table: dimension.schema})
    existing_df = select_dimension_columns(
        transaction[dimension.table], dimension
    ).select(*dimension.natural_key)
    new_df = join_null_safe(
        deduplicate_members(staging, dimension),
        existing_df,
        dimension.natural_key,
        "left_anti",
    )
    transaction.append(
        dimension.table, _assign_surrogate_keys(transaction, new_df, dimension, above)
    )


def upsert_customers(transaction: Transaction, staging: DataFrame) -> None:
    """Upsert each customer's name and segment from their latest order line. Nulls do not overwrite existing values."""
    lines_df = select_dimension_columns(staging, CUSTOMER, "order_date", "row_id")
    latest_df = keep_first(
        lines_df, CUSTOMER.natural_key, [F.desc("order_date"), F.desc("row_id")]
    )
    _upsert_members(transaction, latest_df, CUSTOMER, F.coalesce)


def upsert_products(transaction: Transaction, staging: DataFrame) -> None:
    """Upsert products, keeping the maximum value seen for each attribute to match a full rebuild."""
    _upsert_members(
        transaction, deduplicate_members(staging, PRODUCT), PRODUCT, F.greatest
    )


def _upsert_members(
    transaction: Transaction,
    incoming_df: DataFrame,
    dimension: Dimension,
    resolve: Callable[[str, str], Column],
) -> None:
    """Upsert one row per member into a dimension. ``resolve`` chooses between the incoming and existing values."""
    transaction.create({dimension.table: dimension.schema})
    natural_key = list(dimension.natural_key)
    attributes = F.struct(*dimension.attributes)
    existing_df = transaction[dimension.table].select(
        *natural_key, dimension.key, "created_at", attributes.alias("stored")
    )
    is_new = F.isnull(dimension.key)
    changes_df = (
        incoming_df.select(*dimension.columns)
        .join(existing_df, natural_key, "left")
        .withColumns(
            {name: resolve(name, f"stored.{name}") for name in dimension.attributes}
        )
        .filter(is_new | (attributes != F.col("stored")))
        .select(dimension.schema.names)
    )
    changes_df, new_count = materialize_with_count(changes_df, "member-changes", is_new)
    upserts_df = updates_df = changes_df.filter(~is_new)
    if new_count:
        upserts_df = updates_df.unionByName(
            _assign_surrogate_keys(transaction, changes_df.filter(is_new), dimension)
        )
    transaction.merge(
        dimension.table, outdated=updates_df.select(dimension.key), rows=upserts_df
    )


def _assign_surrogate_keys(
    transaction: Transaction, new_df: DataFrame, dimension: Dimension, above: int = 0
) -> DataFrame:
    max_key = max(
        above, highest_keys(transaction[dimension.table], dimension.key)[dimension.key]
    )
    keyed_df = number_rows(
        new_df.select(*dimension.columns),
        dimension.natural_key,
        dimension.key,
        after=max_key,
    )
    return keyed_df.withColumn("created_at", transaction.load_time)


def merge_into_star(transaction: Transaction, staging: DataFrame) -> int:
    """Insert new dimension members, upsert the facts by row id, and return the previous maximum ``sales_key``.

    An incoming line replaces the existing fact with the same row id and reuses its key. New members get keys
    that no fact references, since an orphaned foreign key could otherwise resolve to an unrelated member.
    The new facts are validated before the transaction commits.

    If the fact table is unchanged since the last rebuild or merge, it is read with a range filter on the incoming
    row ids. Otherwise it is first scanned for its maximum keys and deduplicated to the lowest key per row id.
    """
    transaction.create({name: WAREHOUSE_SCHEMAS[name] for name in STAR_TABLES})
    existing_df = transaction[FACTS]
    key_metadata = transaction.notes.get(KEYS_IN_USE, {})
    if key_metadata.get("files") == _hash_fact_file_paths(transaction):
        max_keys, duplicates_df, existing_df = (
            key_metadata["highest"],
            None,
            existing_df.filter(build_key_range_filter(staging, "row_id")),
        )
    else:
        max_keys = highest_keys(existing_df, "sales_key", *DIMENSION_KEYS)
        duplicates_df = find_duplicate_rows(
            existing_df.select("row_id", "sales_key"),
            ["row_id"],
            "sales_key",
            "first_key",
        )
    row_ids_df = staging.select("row_id")
    matched_df = (
        existing_df.join(row_ids_df, "row_id", "left_semi")
        .groupBy("row_id")
        .agg(F.min("sales_key").alias("sales_key"))
    )
    dimension_tasks = (
        partial(
            extend_dimension,
            transaction,
            staging,
            dimension,
            max_keys.get(dimension.key, 0),
        )
        for dimension in DIMENSIONS
    )
    matched_df, *_ = run_concurrently(
        transaction.spark,
        [partial(materialize, matched_df, "replaced-facts"), *dimension_tasks],
    )

    lines_df = build_fact_rows(staging, transaction).join(matched_df, "row_id", "left")
    lines_df = number_new_ids(
        lines_df, row_ids_df, matched_df, "new_key", after=max_keys["sales_key"]
    )
    facts_df = lines_df.withColumns(
        {
            "sales_key": F.coalesce("sales_key", "new_key"),
            "loaded_at": transaction.load_time,
        }
    )
    outdated_df = matched_df.select("sales_key")
    if duplicates_df is not None:
        outdated_df = materialize(
            outdated_df.union(duplicates_df.select("sales_key")), "outdated-facts"
        )
    transaction.merge(FACTS, outdated_df)
    existing_path_count = len(transaction.tables[FACTS].paths)
    transaction.append(FACTS, facts_df)
    table = transaction.tables[FACTS]
    appended_df = table.with_paths(table.paths[existing_path_count:]).read(
        transaction.spark
    )
    post_write_tasks = [
        partial(highest_keys, appended_df, "sales_key"),
        partial(validate_new_facts, appended_df),
    ]
    appended_max_keys, _ = run_concurrently(transaction.spark, post_write_tasks)
    record_fact_key_metadata(
        transaction,
        {
            **max_keys,
            "sales_key": max(max_keys["sales_key"], appended_max_keys["sales_key"]),
        },
    )
    return max_keys["sales_key"]


def record_fact_key_metadata(
    transaction: Transaction, max_keys: Mapping[str, int]
) -> None:
    """Mark the facts as unique by row id and record ``max_keys`` for the sales key and any orphaned foreign keys.

    The metadata includes a hash of the table's file paths, so it is invalidated when another job changes the files.
    """
    transaction.notes[KEYS_IN_USE] = {
        "files": _hash_fact_file_paths(transaction),
        "highest": dict(max_keys),
    }


def _hash_fact_file_paths(transaction: Transaction) -> str:
    paths = transaction.tables[FACTS].to_json(transaction.root)["paths"]
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()


def merge_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into a clone of the customer dimension and return each row with its merge action."""
    warehouse = create_shallow_clone(spark, data_dir, CUSTOMER.table)
    attributes = F.struct(*CUSTOMER.attributes)
    before_df = warehouse[CUSTOMER.table].select(
        CUSTOMER.key, attributes.alias("before")
    )
    with warehouse.transaction() as transaction:
        upsert_customers(transaction, read_table(spark, data_dir, STAGING))
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(attributes == F.col("before"), "unchanged")
        .otherwise("updated")
    )
    merged_df = warehouse[CUSTOMER.table].join(before_df, CUSTOMER.key, "left")
    return merged_df.select(CUSTOMER.key, *CUSTOMER.columns, action.alias("action"))


def merge_dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into a clone of the geography dimension and return the staging locations with their keys."""
    warehouse = create_shallow_clone(spark, data_dir, GEO.table)
    staging = read_table(spark, data_dir, STAGING)
    locations_df = materialize(deduplicate_members(staging, GEO), "places")
    with warehouse.transaction() as transaction:
        extend_dimension(transaction, locations_df, GEO)
    merged_df = select_dimension_columns(
        warehouse[GEO.table], GEO, GEO.key, "created_at"
    )
    return (
        join_null_safe(merged_df, locations_df, GEO.natural_key, "left_semi")
        .groupBy(*GEO.natural_key)
        .agg(
            F.min(GEO.key).alias(GEO.key),
            F.every(F.col("created_at") == transaction.load_time).alias("inserted"),
        )
        .select(GEO.key, *GEO.natural_key, "inserted")
    )


def merge_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into a clone of the star schema and return each fact with its merge action."""
    warehouse = create_shallow_clone(spark, data_dir, *STAR_TABLES)
    with warehouse.transaction() as transaction:
        previous_max_key = merge_into_star(
            transaction, read_table(spark, data_dir, STAGING)
        )
    action = (
        F.when(F.col("sales_key") > previous_max_key, "inserted")
        .when(F.col("loaded_at") == transaction.load_time, "replaced")
        .otherwise("kept")
    )
    star = warehouse.snapshot()
    attributes = ("customer_id", "product_id", "ship_mode", "city", "region")
    enriched_df = with_dimension_attributes(star[FACTS], star, *attributes)
    return enriched_df.select(
        "sales_key", *ORDER_FIELDS, *attributes, *MEASURES, action.alias("action")
    )
