"""Repair constraint violations in a stored star schema, since file-based tables do not enforce constraints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.text import empty_as_null
from tillhouse.operators.repeats import mark_duplicates, repeated_groups
from tillhouse.plans.quality.constraints import validate_star
from tillhouse.schemas import (
    DIMENSION_KEYS,
    DIMENSIONS,
    FACTS,
    STAR_TABLES,
    WAREHOUSE_SCHEMAS,
    Dimension,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Transaction, create_shallow_clone

REMOVED_FACTS = "removed_facts"
REMOVED_FACTS_SCHEMA = StructType(
    [*WAREHOUSE_SCHEMAS[FACTS].toNullable(), StructField("reason", StringType())]
)


def repair_star(transaction: Transaction) -> None:
    """Deduplicate dimensions, set orphaned foreign keys to null, and quarantine incomplete or duplicate facts.

    Members that share a natural key are merged into the one with the lowest surrogate key. Facts without an
    order id or date are removed, and the rest are deduplicated to the lowest ``sales_key`` per row id. Removed
    rows are appended unchanged to ``removed_facts`` with the reason. The repair is idempotent, and the result
    is validated before the transaction commits.
    """
    key_mappings = run_concurrently(
        transaction.spark,
        (
            partial(_merge_duplicate_members, transaction, dimension)
            for dimension in DIMENSIONS
        ),
    )
    facts_df = transaction[FACTS]
    is_complete = F.isnotnull("order_id") & F.isnotnull("order_date")
    duplicate_groups = repeated_groups(
        facts_df.filter(is_complete), ["row_id"], F.col("sales_key"), "original"
    )
    reason = F.when(~is_complete, "missing_required").when(
        F.isnotnull("original"), "duplicate"
    )
    flagged_df = mark_duplicates(
        facts_df, ["row_id"], F.col("sales_key"), "original", duplicate_groups
    ).withColumn("reason", reason)
    for key, mapping_df in zip(DIMENSION_KEYS, key_mappings, strict=True):
        remapped_key = F.when(F.isnull("reason"), F.col("survivor")).otherwise(
            F.col(key)
        )
        flagged_df = (
            flagged_df.join(mapping_df, key, "left")
            .withColumn(key, remapped_key)
            .drop("survivor")
        )

    transaction.truncate(FACTS)
    output_schemas = {
        FACTS: WAREHOUSE_SCHEMAS[FACTS],
        REMOVED_FACTS: REMOVED_FACTS_SCHEMA,
    }
    if transaction.tables[FACTS].monthly_by:
        transaction.create(output_schemas)
        transaction.append(FACTS, flagged_df.filter(F.isnull("reason")))
        transaction.append(REMOVED_FACTS, flagged_df.filter(F.isnotnull("reason")))
    else:
        transaction.split(
            flagged_df,
            F.when(F.isnull("reason"), FACTS).otherwise(REMOVED_FACTS),
            output_schemas,
        )
    validate_star(transaction)


def _merge_duplicate_members(
    transaction: Transaction, dimension: Dimension
) -> DataFrame:
    """Keep the lowest surrogate key per natural key and return a mapping from each old key to its ``survivor``."""
    key_columns = (
        empty_as_null(name) if name == "postal_code" else name
        for name in dimension.natural_key
    )
    members_df = transaction[dimension.table].withColumn(
        "identity", F.array(*key_columns)
    )
    flagged_df = mark_duplicates(
        members_df, ["identity"], F.col(dimension.key), "original"
    )
    transaction.replace(dimension.table, flagged_df.filter(F.isnull("original")))
    return flagged_df.select(
        dimension.key, F.coalesce("original", dimension.key).alias("survivor")
    )


def repair_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a clone of the star schema and return each fact with its action: kept, rekeyed or the removal reason."""
    warehouse = create_shallow_clone(spark, data_dir, *STAR_TABLES)
    foreign_keys = F.struct(*DIMENSION_KEYS)
    before_df = warehouse[FACTS].select("sales_key", foreign_keys.alias("before"))
    with warehouse.transaction() as transaction:
        repair_star(transaction)
    columns = ("sales_key", "row_id", *DIMENSION_KEYS, "sales")
    action = (
        F.when(foreign_keys == F.col("before"), "kept")
        .otherwise("rekeyed")
        .alias("action")
    )
    retained_df = warehouse[FACTS].join(before_df, "sales_key").select(*columns, action)
    return retained_df.union(warehouse[REMOVED_FACTS].select(*columns, "reason"))
