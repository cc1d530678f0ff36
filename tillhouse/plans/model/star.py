"""Load the star schema from staging, by full rebuild or incremental merge."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import with_dimension_attributes
from tillhouse.operators.ordered import number_stored_rows
from tillhouse.plans.model.dimensions import (
    select_dimension_columns,
    deduplicate_members,
    rebuild_dimension,
    report_conflicts,
    build_fact_rows,
)
from tillhouse.plans.model.merges import merge_into_star, record_fact_key_metadata
from tillhouse.plans.quality.constraints import validate_star
from tillhouse.schemas import (
    CUSTOMER,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACTS,
    FIELDS,
    STAGING,
    WAREHOUSE_SCHEMAS,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Transaction, create_shallow_clone

# Metadata entry for the watermark: the star schema reflects staging up to this load time.
STAR_AS_OF = "star_as_of"


def rebuild_star(transaction: Transaction, *, strict: bool = False) -> None:
    """Rebuild the four dimensions and the fact table from staging, restarting all surrogate keys at 1.

    The written tables are validated before the transaction commits. With ``strict``, customers
    with conflicting attributes also fail the build.
    """
    staging = transaction[STAGING]
    transaction.create(WAREHOUSE_SCHEMAS)
    dimension_tasks = [
        partial(rebuild_dimension, transaction, staging, dimension, strict=strict)
        for dimension in DIMENSIONS
    ]
    lines_df, *_ = run_concurrently(
        transaction.spark,
        [partial(number_stored_rows, staging, "sales_key"), *dimension_tasks],
    )
    facts_df = build_fact_rows(lines_df, transaction, "sales_key")
    fact_count = transaction.replace(
        FACTS, facts_df.withColumn("loaded_at", transaction.load_time)
    )
    validate_star(transaction)
    record_fact_key_metadata(transaction, {"sales_key": fact_count})
    transaction.notes[STAR_AS_OF] = transaction.started_at.isoformat()


def update_star(transaction: Transaction, *, strict: bool = False) -> None:
    """Merge the staging rows loaded after the watermark into the star schema, or all rows on the first run.

    Customers whose attributes conflict within the batch or differ from the dimension are written to
    ``customer_conflicts``, or fail the update if ``strict``.
    """
    lines_df = transaction[STAGING]
    watermark = transaction.notes.get(STAR_AS_OF)
    if watermark:
        lines_df = lines_df.filter(
            F.col("loaded_at") > datetime.fromisoformat(watermark)
        )
    transaction.create(WAREHOUSE_SCHEMAS)
    incoming_df = materialize(
        select_dimension_columns(lines_df, CUSTOMER).distinct(), "customers"
    )
    existing_df = select_dimension_columns(transaction[CUSTOMER.table], CUSTOMER).join(
        incoming_df, "customer_id", "left_semi"
    )
    report_conflicts(
        transaction,
        deduplicate_members(incoming_df.unionByName(existing_df), CUSTOMER),
        strict=strict,
    )
    merge_into_star(transaction, lines_df)
    transaction.notes[STAR_AS_OF] = transaction.started_at.isoformat()


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from staging and return its facts joined to their dimension attributes."""
    warehouse = create_shallow_clone(spark, data_dir, STAGING)
    with warehouse.transaction() as transaction:
        rebuild_star(transaction)
    star = warehouse.snapshot()
    return with_dimension_attributes(star[FACTS], star, *FIELDS).select(
        *FIELDS, "sales_key", *DIMENSION_KEYS
    )
