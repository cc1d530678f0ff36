"""Load raw records directly into the staging table, as a full refresh or an upsert."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import require_no_violations
from tillhouse.plans.ingest.cleaning import (
    QUARANTINE,
    QUARANTINE_SCHEMA,
    REFUSED_FILES,
    judge_for_staging,
    lost_lines,
)
from tillhouse.plans.ingest.raw_input import RawInput, read_raw
from tillhouse.schemas import RAW_LINES, STAGING, WAREHOUSE_SCHEMAS
from tillhouse.sources.tables import table_path
from tillhouse.sources.warehouse import (
    Transaction,
    create_scratch_warehouse,
    create_shallow_clone,
)

CLEAN_LINES = "clean_lines"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingReport:
    """Loaded and quarantined row counts, and the timestamp set on the loaded rows."""

    loaded_rows: int
    quarantined_rows: int
    loaded_at: datetime


def replace_staging(
    transaction: Transaction, raw: RawInput, *, strict: bool = False
) -> StagingReport:
    """Overwrite the staging table with the valid records in ``raw``.

    A rejected file or a dropped order line fails the load if ``strict`` is set, or if the load would leave
    a previously populated table empty.
    """
    report = _write_clean_lines(transaction, raw, strict)
    if not report.loaded_rows and not transaction[STAGING].isEmpty():
        raw.require_all_files()
        _require_no_lost_lines(transaction)
    transaction.truncate(STAGING)
    transaction.attach(STAGING, transaction.tables[CLEAN_LINES].paths)
    return report


def upsert_staging(
    transaction: Transaction, raw: RawInput, *, strict: bool = False
) -> StagingReport:
    """Upsert the valid records in ``raw`` into staging, keyed on ``row_id``."""
    report = _write_clean_lines(transaction, raw, strict)
    transaction.merge(STAGING, outdated=transaction[CLEAN_LINES].select("row_id"))
    transaction.attach(STAGING, transaction.tables[CLEAN_LINES].paths)
    return report


def quarantine_records(
    transaction: Transaction, raw: RawInput, *, strict: bool = False
) -> int:
    """Dry-run a load: quarantine the rejected records and return their count, without modifying staging."""
    metrics = Observation()
    validated = (
        judge_for_staging(raw)
        .select(QUARANTINE_SCHEMA.names)
        .observe(metrics, F.count("*").alias("records"))
    )
    rejected_count = transaction.replace(
        QUARANTINE, validated.filter(F.isnotnull("reason"))
    )
    logger.info(
        "%d of %d records cannot be staged", rejected_count, metrics.get["records"]
    )
    if strict:
        _require_no_lost_lines(transaction)
    return rejected_count


def fill_missing_source_file(transaction: Transaction, loaded_path: str) -> None:
    """Backfill null ``source_file`` values in staging with the name of the loaded file."""
    transaction.update(
        STAGING,
        F.isnull("source_file"),
        {"source_file": F.lit(PurePosixPath(loaded_path).name)},
    )


def _write_clean_lines(
    transaction: Transaction, raw: RawInput, strict: bool
) -> StagingReport:
    """Split this load's records into the clean lines and quarantine tables in a single pass.

    Clean lines are written with the staging schema so their files can be attached to staging without a rewrite.
    """
    output_schemas = {
        CLEAN_LINES: WAREHOUSE_SCHEMAS[STAGING],
        QUARANTINE: QUARANTINE_SCHEMA,
    }
    transaction.create({STAGING: WAREHOUSE_SCHEMAS[STAGING], **output_schemas})
    for name in output_schemas:
        transaction.truncate(name)
    validated = judge_for_staging(raw).withColumn("loaded_at", transaction.load_time)
    counts = transaction.split(
        validated,
        F.when(F.isnull("reason"), CLEAN_LINES).otherwise(QUARANTINE),
        output_schemas,
    )
    if raw.refused_files is not None:
        transaction.replace(REFUSED_FILES, raw.refused_files)
    if strict:
        raw.require_all_files()
        _require_no_lost_lines(transaction)
    report = StagingReport(
        counts[CLEAN_LINES], counts[QUARANTINE], transaction.started_at
    )
    logger.info("%s", report)
    return report


def _require_no_lost_lines(transaction: Transaction) -> None:
    require_no_violations(
        lost_lines(transaction[QUARANTINE]).drop("raw"), "order lines cannot be staged"
    )


def stage_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export and return the resulting staging table."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        replace_staging(transaction, read_raw(spark, table_path(data_dir, RAW_LINES)))
    return warehouse[STAGING].drop("loaded_at")


def quarantine_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw export records that cannot be staged, each with its first applicable rejection reason."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        quarantine_records(
            transaction, read_raw(spark, table_path(data_dir, RAW_LINES))
        )
    return warehouse[QUARANTINE].select(
        "line_no", "source_file", F.col("raw.row_id").alias("raw_row_id"), "reason"
    )


def merge_raw_into_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw export into a clone of staging and return each row with its merge action."""
    warehouse = create_shallow_clone(spark, data_dir, STAGING)
    existing_ids = warehouse[STAGING].select("row_id", F.lit(True).alias("was_stored"))
    with warehouse.transaction() as transaction:
        report = upsert_staging(
            transaction, read_raw(spark, table_path(data_dir, RAW_LINES))
        )
    action = (
        F.when(F.col("loaded_at") != report.loaded_at, "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    merged = warehouse[STAGING].join(existing_ids, "row_id", "left")
    return merged.withColumn("action", action).drop("loaded_at", "was_stored")


def backfill_lineage(
    spark: SparkSession,
    data_dir: str,
    loaded_path: str = "data/processed/orders_clean.csv",
) -> DataFrame:
    """Backfill missing ``source_file`` values in a clone of staging and return its lineage columns."""
    warehouse = create_shallow_clone(spark, data_dir, STAGING)
    with warehouse.transaction() as transaction:
        fill_missing_source_file(transaction, loaded_path)
    return warehouse[STAGING].select("row_id", "source_file", "loaded_at")
