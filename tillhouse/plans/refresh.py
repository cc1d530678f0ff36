"""The end-to-end pipeline as one restartable job: raw data, staging, star schema, reports."""

from __future__ import annotations

import logging
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.ingest.raw_input import USUAL_FORMAT, ExportFormat, read_raw
from tillhouse.plans.ingest.staging import replace_staging, upsert_staging
from tillhouse.plans.model.star import rebuild_star, update_star
from tillhouse.plans.quality.checks import publish_quality_report
from tillhouse.plans.reports.kpis import MONTHLY_TREND, publish_kpis, update_kpis
from tillhouse.plans.reports.trends import monthly_totals
from tillhouse.schemas import FACTS, RAW_FILES, RAW_LINES, WAREHOUSE_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import publish_views
from tillhouse.sources.tables import table_path
from tillhouse.sources.warehouse import (
    Transaction,
    Warehouse,
    create_scratch_warehouse,
    create_shallow_clone,
)

STAGES = ("staging", "star", "reports")

logger = logging.getLogger(__name__)


def refresh(
    spark: SparkSession,
    raw_path: str,
    warehouse_dir: str,
    *,
    export_format: ExportFormat = USUAL_FORMAT,
    incremental: bool = False,
    strict: bool = False,
    namespace: str | None = None,
    run_id: str | None = None,
    stop_after: str = STAGES[-1],
) -> list[str]:
    """Load raw data into staging, build the star schema and publish reports. Return the names of the stages run.

    The warehouse and its six tables are created if absent. The raw data overwrites their contents or, if
    ``incremental``, is upserted. With a ``namespace``, the result is also published as a SQL database.

    Each stage is a single commit that also checkpoints the run's progress. Passing the ``run_id`` of a
    stopped run resumes after its last completed stage; any other id starts a new run. Until the star
    stage commits, readers see the previous star schema, or empty tables in a new warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_id = run_id or uuid.uuid4().hex

    def load_staging(transaction: Transaction) -> None:
        transaction.create(WAREHOUSE_SCHEMAS)
        write = upsert_staging if incremental else replace_staging
        write(transaction, read_raw(spark, raw_path, export_format), strict=strict)

    steps = {
        "staging": load_staging,
        "star": partial(update_star if incremental else rebuild_star, strict=strict),
        "reports": partial(publish_reports, incremental=incremental),
    }
    checkpoint = warehouse.snapshot().notes.get("refresh", {})
    start_index = (
        STAGES.index(checkpoint["finished"]) + 1
        if checkpoint.get("run_id") == run_id
        else 0
    )
    pending_stages = list(STAGES[start_index : STAGES.index(stop_after) + 1])
    for stage in pending_stages:
        with warehouse.transaction() as transaction:
            steps[stage](transaction)
            transaction.notes["refresh"] = {"run_id": run_id, "finished": stage}
        logger.info("run %s finished its %s stage", run_id, stage)
    if namespace:
        publish_views(warehouse.snapshot(), namespace)
    return pending_stages


def publish_reports(transaction: Transaction, *, incremental: bool = False) -> None:
    """Replace the seven KPI tables and the quality report by those of the warehouse's own star.

    If ``incremental``, the KPIs are carried forward from the changed files. The checks always read the tables
    themselves, since their purpose is to notice when these are not what the loads believe.
    """
    kpi_task = (
        partial(update_kpis, transaction)
        if incremental
        else partial(publish_kpis, transaction, transaction)
    )
    run_concurrently(
        transaction.spark,
        [kpi_task, partial(publish_quality_report, transaction, transaction)],
    )


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the raw uploads and return its monthly totals."""
    warehouse = create_scratch_warehouse(spark)
    refresh(spark, table_path(data_dir, RAW_FILES), warehouse.root)
    return monthly_totals(warehouse[FACTS])


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published monthly trend of a copy of the warehouse after the raw export has been merged into it."""
    warehouse = create_shallow_clone(spark, data_dir, *WAREHOUSE_SCHEMAS)
    refresh(spark, table_path(data_dir, RAW_LINES), warehouse.root, incremental=True)
    return warehouse[MONTHLY_TREND.table]


def warehouse_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from the raw export, stopping and resuming once, and return the row count per table."""
    warehouse = create_scratch_warehouse(spark)
    run_id = uuid.uuid4().hex
    for stop_after in ("staging", "star"):
        refresh(
            spark,
            table_path(data_dir, RAW_LINES),
            warehouse.root,
            run_id=run_id,
            stop_after=stop_after,
        )
    tables = warehouse.snapshot()
    row_counts = (
        tables[name].agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in WAREHOUSE_SCHEMAS
    )
    return reduce(DataFrame.union, row_counts)
