"""Streaming ingestion of raw records into staging, and of processed files into a typed table with a load log."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.operators.joins import build_key_range_filter
from tillhouse.operators.repeats import repeated_groups
from tillhouse.plans.ingest.cleaning import (
    DUPLICATE,
    QUARANTINE_SCHEMA,
    judge_for_staging,
    lost_lines,
    with_row_id,
)
from tillhouse.plans.ingest.load import judge_files, loadable_lines, type_records
from tillhouse.plans.ingest.raw_input import LINEAGE, from_split_records
from tillhouse.schemas import (
    FIELDS,
    PROCESSED_FILES,
    RAW_LINES,
    STAGING,
    WAREHOUSE_SCHEMAS,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import (
    TEXT_OPTIONS,
    UTF_8,
    CsvFiles,
    label_file_lines,
    from_archive,
    assemble_csv_files,
    with_hidden_files,
)
from tillhouse.sources.scratch import materialize, materialize_with_count
from tillhouse.sources.warehouse import Transaction, Warehouse, create_scratch_warehouse
from tillhouse.streaming.sink import run_available_now, commit_batches
from tillhouse.streaming.sources import replay_table

LIVE_STAGING = "live_staging"
LIVE_QUARANTINE = "live_rejected_records"
LOADED_LINES = "live_loaded_lines"
LOAD_LOG = "live_load_log"

# Staged rows retain line_no so that late-arriving records can be deduplicated against them.
LIVE_STAGING_SCHEMA = StructType(
    [*WAREHOUSE_SCHEMAS[STAGING], QUARANTINE_SCHEMA["line_no"]]
)


def maintain_staging(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Stage incoming raw records, keeping the lowest ``line_no`` per row id regardless of arrival order.

    A staged row can therefore become a duplicate after its raw text has been discarded. To keep the quarantine
    table independent of arrival order, all duplicates are recorded by file, position and row id, without raw fields.
    """
    return commit_batches(records, warehouse, LIVE_STAGING, _stage_batch)


def _stage_batch(transaction: Transaction, batch: DataFrame) -> None:
    """Validate a batch, deduplicate it by row id against earlier batches, and route rows to staging or quarantine."""
    output_schemas = {
        LIVE_STAGING: LIVE_STAGING_SCHEMA,
        LIVE_QUARANTINE: QUARANTINE_SCHEMA,
    }
    raw = from_split_records(batch)
    duplicate_ids_df = None
    if LIVE_STAGING in transaction:
        incoming_df = materialize(
            with_row_id(raw.records).select("id", "line_no"), "arrivals"
        )
        existing_df = (
            _get_first_record_per_row_id(transaction)
            .withColumn("id", F.col("row_id"))
            .filter(build_key_range_filter(incoming_df, "id"))
        )
        combined_df = incoming_df.union(existing_df.select(incoming_df.columns))
        duplicate_ids_df = repeated_groups(
            combined_df, ["id"], raw.position, "original"
        )
        _mark_superseded_as_duplicates(
            transaction,
            existing_df.join(duplicate_ids_df, "id").filter("original < line_no"),
        )
    validated_df = judge_for_staging(raw, repeated_ids=duplicate_ids_df).withColumn(
        "loaded_at", transaction.load_time
    )
    validated_df = validated_df.withColumn(
        "raw", F.when(F.col("reason") != DUPLICATE, F.col("raw"))
    )
    transaction.split(
        validated_df,
        F.when(F.isnull("reason"), LIVE_STAGING).otherwise(LIVE_QUARANTINE),
        output_schemas,
    )


def _get_first_record_per_row_id(transaction: Transaction) -> DataFrame:
    """Return the current first record for each row id, whether staged or rejected."""
    staged_df = transaction[LIVE_STAGING].select(*LINEAGE, "row_id")
    return staged_df.union(
        lost_lines(transaction[LIVE_QUARANTINE]).select(staged_df.columns)
    )


def _mark_superseded_as_duplicates(
    transaction: Transaction, superseded_df: DataFrame
) -> None:
    """Quarantine as duplicates the records superseded by one with the same row id and a lower ``line_no``."""
    line_numbers_df, superseded_count = materialize_with_count(
        superseded_df.select("line_no"), "overtaken"
    )
    if not superseded_count:
        return
    duplicates_df = (
        _get_first_record_per_row_id(transaction)
        .filter(build_key_range_filter(line_numbers_df, "line_no"))
        .join(line_numbers_df, "line_no", "left_semi")
    )
    delete_tasks = (
        partial(transaction.merge, table, line_numbers_df)
        for table in (LIVE_STAGING, LIVE_QUARANTINE)
    )
    run_concurrently(transaction.spark, delete_tasks)
    transaction.append(
        LIVE_QUARANTINE, duplicates_df.withColumn("reason", F.lit(DUPLICATE))
    )


def load_archived_files(archive: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load each file in a stream of (file_name, content) rows atomically and only once."""
    return _load_files(archive.select("file_name", "content"), from_archive, warehouse)


def load_arriving_files(
    folder: str,
    warehouse: Warehouse,
    files_per_batch: int = 1000,
    encoding: str = UTF_8,
) -> DataStreamWriter:
    """Load each processed CSV file that arrives in a folder atomically and only once.

    A file that Spark treats as hidden does not trigger a batch, but is logged as rejected in the next one.
    """
    text_df = warehouse.spark.readStream.option(
        "maxFilesPerTrigger", files_per_batch
    ).text(folder, **TEXT_OPTIONS)
    lines_df = label_file_lines(text_df, encoding)
    return _load_files(
        lines_df,
        lambda batch: with_hidden_files(assemble_csv_files(batch, folder), folder),
        warehouse,
    )


def _load_files(
    stream_df: DataFrame,
    parse_files: Callable[[DataFrame], CsvFiles],
    warehouse: Warehouse,
) -> DataStreamWriter:
    def load_batch(transaction: Transaction, batch: DataFrame) -> None:
        csv_files = parse_files(batch)
        pending_files_df = csv_files.headers.select("file_name", "fault")
        if LOAD_LOG in transaction:
            pending_files_df = pending_files_df.join(
                transaction[LOAD_LOG], "file_name", "left_anti"
            )
        typed_df = materialize(type_records(csv_files.records), "typed-records")
        log_df = materialize(judge_files(pending_files_df, typed_df), "load-log")
        valid_df = loadable_lines(typed_df, log_df).withColumn(
            "loaded_at", transaction.load_time
        )
        run_concurrently(
            transaction.spark,
            [
                lambda: transaction.append(LOAD_LOG, log_df),
                lambda: transaction.append(LOADED_LINES, valid_df),
            ],
        )

    return commit_batches(stream_df, warehouse, LOAD_LOG, load_batch)


def stream_stage_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full raw export as a stream and return the staging table."""
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        maintain_staging(replay_table(spark, data_dir, RAW_LINES), warehouse)
    )
    return warehouse[LIVE_STAGING].select(*FIELDS, "source_file")


def stream_load_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all processed files as a stream and return the load log."""
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        load_archived_files(replay_table(spark, data_dir, PROCESSED_FILES), warehouse)
    )
    return warehouse[LOAD_LOG]
