"""Streaming sources for input tables, read from a landing folder or replayed from a stored table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.tables import open_tables

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a folder using the input table's declared schema."""
    return (
        spark.readStream.schema(INPUT_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table in roughly ``num_batches`` micro-batches to backfill a streaming job's output.

    The table's files are streamed directly if they are in one folder and there are at least ``num_batches``
    of them; otherwise a temporary copy is streamed.
    """
    table = open_tables(spark, data_dir).tables[table_name]
    df = table.read(spark)
    if len(table.paths) != 1 or len(df.inputFiles()) < num_batches:
        table = table.with_paths([scratch_path(spark, "replay")])
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(*table.paths)
    input_files = table.read(spark).inputFiles()
    return read_parquet_stream(
        spark, table.paths[0], table_name, math.ceil(len(input_files) / num_batches)
    )
