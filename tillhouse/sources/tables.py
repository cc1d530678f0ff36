"""Read input tables by name from a warehouse or a directory of ``<name>.parquet`` datasets."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.stored_table import StoredTable


class Tables(Protocol):
    """Table lookup by name, as provided by a snapshot, a transaction or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table stored outside a warehouse, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open the tables in ``data_dir`` with their declared schemas. Warehouse tables are pinned to one commit."""
    snapshot = Snapshot(spark, data_dir)
    for name, schema in INPUT_SCHEMAS.items():
        snapshot.tables.setdefault(
            name, StoredTable(schema, (table_path(snapshot.root, name),))
        )
    return snapshot


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return open_tables(spark, data_dir)[name]


def ensure_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Rebalance ``df`` before expensive per-row work if its scan has too few splits to use all cores."""
    spark = df.sparkSession
    scanned_bytes = int(
        str(
            df._jdf.queryExecution()
            .optimizedPlan()
            .collectLeaves()
            .head()
            .stats()
            .sizeInBytes()
        )
    )
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    file_count = len(df.inputFiles())
    split_count = max(file_count, scanned_bytes // max_split_bytes) if file_count else 0
    return (
        df.hint("rebalance", *unique_key)
        if split_count < spark.sparkContext.defaultParallelism
        else df
    )
