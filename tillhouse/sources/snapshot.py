"""Snapshot-isolated reads of warehouse tables."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import TableNotFoundError
from tillhouse.sources.storage import StoragePath
from tillhouse.sources.stored_table import StoredTable

# Commit log directory of numbered JSON files; the latest one lists the current table paths.
COMMITS = "_commits"


class Snapshot:
    """Warehouse tables as of a single commit, accessed by name and isolated from later commits.

    ``notes`` holds metadata that jobs committed with the data, such as streaming progress.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(StoragePath(spark, root))
        latest_file = next(
            StoragePath(spark, f"{self.root}/{COMMITS}").matches("*.json"), None
        )
        commit = (
            json.loads(latest_file.read_text())
            if latest_file
            else {"version": 0, "notes": {}, "tables": {}}
        )
        self.version: int = commit["version"]
        self.notes: dict = commit["notes"]
        self.tables = {
            name: StoredTable.from_json(entry, self.root)
            for name, entry in commit["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise TableNotFoundError(
                f"{self.root} has no table {name}; it has {sorted(self.tables)}"
            )
        return self.tables[name].read(self.spark)

    def read_months(self, name: str, months: Iterable[date | None]) -> DataFrame:
        """Read the given months of a month-partitioned table, pruning other partitions before file listing."""
        return self.tables[name].in_months(months).read(self.spark)
