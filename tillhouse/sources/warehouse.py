"""A file-based warehouse with atomic multi-table transactions.

Spark's writers commit one folder at a time, and an overwrite deletes the existing rows first. A star schema
needs stronger guarantees: five tables must become visible atomically, and a failed load must leave the
previous version readable. Every write therefore goes to a new folder, and a small versioned JSON manifest
lists each table's folders. Publishing the next manifest commits the transaction. Committed data is never
modified or deleted.

A warehouse supports one writer at a time; a concurrent writer is detected when it commits.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.errors import ConcurrentCommitError
from tillhouse.operators.joins import build_key_range_filter
from tillhouse.schemas import WAREHOUSE_SCHEMAS
from tillhouse.session import job_settings
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.snapshot import COMMITS, Snapshot
from tillhouse.sources.storage import OwnedFolder, StoragePath, path_of
from tillhouse.sources.stored_table import StoredTable
from tillhouse.sources.tables import open_tables

_DESTINATION = "table"


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until committed.

    Multiple threads may write concurrently, provided they write to different tables.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.started_at = datetime.now(UTC)
        self._drafts: list[OwnedFolder] = []
        self._unchanged = self._commit_text()

    @property
    def load_time(self) -> Column:
        """The load timestamp for all writes in this transaction, constant across tasks and retries."""
        return F.lit(self.started_at)

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create an empty table for each name that does not already exist."""
        for name, schema in schemas.items():
            self.tables.setdefault(name, StoredTable(schema))

    def truncate(self, name: str) -> None:
        """Remove all rows from a table."""
        self._set_paths(name, ())

    def attach(self, name: str, paths: Iterable[str]) -> None:
        """Add existing files or folders to a table without copying them."""
        new_paths = [str(StoragePath(self.spark, path)) for path in paths]
        self._set_paths(name, [*self.tables[name].paths, *new_paths])

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        file_format: str = "parquet",
        monthly_by: str | None = None,
    ) -> int:
        """Overwrite a table with ``rows`` and return the number of rows written.

        ``monthly_by`` names the date column used to partition this and subsequent writes by month.
        """
        monthly_by = monthly_by or (
            self.tables[name].monthly_by if name in self else None
        )
        self.tables[name] = StoredTable(
            WAREHOUSE_SCHEMAS.get(name, rows.schema), (), file_format, monthly_by
        )
        return self.append(name, rows)

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows to a table, creating it if needed, and return the number written. Columns match by name."""
        self.create({name: WAREHOUSE_SCHEMAS.get(name, rows.schema)})
        table = self.tables[name]
        written, row_count = table.write(rows, self._new_folder(name))
        self._set_paths(name, table.paths + written.paths)
        return row_count

    def split(
        self, rows: DataFrame, destination: Column, schemas: Mapping[str, StructType]
    ) -> dict[str, int]:
        """Append each row to the table named by ``destination`` in one pass, and return row counts per table."""
        self.create(schemas)
        folder = self._new_folder(next(iter(schemas)))
        observation = Observation()
        columns = dict.fromkeys(
            column for schema in schemas.values() for column in schema.names
        )
        count_exprs = [
            F.count_if(F.col(_DESTINATION) == name).alias(name) for name in schemas
        ]
        routed_df = rows.select(*columns, destination.alias(_DESTINATION)).observe(
            observation, *count_exprs
        )
        routed_df.write.partitionBy(_DESTINATION).parquet(str(folder))
        written_partitions = folder.child_names()
        for name in schemas:
            if f"{_DESTINATION}={name}" in written_partitions:
                self.attach(name, [f"{folder}/{_DESTINATION}={name}"])
        return observation.get

    def replace_months(
        self, name: str, months: Iterable[date | None], rows: DataFrame
    ) -> None:
        """Overwrite the given month partitions with ``rows``, leaving other partitions unchanged."""
        months, table = list(months), self.tables[name]
        replaced_paths = set(table.in_months(months).paths)
        written, _ = table.write(rows, self._new_folder(name))
        if written.in_months(months) != written:
            raise ValueError(
                f"some rows for {name} lie outside the months being replaced"
            )
        self._set_paths(
            name,
            [
                *(path for path in table.paths if path not in replaced_paths),
                *written.paths,
            ],
        )

    def merge(
        self, name: str, outdated: DataFrame, rows: DataFrame | None = None
    ) -> None:
        """Delete existing rows whose key is in ``outdated``, a single-column DataFrame, and insert ``rows``.

        Only files containing matching rows are rewritten. ``outdated`` is evaluated more than once.
        """
        (key,) = outdated.columns
        range_filter = build_key_range_filter(outdated, key)
        affected_df = self._take_files(
            name, lambda df: df.filter(range_filter).join(outdated, key, "left_semi")
        )
        if affected_df is not None:
            retained_df = affected_df.join(outdated, key, "left_anti")
            rows = (
                retained_df
                if rows is None
                else retained_df.unionByName(rows.select(retained_df.columns))
            )
        if rows is not None:
            self.append(name, rows)

    def update(
        self, name: str, condition: Column, assignments: Mapping[str, Column]
    ) -> None:
        """Update the rows that match ``condition``, rewriting only the files that contain them."""
        affected_df = self._take_files(name, lambda df: df.filter(condition))
        if affected_df is not None:
            updates = {
                column: F.when(condition, value).otherwise(F.col(column))
                for column, value in assignments.items()
            }
            self.append(name, affected_df.withColumns(updates))

    def commit(self) -> None:
        """Commit pending changes, if there are any."""
        manifest_json = self._commit_text()
        commit_file = StoragePath(
            self.spark, f"{self.root}/{COMMITS}/{self.version + 1:012d}.json"
        )
        if manifest_json != self._unchanged and not commit_file.publish_text(
            manifest_json
        ):
            self.roll_back()
            raise ConcurrentCommitError(
                f"{self.root} has changed since version {self.version}"
            )
        self._drafts.clear()

    def roll_back(self) -> None:
        """Delete the uncommitted folders written by this transaction."""
        for folder in self._drafts:
            folder.discard()

    def _take_files(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Detach files containing a matching row from the table and return all their rows, or None if none match."""
        table = self.tables[name]
        if not table.paths:
            return None
        existing_df = self[name]
        matched_files_df = (
            filter_fn(existing_df.withColumn("_file", F.col("_metadata.file_path")))
            .select("_file")
            .distinct()
        )
        # Safe to collect: at most one path per table file, and Spark has already listed those to plan the scan.
        affected_paths = {path_of(row["_file"]) for row in matched_files_df.collect()}
        if not affected_paths:
            return None
        self._set_paths(
            name,
            sorted(
                {path_of(file) for file in existing_df.inputFiles()} - affected_paths
            ),
        )
        return table.with_paths(sorted(affected_paths)).read(self.spark)

    def _new_folder(self, name: str) -> OwnedFolder:
        folder = OwnedFolder(self.spark, f"{self.root}/{name}", f"v{self.version + 1}")
        self._drafts.append(folder)
        return folder

    def _set_paths(self, name: str, paths: Iterable[str]) -> None:
        self.tables[name] = self.tables[name].with_paths(paths)

    def _commit_text(self) -> str:
        tables = {name: table.to_json(self.root) for name, table in self.tables.items()}
        return json.dumps(
            {"version": self.version + 1, "notes": self.notes, "tables": tables}
        )


class Warehouse:
    """A namespace of tables under one root folder, which is created by the first commit."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(StoragePath(spark, root))

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self.root)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the changes made in the ``with`` block, or roll them back if it raises."""
        transaction = Transaction(self.spark, self.root)
        try:
            with job_settings(self.spark):
                yield transaction
        except BaseException:
            transaction.roll_back()
            raise
        transaction.commit()


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that lasts for the lifetime of the application."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_shallow_clone(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Clone the named input tables into a scratch warehouse, without copying or modifying their files."""
    warehouse = create_scratch_warehouse(spark)
    source_tables = open_tables(spark, data_dir).tables
    with warehouse.transaction() as transaction:
        transaction.tables.update({name: source_tables[name] for name in table_names})
    return warehouse
