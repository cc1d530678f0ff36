"""Physical file layout of a warehouse table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.storage import StoragePath

# Standard CSV that round-trips losslessly. Multiline files are not splittable by Spark's reader,
# so cap the number of records per file.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}

_MONTH_PARTITION_COLUMN = "order_month"
_NULL_MONTH_PARTITION = "none"


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and the paths of its data files or directories.

    ``monthly_by`` names the date column used to partition the table by month.
    """

    schema: StructType
    paths: tuple[str, ...] = ()
    file_format: str = "parquet"
    monthly_by: str | None = None

    @classmethod
    def from_json(cls, entry: dict, root: str) -> StoredTable:
        """Deserialize the output of ``to_json``, resolving relative paths against ``root``."""
        paths = tuple(
            path if urlsplit(path).scheme else f"{root}/{path}"
            for path in entry["paths"]
        )
        return cls(
            StructType.fromJson(entry["schema"]),
            paths,
            entry["file_format"],
            entry["monthly_by"],
        )

    def to_json(self, root: str) -> dict:
        """The table with its paths relative to ``root``, so that the warehouse can be moved or copied."""
        paths = [path.removeprefix(f"{root}/") for path in self.paths]
        return {**vars(self), "schema": self.schema.jsonValue(), "paths": paths}

    def with_paths(self, paths: Iterable[str]) -> StoredTable:
        """Return a copy of this table with the given data paths."""
        return replace(self, paths=tuple(paths))

    def in_months(self, months: Iterable[date | None]) -> StoredTable:
        """Return this table pruned to the given month partitions; None selects rows with a null date."""
        if not self.monthly_by:
            raise ValueError("the table is not stored by month")
        partition_dirs = {
            f"{_MONTH_PARTITION_COLUMN}={month.isoformat()[:7] if month else _NULL_MONTH_PARTITION}"
            for month in months
        }
        return self.with_paths(
            path
            for path in self.paths
            if partition_dirs.intersection(path.split("/")[-2:])
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its declared schema."""
        if not self.paths:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.load(
            list(self.paths), self.file_format, self.schema, **self._options
        )

    def write(self, df: DataFrame, output_dir: StoragePath) -> tuple[StoredTable, int]:
        """Write ``df`` to a new directory in this table's layout, and return the written table and its row count."""
        df = df.to(self.schema.toNullable())
        observation = Observation()
        if self.monthly_by:
            month = F.coalesce(
                F.date_format(self.monthly_by, "yyyy-MM"), F.lit(_NULL_MONTH_PARTITION)
            )
            # Rebalance so that a small partition is written as one file and a large one is split across tasks.
            df = df.withColumn(_MONTH_PARTITION_COLUMN, month).hint(
                "rebalance", _MONTH_PARTITION_COLUMN
            )
        df.observe(observation, F.count("*").alias("rows")).write.save(
            str(output_dir),
            self.file_format,
            partitionBy=_MONTH_PARTITION_COLUMN if self.monthly_by else None,
            **self._options,
        )
        paths = [str(output_dir)]
        if self.monthly_by:
            paths = [
                f"{output_dir}/{child}"
                for child in output_dir.child_names()
                if child.startswith(_MONTH_PARTITION_COLUMN)
            ]
        return self.with_paths(paths), observation.get["rows"]

    @property
    def _options(self) -> dict:
        return CSV_OPTIONS if self.file_format == "csv" else {}
