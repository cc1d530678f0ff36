"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor. Each application works in a folder of its own, which is
removed when the application ends.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.storage import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_block_folders: dict[SparkSession, OwnedFolder] = {}
_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in this application's scratch directory."""
    return f"{_block_folders.get(spark) or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data that this session writes inside the ``with`` block when the block exits."""
    scratch_dir = _block_folders[spark] = OwnedFolder(
        spark, _get_application_folder(spark), "block"
    )
    try:
        yield
    finally:
        del _block_folders[spark]
        scratch_dir.discard()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to scratch space as Parquet and return a DataFrame that reads them back.

    This truncates the lineage like a checkpoint. It also enables column pruning downstream and gives
    Spark accurate size statistics for deciding whether to broadcast the table.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result with an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("value")), label
    )
    return materialized_df, observation.get["value"]


def materialize_with_count(
    rows: DataFrame, label: str, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count, counting only matches of ``where`` if given."""
    return materialize_with_metric(
        rows, label, F.count("*") if where is None else F.count_if(where)
    )


def _get_application_folder(spark: SparkSession) -> str:
    with _lock:
        checkpoint_dir = shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _application_folders:
            app_dir = OwnedFolder(spark, checkpoint_dir, "tillhouse")
            app_dir.discard_on_exit()
            _application_folders[cache_key] = str(app_dir)
        return _application_folders[cache_key]
