"""Tests for atomic multi-table commits, partial table rewrites and shared scratch storage."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.builders import fact, table
from tests.support.results import collect_column, collect_tuples
from tillhouse.errors import ConcurrentCommitError, TableNotFoundError
from tillhouse.plans.model.copies import write_facts_by_month
from tillhouse.schemas import FACTS, STAGING, WAREHOUSE_SCHEMAS
from tillhouse.session import JOB_SETTINGS, job_settings
from tillhouse.sources.catalog import publish_views
from tillhouse.sources.scratch import CHECKPOINT_SETTING, materialize, shared_folder
from tillhouse.sources.upkeep import compact, find_unreferenced_folders
from tillhouse.sources.warehouse import Warehouse


def local_path(path):
    return Path(path.removeprefix("file:"))


def append_id_ranges(warehouse, *ranges):
    """Append one file per range of ids to the table ``ids``."""
    with warehouse.transaction() as transaction:
        for start, end in ranges:
            transaction.append(
                "ids", warehouse.spark.range(start, end, numPartitions=1)
            )


def test_commit_is_atomic_and_old_snapshots_stay_readable(spark, warehouse):
    append_id_ranges(warehouse, (0, 2))
    old_snapshot = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        assert transaction.replace("ids", spark.range(5, 8)) == 3
        transaction.replace("more", transaction["ids"])
        assert collect_column(warehouse["ids"], "id") == [0, 1]
        assert "more" not in warehouse.snapshot()

    assert (
        collect_column(warehouse["ids"], "id")
        == collect_column(warehouse["more"], "id")
        == [5, 6, 7]
    )
    assert collect_column(old_snapshot["ids"], "id") == [0, 1]


def test_failed_transaction_rolls_back_rows_and_files(spark, warehouse):
    append_id_ranges(warehouse, (0, 2))
    files_before = set(local_path(warehouse.root).rglob("*.parquet"))
    with pytest.raises(
        TableNotFoundError, match="absent"
    ), warehouse.transaction() as transaction:
        transaction.replace("ids", spark.range(9))
        transaction.replace("more", transaction["absent"])

    assert collect_column(warehouse["ids"], "id") == [0, 1]
    assert set(local_path(warehouse.root).rglob("*.parquet")) == files_before


def test_second_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(
        ConcurrentCommitError
    ), warehouse.transaction() as stale_transaction:
        stale_transaction.replace("ids", spark.range(9))
        append_id_ranges(warehouse, (0, 2))
    assert collect_column(warehouse["ids"], "id") == [0, 1]


def test_merge_rewrites_only_affected_files(spark, warehouse):
    append_id_ranges(warehouse, (0, 3), (3, 6), (6, 9))
    files_before = set(warehouse["ids"].inputFiles())
    with warehouse.transaction() as transaction:
        transaction.merge("ids", outdated=spark.range(4, 5), rows=spark.range(20, 21))

    assert collect_column(warehouse["ids"], "id") == [0, 1, 2, 3, 5, 6, 7, 8, 20]
    assert len(files_before & set(warehouse["ids"].inputFiles())) == 2


def test_month_partition_can_be_read_and_overwritten_independently(spark, warehouse):
    march = [date(2024, 3, 1)]
    order_dates = ["2024-02-29", "2024-03-01", "2024-03-31", None]
    write_facts_by_month(
        warehouse,
        table(
            spark, FACTS, [fact(n, order_date=day) for n, day in enumerate(order_dates)]
        ),
    )
    snapshot = warehouse.snapshot()
    assert collect_column(snapshot.read_months(FACTS, march), "sales_key") == [1, 2]
    assert collect_column(snapshot.read_months(FACTS, [None]), "sales_key") == [3]

    with warehouse.transaction() as transaction:
        transaction.replace_months(
            FACTS, march, table(spark, FACTS, [fact(9, order_date="2024-03-15")])
        )
    assert collect_column(warehouse[FACTS], "sales_key") == [0, 3, 9]
    assert (
        len(set(snapshot[FACTS].inputFiles()) & set(warehouse[FACTS].inputFiles())) == 2
    )

    with pytest.raises(
        ValueError, match="outside"
    ), warehouse.transaction() as transaction:
        transaction.replace_months(
            FACTS, march, table(spark, FACTS, [fact(8, order_date="2024-04-01")])
        )


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    append_id_ranges(warehouse, (0, 2))
    backup = Warehouse(
        spark, str(shutil.copytree(local_path(warehouse.root), tmp_path / "backup"))
    )
    assert collect_column(backup["ids"], "id") == [0, 1]
    assert all("/backup/" in file for file in backup["ids"].inputFiles())


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    spark, warehouse
):
    append_id_ranges(warehouse, (3, 6), (0, 3))
    old_folders = warehouse.snapshot().tables["ids"].paths
    assert find_unreferenced_folders(warehouse.snapshot()) == []
    with warehouse.transaction() as transaction:
        assert compact(transaction, "ids") == 6
    assert len(warehouse["ids"].inputFiles()) == 1

    with warehouse.transaction() as open_transaction:
        open_transaction.append("ids", spark.range(6, 7))
        assert sorted(find_unreferenced_folders(warehouse.snapshot())) == sorted(
            old_folders
        )
    assert collect_column(warehouse["ids"], "id") == list(range(7))
    assert all(local_path(folder).exists() for folder in old_folders)


def test_published_views_expose_snapshot_to_spark_sql(spark, warehouse):
    append_id_ranges(warehouse, (0, 2), (2, 4))
    with warehouse.transaction() as transaction:
        transaction.create(WAREHOUSE_SCHEMAS)
    publish_views(warehouse.snapshot(), "shop")
    append_id_ranges(warehouse, (4, 6))

    assert collect_tuples(spark.sql("SELECT count(*), max(id) FROM shop.ids")) == [
        (4, 3)
    ]
    assert (
        spark.table(f"shop.{STAGING}").schema == WAREHOUSE_SCHEMAS[STAGING].toNullable()
    )
    assert spark.table(f"shop.{STAGING}").isEmpty()


def test_materialized_results_use_shared_folder_and_are_stable_across_reads(spark):
    materialized_df = materialize(
        spark.range(5).withColumn("at", F.current_timestamp()), "moments"
    )
    assert all(
        spark.conf.get(CHECKPOINT_SETTING) in file
        for file in materialized_df.inputFiles()
    )
    assert collect_tuples(materialized_df) == collect_tuples(materialized_df)


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)


def test_job_settings_respect_session_overrides_and_reset_on_exit(spark, configure):
    overridden_key = "spark.sql.codegen.hugeMethodLimit"
    unset_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure({overridden_key: "12345", unset_key: "0"})
    spark.conf.unset(unset_key)
    with job_settings(spark):
        assert (spark.conf.get(overridden_key), spark.conf.get(unset_key)) == (
            "12345",
            JOB_SETTINGS[unset_key],
        )
    assert (spark.conf.get(overridden_key), spark.conf.get(unset_key, None)) == (
        "12345",
        None,
    )
