"""End-to-end tests for the refresh pipeline, from raw input files to reports."""

import pytest

from tests.support.builders import raw_record, write_table
from tests.support.results import collect_column, collect_tuples
from tillhouse.plans.model import star
from tillhouse.plans.refresh import STAGES, refresh
from tillhouse.plans.reports.kpis import KPIS
from tillhouse.schemas import FACTS, RAW_LINES, STAGING, STAR_TABLES

pytestmark = pytest.mark.slow


def test_refresh_resumes_from_failed_star_stage(
    spark, warehouse, tmp_path, monkeypatch
):
    raw_path = write_table(
        tmp_path / "raw.parquet", RAW_LINES, [raw_record(1), raw_record(2)]
    )

    def interrupt_validation(uncommitted_tables):
        assert uncommitted_tables[FACTS].count() == 2
        assert all(warehouse[name].isEmpty() for name in STAR_TABLES)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(star, "validate_star", interrupt_validation)
        refresh(spark, raw_path, warehouse.root, run_id="tonight")
    staged_files = warehouse[STAGING].inputFiles()
    assert warehouse[FACTS].isEmpty()

    assert refresh(spark, raw_path, warehouse.root, run_id="tonight") == [
        "star",
        "reports",
    ]
    assert (
        refresh(spark, raw_path, warehouse.root, run_id="tonight", namespace="nightly")
        == []
    )
    assert warehouse[STAGING].inputFiles() == staged_files
    assert (
        collect_column(warehouse[FACTS], "row_id")
        == collect_column(spark.table(f"nightly.{FACTS}"), "row_id")
        == [1, 2]
    )


def test_incremental_refresh_preserves_keys_and_recovers_incomplete_load(
    spark, warehouse, tmp_path
):
    def load_batch(name, records, **options):
        refresh(
            spark,
            write_table(tmp_path / f"{name}.parquet", RAW_LINES, records),
            warehouse.root,
            **options,
        )

    load_batch("monday", [raw_record(5), raw_record(6)], stop_after="star")
    original_keys = dict(collect_tuples(warehouse[FACTS], "row_id", "sales_key"))
    (unchanged_row,) = collect_tuples(warehouse[FACTS].filter("row_id = 5"))
    load_batch(
        "tuesday",
        [raw_record(1, customer_id="C-0")],
        incremental=True,
        stop_after="staging",
    )
    load_batch(
        "wednesday", [raw_record(6, quantity="4")], incremental=True, stop_after="star"
    )

    assert collect_tuples(
        warehouse[FACTS], "row_id", "sales_key", "customer_key", "quantity"
    ) == [
        (1, 3, 2, 1),
        (5, original_keys[5], 1, 1),
        (6, original_keys[6], 1, 4),
    ]
    assert unchanged_row in collect_tuples(warehouse[FACTS])
