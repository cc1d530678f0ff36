"""Tests that streaming results match batch results regardless of arrival order and restarts."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import line, dimension_row, table, write_table, write_tables
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.plain_jobs import log_entry
from tests.support.results import (
    assert_same_rows,
    collect_column,
    run_sql,
    collect_tuples,
)
from tillhouse.schemas import FACTS, PROCESSED_FILES, PRODUCT, RAW_LINES, STAGING
from tillhouse.sources.scratch import shared_folder
from tillhouse.sources.tables import open_tables
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.sql_files import load_sql
from tillhouse.streaming import ingest, totals, upserts
from tillhouse.streaming.sink import run_available_now
from tillhouse.streaming.sources import read_parquet_stream

pytestmark = pytest.mark.slow

ROWS = generate_edge_case_tables(seed=1)


@pytest.fixture(scope="module")
def all_rows_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("all"), ROWS)


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch, configure):
    """Run a streaming job on a new input file, optionally injecting a crash just before or after the commit."""
    configure({"spark.sql.shuffle.partitions": "2"})
    input_dir = tmp_path / "inbox"
    original_commit = Transaction.commit

    def run(job, table_name, rows, crash_point=None):
        def failing_commit(transaction):
            if crash_point == "after":
                original_commit(transaction)
            raise InterruptedError("power cut")

        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table_name, rows
        )
        writer = job(
            read_parquet_stream(spark, str(input_dir), table_name, files_per_batch=1),
            warehouse=warehouse,
        )
        if crash_point:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(Transaction, "commit", failing_commit)
                run_available_now(writer)
        run_available_now(writer)

    return run


@pytest.fixture
def deliver_with_stops(deliver):
    """Stream the two halves of a table in reverse order, with a crash and a restart for each."""

    def run(job, table_name):
        midpoint = len(ROWS[table_name]) // 2
        deliver(job, table_name, ROWS[table_name][midpoint:], crash_point="before")
        deliver(job, table_name, ROWS[table_name][:midpoint], crash_point="after")

    return run


@pytest.mark.parametrize(
    ("job", "source", "result", "statement"),
    [
        (
            totals.maintain_monthly_trend,
            STAGING,
            totals.MONTHLY_TREND,
            "stream_monthly_trend",
        ),
        (
            totals.maintain_weekly_sales,
            STAGING,
            totals.WEEKLY_SALES,
            "stream_weekly_sales",
        ),
        (
            totals.maintain_quality_counters,
            FACTS,
            totals.QUALITY_COUNTERS,
            "stream_quality_counters",
        ),
        (
            upserts.maintain_order_totals,
            FACTS,
            upserts.ORDER_TOTALS,
            "stream_order_totals",
        ),
    ],
)
def test_totals_survive_restarts(
    deliver, deliver_with_stops, warehouse, all_rows_dir, job, source, result, statement
):
    deliver_with_stops(job, source)
    deliver(job, source, [])
    assert_same_rows(warehouse[result], run_sql(all_rows_dir, load_sql(statement)))


def test_region_sales_count_each_batch_exactly_once(
    spark, deliver_with_stops, warehouse, all_rows_dir
):
    dimensions = open_tables(spark, all_rows_dir)
    deliver_with_stops(
        lambda facts_df, warehouse: totals.maintain_region_sales(
            facts_df, dimensions, warehouse
        ),
        FACTS,
    )
    assert_same_rows(
        warehouse[totals.REGION_SALES],
        run_sql(all_rows_dir, load_sql("stream_region_sales")),
    )


def test_row_id_deduplication_keeps_earliest_record_when_it_arrives_late(
    deliver_with_stops, warehouse, all_rows_dir
):
    deliver_with_stops(ingest.maintain_staging, RAW_LINES)
    staged_df = warehouse[ingest.LIVE_STAGING].drop("loaded_at", "line_no")
    assert_same_rows(staged_df, run_sql(all_rows_dir, load_sql("stage_raw_orders")))
    expected_quarantine = run_sql(
        all_rows_dir,
        f"SELECT line_no, reason FROM ({load_sql('quarantine_raw_records')})",
    )
    assert_same_rows(
        warehouse[ingest.LIVE_QUARANTINE].select("line_no", "reason"),
        expected_quarantine,
    )
    records_by_line_no = {record["line_no"]: record for record in ROWS[RAW_LINES]}
    for line_no, reason, raw in (
        warehouse[ingest.LIVE_QUARANTINE].select("line_no", "reason", "raw").collect()
    ):
        assert (
            raw is None
            if reason == "duplicate"
            else raw.asDict().items() <= records_by_line_no[line_no].items()
        )


def test_redelivered_files_are_loaded_exactly_once(
    deliver, deliver_with_stops, warehouse
):
    deliver_with_stops(ingest.load_archived_files, PROCESSED_FILES)
    deliver(ingest.load_archived_files, PROCESSED_FILES, ROWS[PROCESSED_FILES][:3])

    expected_log = [log_entry(file) for file in ROWS[PROCESSED_FILES]]
    assert_same_rows(warehouse[ingest.LOAD_LOG], expected_log)
    loaded_entries = [
        entry
        for entry in expected_log
        if entry["status"] == "loaded" and entry["records"]
    ]
    line_counts_df = warehouse[ingest.LOADED_LINES].groupBy("source_file").count()
    assert dict(collect_tuples(line_counts_df)) == {
        entry["file_name"]: entry["records"] for entry in loaded_entries
    }


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(
    spark, deliver, warehouse, tmp_path
):
    deliver(totals.maintain_monthly_trend, STAGING, [line(1)])
    ignore_checkpoints = shutil.ignore_patterns("_streams")
    restored_dir = shutil.copytree(
        warehouse.root.removeprefix("file:"),
        tmp_path / "restored",
        ignore=ignore_checkpoints,
    )
    lines_df = read_parquet_stream(
        spark, str(tmp_path / "inbox"), STAGING, files_per_batch=1
    )
    with pytest.raises(StreamingQueryException, match="is not the checkpoint"):
        run_available_now(
            totals.maintain_monthly_trend(lines_df, Warehouse(spark, str(restored_dir)))
        )


def test_micro_batch_cleans_up_scratch_files(spark, deliver, warehouse):
    scratch_dir = Path(shared_folder(spark))
    files_before = set(scratch_dir.rglob("*.parquet"))
    deliver(ingest.load_archived_files, PROCESSED_FILES, ROWS[PROCESSED_FILES][:3])
    assert set(scratch_dir.rglob("*.parquet")) == files_before
    assert warehouse[ingest.LOAD_LOG].count() == 3


def test_product_upsert_preserves_surrogate_keys(spark, deliver, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(
            PRODUCT.table, table(spark, PRODUCT.table, [dimension_row(5)])
        )
    first_batch = [
        line(1, product_id="P-9", category=None, product_name="Rake"),
        line(2, product_name="Hoe"),
    ]
    second_batch = [
        line(3, product_id="P-2"),
        line(4, product_id="P-9", product_name="Fork"),
        line(5, category="Yard"),
    ]
    deliver(upserts.maintain_products, STAGING, first_batch, crash_point="after")
    deliver(
        upserts.maintain_products,
        STAGING,
        [*second_batch, line(6, product_id=None)],
        crash_point="before",
    )

    assert collect_tuples(
        warehouse[PRODUCT.table], PRODUCT.key, "product_id", "category", "product_name"
    ) == [
        (5, "P-1", "Yard", "Spade"),
        (6, "P-9", "Garden", "Rake"),
        (7, "P-2", "Garden", "Spade"),
    ]


def test_product_upsert_takes_max_of_existing_and_incoming_values(spark, all_rows_dir):
    expected = run_sql(
        all_rows_dir,
        """
        SELECT product_id, max(category) AS category, max(sub_category) AS sub_category,
               max(product_name) AS product_name, count(product_key) = 0 AS is_new
        FROM (FROM dim_product UNION ALL BY NAME FROM stg_orders) WHERE product_id IS NOT NULL GROUP BY product_id
        """,
    )
    products_df = upserts.stream_merge_dim_product(spark, all_rows_dir)
    assert_same_rows(products_df.drop(PRODUCT.key), expected)
    assert collect_column(products_df, PRODUCT.key) == list(range(1, len(expected) + 1))
