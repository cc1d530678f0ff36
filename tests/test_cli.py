"""End-to-end CLI tests that follow an operator's workflow."""

import json

import pytest

from tests.support.builders import csv_text, line, raw_record, write_files
from tests.support.results import collect_column, collect_tuples
from tillhouse.cli import main
from tillhouse.queries import discover_named_queries
from tillhouse.schemas import FACTS
from tillhouse.streaming.ingest import LOAD_LOG, LOADED_LINES

pytestmark = [pytest.mark.slow, pytest.mark.usefixtures("spark")]


def test_extract_load_star_report_and_query(spark, warehouse, tmp_path, capsys):
    records = [
        raw_record(1, product_name='Spade, 5"\nsteel'),
        raw_record(2, sales="1.005"),
        raw_record(2),
    ]
    raw_file = (
        write_files(tmp_path / "raw", {"orders.csv": csv_text(records)}) + "/orders.csv"
    )
    processed_dir = str(tmp_path / "processed")
    totals_dir = str(tmp_path / "totals")

    def run_cli(*args):
        assert main(args) == 0
        return capsys.readouterr().out

    assert (
        json.loads(run_cli("extract", raw_file, processed_dir))["duplicate_rows"] == 1
    )
    assert json.loads(
        run_cli("load", processed_dir, warehouse.root, "--all-or-nothing")
    )["committed"]
    run_cli("star", warehouse.root, "--strict")
    run_cli("audit", warehouse.root)
    assert "11.01" in run_cli("report", warehouse.root)
    assert "steel" in run_cli("query", "kpi_top_products", warehouse.root)

    statement = """
        SELECT region, string(sum(sales)) AS sales
        FROM retail.fact_sales JOIN retail.dim_geo USING (geo_key) GROUP BY 1
    """
    run_cli("sql", warehouse.root, statement, "--output", totals_dir)
    assert collect_tuples(spark.read.parquet(totals_dir)) == [("East", "11.01")]

    run_cli("compact", warehouse.root, FACTS)
    assert f"/{FACTS}/" in run_cli("outdated", warehouse.root)


def test_watch_loads_each_file_once(warehouse, tmp_path):
    for name, row_id in (("a.csv", 1), ("b.csv", 2)):
        content = csv_text([line(row_id, product_name="two\nlinés")])
        input_dir = write_files(
            tmp_path / "inbox", {name: content, "_c.csv": content}, "latin-1"
        )
        assert (
            main(
                [
                    "watch",
                    input_dir,
                    warehouse.root,
                    "--once",
                    "--encoding",
                    "ISO-8859-1",
                ]
            )
            == 0
        )
    assert collect_column(warehouse[LOADED_LINES], "source_file") == ["a.csv", "b.csv"]
    assert collect_column(warehouse[LOADED_LINES], "product_name") == ["two\nlinés"] * 2
    assert collect_tuples(
        warehouse[LOAD_LOG].filter("status != 'loaded'"), "file_name", "status"
    ) == [("_c.csv", "hidden_name")]


def test_errors_print_message_and_return_exit_code_1(warehouse, tmp_path, capsys):
    truncated_csv_dir = write_files(
        tmp_path / "cut", {"a.csv": csv_text([line(1)]) + '2,"O-'}
    )
    for args, message in (
        (
            [
                "refresh",
                str(tmp_path / "nowhere"),
                warehouse.root,
                "--date-layout",
                "infer",
            ],
            "input not found",
        ),
        (["star", warehouse.root], "has no table stg_orders"),
        (
            ["load", truncated_csv_dir, str(tmp_path / "loads")],
            "no file could be loaded",
        ),
        (
            [
                "deliver",
                truncated_csv_dir,
                str(tmp_path / "processed"),
                str(tmp_path / "loads"),
            ],
            "open_quote",
        ),
        (["query", "best_guess", warehouse.root], "there is no query"),
        (["query", "kpi_region", warehouse.root], "does not exist"),
    ):
        assert main(args) == 1
        assert message in capsys.readouterr().err


def test_lists_every_named_query_with_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        entry.split(": ", 1) for entry in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_named_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
