"""Compare named queries with independent reference implementations on sample, edge-case and empty tables."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import CLUSTER_LIKE_CONF, plain_jobs
from tests.support.builders import write_tables
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.results import (
    assert_same_rows,
    collect_column,
    collect_dicts,
    run_sql,
    read_table_rows,
)
from tillhouse.plans.reports.estimates import sample_orders
from tillhouse.queries import discover_named_queries
from tillhouse.schemas import MARGIN, PROCESSED_FILES, RAW_FILES, STAGING
from tillhouse.sources.tables import read_table
from tillhouse.sql_files import SQL_FILES, load_sql

pytestmark = pytest.mark.slow

QUERIES = discover_named_queries()
DATASETS = ("sample", "odd", "empty")
EXPECTED_COLUMNS = dict(
    entry.split(": ")
    for entry in Path(__file__).with_name("query_columns.txt").read_text().splitlines()
)


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "sample": data_dir,
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the queries for all selected tests concurrently, since a single query leaves most cores idle.

    Every result must match its schema in ``query_columns.txt``. Queries on the edge-case tables run in a
    separate session with cluster-like settings and a different time zone.
    """
    edge_case_session = spark.newSession()
    for key, value in {
        **CLUSTER_LIKE_CONF,
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }.items():
        edge_case_session.conf.set(key, value)

    def run_query(name, tables):
        result_df = QUERIES[name](
            edge_case_session if tables == "odd" else spark, folders[tables]
        )
        assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
        return collect_dicts(result_df)

    # Run one stream up front: PySpark initializes its callbacks on the first stream, which is not thread-safe.
    run_query("stream_region_sales", "empty")
    cases = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


def monthly_totals_of_uploads(tables):
    lines_by_month = defaultdict(list)
    for line in plain_jobs.staged(read_table_rows(tables, RAW_FILES)):
        lines_by_month[line["order_date"].replace(day=1)].append(line)
    for month, lines in lines_by_month.items():
        sales, profit = (
            plain_jobs.total(line[name] for line in lines)
            for name in ("sales", "profit")
        )
        margin = (
            plain_jobs.round_to_decimal(profit / sales, MARGIN)
            if sales and profit is not None
            else None
        )
        yield dict(
            month=month,
            line_items=len(lines),
            total_sales=sales,
            total_profit=profit,
            profit_margin=margin,
        )


def expected_batch_result(tables):
    lines = [
        line
        for file in read_table_rows(tables, PROCESSED_FILES)
        for _, line in plain_jobs.parse_processed_records(file)
    ]
    duplicate_id_count = sum(
        count > 1
        for count in Counter(line["row_id"] for line in lines if line).values()
    )
    committed = None not in lines and not duplicate_id_count
    staged_rows = lines if committed else read_table_rows(tables, STAGING)
    yield {
        "records": len(lines),
        "bad_records": lines.count(None),
        "repeated_row_ids": duplicate_id_count,
        "committed": committed,
        "staged_rows": len(staged_rows),
        "staged_sales": plain_jobs.total(line["sales"] for line in staged_rows),
    }


def extract_uploaded_records(tables):
    return [
        record
        for file in read_table_rows(tables, RAW_FILES)
        for record in plain_jobs.extract_records(file)
    ]


REFERENCE_IMPLEMENTATIONS = {
    "warehouse_full_refresh": monthly_totals_of_uploads,
    "stream_load_processed_files": lambda tables: map(
        plain_jobs.log_entry, read_table_rows(tables, PROCESSED_FILES)
    ),
}
# Approximate queries such as estimates and models. Their accuracy is tested in other modules.
QUERIES_WITHOUT_REFERENCE = sorted(
    QUERIES.keys() - SQL_FILES.keys() - REFERENCE_IMPLEMENTATIONS.keys()
)


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_python_reference(runs, folders, name, tables):
    assert_same_rows(
        runs[name, tables].result(), REFERENCE_IMPLEMENTATIONS[name](folders[tables])
    )


@pytest.mark.parametrize("tables", DATASETS)
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & SQL_FILES.keys()))
def test_query_matches_sql_reference(runs, folders, name, tables):
    assert_same_rows(
        runs[name, tables].result(), run_sql(folders[tables], load_sql(name))
    )


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES_WITHOUT_REFERENCE if name != "sample_whole_orders"],
)
def test_query_without_reference_returns_rows(runs, name, tables):
    assert runs[name, tables].result()


@pytest.mark.parametrize(
    ("fraction", "least", "most"), [(0, 0, 0), (0.5, 1, 16), (1, 17, 17)]
)
def test_sampling_keeps_all_lines_of_each_sampled_order(
    spark, folders, fraction, least, most
):
    sample_df = sample_orders(read_table(spark, folders["odd"], STAGING), fraction)
    sampled_order_ids = set(collect_column(sample_df, "order_id"))
    assert least <= len(sampled_order_ids) <= most
    assert_same_rows(
        sample_df,
        [
            line
            for line in read_table_rows(folders["odd"], STAGING)
            if line["order_id"] in sampled_order_ids
        ],
    )
