"""Check query plans for performance problems that run times on small tables would not reveal."""

import re
from datetime import date
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.builders import fact, dimension_row, star
from tillhouse.functions.dates import in_months
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.ordered import number_stored_rows
from tillhouse.operators.repeats import (
    keep_first,
    mark_duplicates,
    repeated_groups,
    split_duplicate_groups,
)
from tillhouse.plans.analysis.customers import buyers
from tillhouse.plans.analysis.products import families
from tillhouse.plans.analysis.returns import join_returns_to_purchases
from tillhouse.plans.ingest.value_audit import audit_raw_values
from tillhouse.plans.learning.subcategories import predict_subcategories
from tillhouse.plans.model.dimensions import build_fact_rows
from tillhouse.plans.model.merges import merge_fact_sales
from tillhouse.plans.quality.anomalies import find_price_outliers
from tillhouse.plans.quality.checks import quality_report
from tillhouse.plans.reports import kpis
from tillhouse.plans.reports.backlog import compute_backlog_by_region
from tillhouse.plans.reports.cube import cube
from tillhouse.schemas import FACTS, STAGING
from tillhouse.sources.tables import open_tables, read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffled_rows(configure):
    """Return a function that runs a query and lists the number of records written by each shuffle."""
    configure({"spark.sql.adaptive.enabled": "false"})

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    def collect_shuffle_counts(df):
        df.collect()
        return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))

    return collect_shuffle_counts


@pytest.fixture
def hot_rows(spark, configure):
    """Return a DataFrame where a third of the rows share one key, and lower the AQE thresholds to detect the skew."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    return spark.range(0, 60_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("kpi", kpis.KPIS, ids=lambda kpi: kpi.name)
def test_kpi_scans_three_fact_columns_once_and_avoids_full_sort_for_top_n(
    spark, data_dir, plan_of, kpi
):
    plan = plan_of(kpis.report(kpi, open_tables(spark, data_dir)), "formatted")
    (fact_columns,) = (
        columns
        for columns in re.findall("ReadSchema: (.*)", plan)
        if "profit" in columns
    )
    assert fact_columns.count(":") == 3
    assert ("TakeOrderedAndProject" in plan) == bool(kpi.top)


def test_side_output_does_not_cause_broadcast_of_duplicate_groups(
    spark, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    df = spark.range(60_000).selectExpr(
        "id", "id DIV 2 AS key", *(f"'text' AS field_{n}" for n in range(20))
    )
    side_output_col = F.when(F.col("id") == 7, F.struct(*df.columns))
    groups_df, side_output_df = split_duplicate_groups(
        repeated_groups(df, ["key"], F.col("id"), "original", side_output_col)
    )
    assert (groups_df.count(), side_output_df.collect()) == (
        30_000,
        df.filter("id = 7").collect(),
    )
    assert "Broadcast" not in plan_of(
        mark_duplicates(df, ["key"], F.col("id"), "original", groups_df)
    )


def test_month_filter_is_pushed_down(spark, data_dir, plan_of):
    filtered_df = read_table(spark, data_dir, FACTS).filter(
        in_months("order_date", [date(2020, 5, 1), date(2020, 3, 1)])
    )
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", plan_of(filtered_df, "formatted")
    )
    assert (
        "GreaterThanOrEqual(order_date,2020-03-01)" in pushed_filters
        and "LessThanOrEqual(order_date,2020-05-31)" in pushed_filters
    )


@pytest.mark.parametrize("query", [audit_raw_values])
def test_parsing_codegen_stays_under_hotspot_jit_method_size_limit(
    spark, data_dir, plan_of, configure, query
):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(query(spark, data_dir), "codegen")
    )
    assert max(map(int, method_sizes)) < 8000


def test_number_stored_rows_does_not_shuffle_or_sort(spark, data_dir, plan_of):
    plan = plan_of(
        number_stored_rows(read_table(spark, data_dir, STAGING), "sales_key")
    )
    assert not re.search(r"\b(Exchange|Sort)\b", plan)


def test_keep_first_applies_partial_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(
        keep_first(read_table(spark, data_dir, FACTS), ["row_id"], ["sales_key"])
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_mark_duplicates_uses_skew_join_for_hot_key(hot_rows, plan_of):
    marked_df = mark_duplicates(hot_rows, ["key"], F.col("id"), "original")
    assert sum(row.original == 0 for row in marked_df.collect()) == 19_999
    assert "skew=true" in plan_of(marked_df)


def test_join_aggregate_uses_skew_join_for_hot_key(hot_rows, plan_of):
    joined_df = join_aggregate(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_returns_join_aggregates_before_shuffling_by_customer_and_product(
    hot_rows, plan_of
):
    facts_df = hot_rows.selectExpr(
        "id AS sales_key",
        "key AS customer_key",
        "key AS product_key",
        "date_from_unix_date(int(id % 7)) AS order_date",
        "if(id % 50 = 0, -1, 1) AS quantity",
    )
    returns_df = join_returns_to_purchases(facts_df)
    assert len(returns_df.collect()) == 1200
    final_plan = plan_of(returns_df).split("== Initial Plan ==")[0]
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(customer_key#\w+, product_key#\w+, \d+\).*\n(.*)",
        final_plan,
    )
    assert shuffle_inputs and all("HashAggregate" in node for node in shuffle_inputs)


def test_dimension_key_lookup_uses_skew_join_for_hot_location(
    spark, data_dir, hot_rows, plan_of
):
    tables = open_tables(spark, data_dir)
    template_row = tables[STAGING].dropna().first().asDict()
    lines_df = hot_rows.select(
        *(F.lit(value).alias(name) for name, value in template_row.items()), "id", "key"
    )
    facts_df = build_fact_rows(
        lines_df.withColumns(
            {"row_id": F.col("id"), "city": F.col("key").cast("string")}
        ),
        tables,
    )
    assert len(facts_df.collect()) == 60_000
    assert re.search(r"skew=true.*city", plan_of(facts_df))


def test_price_outlier_detection_uses_skew_join_for_hot_product(hot_rows, plan_of):
    facts_df = hot_rows.selectExpr(
        "id AS sales_key",
        "key AS product_key",
        "if(id = 300, 99, 10) AS sales",
        "1 AS quantity",
        "0 AS discount",
    )
    outliers_df = find_price_outliers(facts_df)
    assert [row.sales_key for row in outliers_df.collect()] == [300]
    assert "skew=true" in plan_of(outliers_df)


def test_subcategory_prediction_uses_skew_join_for_hot_word(hot_rows, plan_of):
    products_df = hot_rows.selectExpr(
        "id AS product_key", "string(key) AS product_name", "'Chairs' AS sub_category"
    )
    predictions_df = predict_subcategories(
        products_df, products_df.filter("product_key < 30")
    )
    assert len(predictions_df.collect()) == 60_000
    assert re.search(r"skew=true.*word", plan_of(predictions_df))


@pytest.mark.parametrize(
    ("grouping", "size"), [(families, "family_size"), (buyers, "accounts")]
)
def test_group_size_lookup_uses_skew_join_for_large_component(
    hot_rows, plan_of, configure, grouping, size
):
    # AQE splits a skewed partition by map task, so the upstream stage must not be coalesced into a single task.
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    staging_df = hot_rows.selectExpr(
        *(f"string(id) AS {entity}_id" for entity in ("product", "customer")),
        *(
            f"concat('name ', key) AS {column}"
            for column in ("product_name", "customer_name", "postal_code")
        ),
        "1.00 AS profit",
    )
    grouped_df = grouping(staging_df)
    assert max(row[size] for row in grouped_df.collect()) == 20_000
    assert re.search(
        r"skew=true\) \[component#\w+\], \[component",
        plan_of(grouped_df).split("Exchange")[0],
    )


def test_cube_does_not_shuffle_cell_sets_once_per_subtotal(spark, shuffled_rows):
    products = [dimension_row(key, category=f"Category {key}") for key in range(16)]
    order_items = [
        (f"O-{n}", key)
        for n, keys in enumerate(combinations(range(16), 3))
        for key in keys
    ]
    facts = [
        fact(n, order_id=order_id, product_key=key)
        for n, (order_id, key) in enumerate(order_items)
    ]
    assert max(
        shuffled_rows(cube(star(spark, facts, dim_product=products)))
    ) < 1.5 * len(facts)


def test_backlog_shuffles_one_row_per_order_regardless_of_lines_and_shipments(
    spark, shuffled_rows
):
    num_orders = 1000
    facts = [
        fact(n, order_id=f"O-{n // 5}", ship_date=f"2024-03-1{n % 5}")
        for n in range(5 * num_orders)
    ]
    assert (
        max(shuffled_rows(compute_backlog_by_region(star(spark, facts))))
        < 2 * num_orders
    )


def test_quality_report_scans_fact_table_once(spark, data_dir, plan_of):
    assert plan_of(quality_report(open_tables(spark, data_dir))).count("FileScan") == 2


def test_merge_writes_facts_only_to_fact_table(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "tillhouse.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    merge_fact_sales(spark, data_dir)
    files_with_measures = [
        file
        for file in tmp_path.rglob("*.parquet")
        if "profit" in pq.read_schema(file).names
    ]
    assert files_with_measures and all(
        FACTS in file.parts for file in files_with_measures
    )
