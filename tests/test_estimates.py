"""Tests comparing sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from tests.support.results import (
    collect_column,
    collect_dicts,
    run_sql,
    read_table_rows,
)
from tillhouse.plans.reports import estimates
from tillhouse.schemas import FACTS, STAGING
from tillhouse.sources.tables import read_table


def test_distinct_customers_are_within_three_percent_at_every_cube_level(
    spark, large_data_dir
):
    exact_rows = run_sql(
        large_data_dir,
        """
        SELECT region, month, count(*) AS line_items, count(DISTINCT customer_key) AS customers
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS month FROM fact_sales JOIN dim_geo USING (geo_key))
        WHERE customer_key IS NOT NULL AND month IS NOT NULL AND region IS NOT NULL
        GROUP BY CUBE (region, month)
        """,
    )
    estimates_by_group = {
        row[:2]: row
        for row in estimates.approx_distinct_customers(spark, large_data_dir).collect()
    }
    assert len(estimates_by_group) == len(exact_rows)
    for exact in exact_rows:
        estimate = estimates_by_group[exact["region"], exact["month"]]
        assert estimate.line_items == exact["line_items"]
        assert abs(estimate.customers - exact["customers"]) <= max(
            1, 0.03 * exact["customers"]
        )


def test_quantiles_are_input_values_within_rank_error_bound(spark, large_data_dir):
    exact_rows = run_sql(
        large_data_dir,
        """
        SELECT category, list(sales ORDER BY sales) AS sales
        FROM fact_sales JOIN dim_product USING (product_key) WHERE sales IS NOT NULL GROUP BY category
        """,
    )
    estimates_by_category = {
        row["category"]: row
        for row in collect_dicts(
            estimates.approx_sales_quantiles(spark, large_data_dir)
        )
    }
    assert len(estimates_by_category) == len(exact_rows)
    for exact in exact_rows:
        sales = exact["sales"]
        estimate = estimates_by_category[exact["category"]]
        tolerance = 0.001 * len(sales) + 1
        assert estimate["line_items"] == len(sales)
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(sales, estimate[name]) + 1
            max_rank = bisect_right(sales, estimate[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sales)
                <= max_rank + tolerance
            )


def test_frequent_keys_include_all_heavy_hitters_and_exclude_rare_keys(
    spark, large_data_dir
):
    frequent_keys = estimates.approx_frequent_keys(spark, large_data_dir).collect()
    facts = read_table_rows(large_data_dir, FACTS)
    for column in ("customer_key", "product_key", "geo_key"):
        exact_counts = Counter(
            fact[column] for fact in facts if fact[column] is not None
        )
        row_count, approx_counts = exact_counts.total(), {
            row.key_value: row.line_items
            for row in frequent_keys
            if row.key_column == column
        }
        assert all(
            key in approx_counts
            for key, count in exact_counts.items()
            if count >= 0.005 * row_count
        )
        assert all(
            exact_counts[key] >= 0.004 * row_count
            and abs(approx_counts[key] - exact_counts[key]) <= 0.001 * row_count
            for key in approx_counts
        )


def test_detects_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, if(id % 180 = 1, -2, id)) AS buyer"
    )
    approx_counts = {
        row.key_value: row.line_items
        for row in estimates.estimate_frequent_keys(keys_df, ["buyer"]).collect()
    }
    assert approx_counts.keys() == {-1, -2}
    assert (
        abs(approx_counts[-1] - 100_000) <= 300 and abs(approx_counts[-2] - 1667) <= 300
    )


def test_samples_ten_percent_of_orders_with_all_their_lines(spark, large_data_dir):
    line_counts = Counter(
        line["order_id"] for line in read_table_rows(large_data_dir, STAGING)
    )
    sampled_counts = Counter(
        collect_column(estimates.sample_whole_orders(spark, large_data_dir), "order_id")
    )
    assert abs(len(sampled_counts) - 0.1 * len(line_counts)) <= math.sqrt(
        len(line_counts)
    )
    assert all(
        line_counts[order_id] == count for order_id, count in sampled_counts.items()
    )


def test_sample_depends_on_seed_but_not_row_order(spark, data_dir):
    staging_df = read_table(spark, data_dir, STAGING)
    sampled_ids = collect_column(
        estimates.sample_orders(staging_df, 0.1, seed=1), "row_id"
    )
    assert (
        collect_column(
            estimates.sample_orders(
                staging_df.repartition(5, F.hash("city")), 0.1, seed=1
            ),
            "row_id",
        )
        == sampled_ids
    )
    assert (
        collect_column(estimates.sample_orders(staging_df, 0.1, seed=2), "row_id")
        != sampled_ids
    )
