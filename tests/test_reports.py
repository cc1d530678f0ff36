"""Tests for KPI sort order, exact order counts, profit change attribution and location repair."""

from datetime import date
from itertools import combinations_with_replacement, product

from tests.support.builders import fact, line, dimension_row, star, table, write_tables
from tests.support.results import assert_same_rows, run_sql, collect_tuples
from tillhouse.plans.quality.places import repair_places
from tillhouse.plans.reports import kpis
from tillhouse.plans.reports.backlog import open_order_backlog
from tillhouse.plans.reports.cube import MAX_SHARED_CELL_SET_SIZE, sales_cube
from tillhouse.plans.reports.profit_change import explain_changes
from tillhouse.schemas import FACTS, GEO, STAGING
from tillhouse.sources.tables import open_tables
from tillhouse.sql_files import load_sql


def labels(kpi, tables):
    return [row[0] for row in kpis.report(kpi, tables).collect()]


def test_monthly_trend_sorts_ascending_with_nulls_last(spark):
    facts = [
        fact(n, order_date=day)
        for n, day in enumerate([None, "2024-02-29", "2023-12-31"])
    ]
    assert labels(kpis.MONTHLY_TREND, star(spark, facts)) == [
        date(2023, 12, 1),
        date(2024, 2, 1),
        None,
    ]


def test_discount_bands_sort_ascending(spark):
    facts = [
        fact(n, discount=discount)
        for n, discount in enumerate(["0.5", "0.25", "0.05", "0", "0.15"])
    ]
    assert labels(kpis.DISCOUNT_IMPACT, star(spark, facts)) == [
        "0%",
        "0–10%",
        "10–20%",
        "20–30%",
        "30%+",
    ]


def test_top_products_sort_null_profit_first_and_break_ties_by_name(spark):
    profits = {
        "Voucher": None,
        "Rake": "9",
        None: "1",
        **dict.fromkeys("ihgfedcba", "1"),
    }
    products = [
        dimension_row(key, product_name=name) for key, name in enumerate(profits)
    ]
    facts = [
        fact(key, product_key=key, profit=profit)
        for key, profit in enumerate(profits.values())
    ]
    assert labels(kpis.TOP_PRODUCTS, star(spark, facts, dim_product=products)) == [
        "Voucher",
        "Rake",
        *"abcdefgh",
    ]


def test_published_kpis_match_standalone_reports_and_overwrite_previous_tables(
    spark, warehouse, data_dir
):
    tables = open_tables(spark, data_dir)
    for source in (star(spark, [fact(1)]), tables):
        with warehouse.transaction() as transaction:
            kpis.publish_kpis(transaction, source)
    for kpi in kpis.KPIS:
        published_df = warehouse[kpi.table]
        expected_df = kpis.report(kpi, tables)
        assert (published_df.dtypes, collect_tuples(published_df)) == (
            expected_df.dtypes,
            collect_tuples(expected_df),
        )


def test_cube_counts_each_order_once_per_subtotal_regardless_of_cell_count(
    spark, tmp_path, as_on_a_cluster
):
    max_cells = MAX_SHARED_CELL_SET_SIZE
    order_sizes = {
        None: max_cells + 2,
        "": 1,
        "O-1": 2,
        "O-2": 2,
        "O-3": max_cells,
        "O-4": max_cells + 1,
        "O-5": max_cells + 1,
    }
    lines = [
        *[
            dict(order_id=order_id, product_key=key)
            for order_id, size in order_sizes.items()
            for key in range(size)
        ]
        * 2,
        dict(order_id="O-6", order_date="2023-12-31", sales=None, profit=None),
        dict(
            order_id="O-6",
            order_date=None,
            customer_key=None,
            product_key=None,
            geo_key=99,
            sales="0",
        ),
    ]
    tables = {
        FACTS: [fact(n, row_id=1, **overrides) for n, overrides in enumerate(lines)],
        "dim_product": [
            dimension_row(key, category=f"Category {key}" if key else None)
            for key in range(max_cells + 2)
        ],
        "dim_customer": [dimension_row(1)],
        "dim_geo": [dimension_row(1)],
    }
    tables_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        sales_cube(spark, tables_dir), run_sql(tables_dir, load_sql("sales_cube"))
    )


def test_backlog_counts_each_order_once_when_line_intervals_overlap(
    spark, tmp_path, as_on_a_cluster
):
    days = [None, "1969-12-31", "2024-03-01", "2024-03-02", "9999-12-31"]
    intervals = [
        dict(order_date=order_date, ship_date=ship_date)
        for order_date, ship_date in product(days, days)
    ]
    orders = enumerate(combinations_with_replacement(intervals, 3))
    lines = [
        *(
            dict(interval, order_id=f"O-{n}")
            for n, order in orders
            for interval in order
        ),
        *(dict(interval, order_id=None) for interval in intervals),
        *(
            dict(interval, order_id="", geo_key=key, sales=None)
            for interval in intervals
            for key in (1, 2, 99, None)
        ),
    ]
    facts = [fact(n, row_id=1, **overrides) for n, overrides in enumerate(lines)]
    tables_dir = write_tables(
        tmp_path,
        {FACTS: facts, GEO.table: [dimension_row(1), dimension_row(2, region=None)]},
    )
    assert_same_rows(
        open_order_backlog(spark, tables_dir),
        run_sql(tables_dir, load_sql("open_order_backlog")),
    )


def test_incremental_kpis_match_full_recompute_with_emptied_groups_and_null_totals(
    spark, warehouse
):
    april = {"order_date": "2024-04-01"}
    may = {"order_date": "2024-05-01", "discount": "0.5"}
    batches = [
        [fact(2, **april), fact(3, **may)],
        [fact(2, **april, profit=None), fact(3, sales="7"), fact(4)],
    ]
    with warehouse.transaction() as transaction:
        for name, df in star(spark, [fact(1)]).items():
            transaction.replace(name, df)
    for batch in batches:
        with warehouse.transaction() as transaction:
            df = table(spark, FACTS, batch)
            transaction.merge(FACTS, df.select("sales_key"), df)
            kpis.update_kpis(transaction)
    for kpi in kpis.KPIS:
        updated_df = warehouse[kpi.table]
        recomputed_df = kpis.report(kpi, warehouse)
        assert (updated_df.dtypes, collect_tuples(updated_df)) == (
            recomputed_df.dtypes,
            collect_tuples(recomputed_df),
        )


def test_explain_changes_ranks_known_drivers_of_profit_drop(spark):
    regions = ["East", "West", "North"]
    categories = ["Garden", "Kitchen", "Toys"]
    april_profits = {("West", "Toys"): "-90", ("North", "Garden"): "-30"}
    facts = [
        fact(0, geo_key=geo_key, product_key=product_key, order_date=day, profit=profit)
        for geo_key, region in enumerate(regions)
        for product_key, category in enumerate(categories)
        for day, profit in (
            ("2024-03-05", "10"),
            ("2024-04-05", april_profits.get((region, category), "10")),
        )
    ]
    tables = star(
        spark,
        facts,
        dim_geo=[
            dimension_row(key, region=region) for key, region in enumerate(regions)
        ],
        dim_product=[
            dimension_row(key, category=category)
            for key, category in enumerate(categories)
        ],
    )
    assert collect_tuples(
        explain_changes(tables),
        "month",
        "explanation_rank",
        "explanation",
        "profit_change",
    ) == [
        (date(2024, 4, 1), 1, "region=West & category=Toys", -100),
        (date(2024, 4, 1), 2, "region=North & category=Garden", -40),
    ]


def test_explain_changes_returns_no_rows_for_uniform_growth(spark):
    days = ["2024-03-05", "2024-04-05", "2024-04-06"]
    facts = [
        fact(0, order_date=day, discount=d, profit=p)
        for day in days
        for d, p in (("0", "90"), ("0.5", "1"))
    ]
    assert explain_changes(star(spark, facts)).isEmpty()


def test_locations_are_repaired_only_on_unique_dimension_match(spark):
    geo_rows = [
        dimension_row(1),
        dimension_row(2, city="Brémont", postal_code="500"),
        dimension_row(3, city="Brémont", postal_code="501"),
        dimension_row(
            4, city="Ashford", state="Westmark", region="West", postal_code="777"
        ),
    ]
    cases = [
        ({}, ("exact", 1, "Ashford", "01234", "East")),
        (
            {"city": " ASHFORD", "postal_code": "1234"},
            ("respelled", 1, "Ashford", "01234", "East"),
        ),
        (
            {"city": "bremont", "postal_code": "501"},
            ("respelled", 3, "Brémont", "501", "East"),
        ),
        ({"state": None, "region": None}, ("completed", 1, "Ashford", "01234", "East")),
        ({"postal_code": ""}, ("postal_code_added", 1, "Ashford", "01234", "East")),
        ({"city": "Ashfrod"}, ("typo_corrected", 1, "Ashford", "01234", "East")),
        ({"city": "Ashord"}, ("typo_corrected", 1, "Ashford", "01234", "East")),
        (
            {"city": "Brémont", "postal_code": None, "region": None},
            ("ambiguous", None, "Brémont", None, "East"),
        ),
        (
            {"city": "Newtown", "postal_code": "9"},
            ("new_place", None, "Newtown", "9", "East"),
        ),
        ({"city": None, "postal_code": None}, ("unresolved", None, None, None, "East")),
    ]
    lines_df = table(
        spark, STAGING, [line(n, **overrides) for n, (overrides, _) in enumerate(cases)]
    )
    repaired_df = repair_places(lines_df, table(spark, GEO.table, geo_rows))
    actual = collect_tuples(
        repaired_df, "row_id", "repair", GEO.key, "city", "postal_code", "region"
    )
    assert actual == [(n, *expected) for n, (_, expected) in enumerate(cases)]


def test_new_location_variants_are_normalized_to_most_frequent_spelling(spark):
    clean_location = {"city": "Yormertav", "postal_code": "02579"}
    variants = [
        {},
        {},
        {"city": "YORMERTAV"},
        {"postal_code": "2579"},
        {"city": "Yormretav"},
        {"region": None},
    ]
    lines = [
        line(n, **{**clean_location, **overrides})
        for n, overrides in enumerate(variants)
    ]
    lines += [
        line(10, city="OAKLEY", postal_code="77"),
        line(11, city="Oakley", postal_code="077"),
    ]
    repaired_df = repair_places(
        table(spark, STAGING, lines), table(spark, GEO.table, [dimension_row(1)])
    )
    locations = set(
        collect_tuples(repaired_df, GEO.key, "city", "postal_code", "region")
    )
    assert locations == {
        (None, "Yormertav", "02579", "East"),
        (None, "Oakley", "077", "East"),
    }
    expected_repairs = "new_place new_place respelled respelled typo_corrected completed respelled new_place".split()
    assert [
        repair for _, repair in collect_tuples(repaired_df, "row_id", "repair")
    ] == expected_repairs
