"""Tests for star schema rebuilds, incremental merges and constraint validation."""

from pathlib import Path

import pytest

from tests.support.builders import (
    PAST_TIMESTAMP,
    fact,
    line,
    dimension_row,
    stage,
    star,
    table,
)
from tests.support.odd_tables import NAMES
from tests.support.results import collect_tuples
from tillhouse.errors import RuleViolationError
from tillhouse.plans.model.copies import SALES_EXPORT, export_sales
from tillhouse.plans.model.dimensions import (
    CUSTOMER_CONFLICTS,
    deduplicate_members,
    build_fact_rows,
)
from tillhouse.plans.model.merges import merge_into_star, upsert_customers
from tillhouse.plans.model.repair import REMOVED_FACTS, repair_star
from tillhouse.plans.model.star import rebuild_star, update_star
from tillhouse.plans.quality.constraints import (
    broken_unique_keys,
    dangling_keys,
    validate_star,
)
from tillhouse.schemas import (
    CUSTOMER,
    FACTS,
    PRODUCT,
    STAGING,
    STAR_TABLES,
    WAREHOUSE_SCHEMAS,
)
from tillhouse.sources.storage import path_of


def rebuild(warehouse, lines, **options):
    stage(warehouse, lines)
    with warehouse.transaction() as transaction:
        rebuild_star(transaction, **options)


def update(warehouse, lines, **options):
    with warehouse.transaction() as transaction:
        staged_df = table(warehouse.spark, STAGING, lines).withColumn(
            "loaded_at", transaction.load_time
        )
        transaction.replace(STAGING, staged_df)
    with warehouse.transaction() as transaction:
        update_star(transaction, **options)


def collect_star_rows(warehouse):
    return {
        name: collect_tuples(warehouse[name].drop("created_at", "loaded_at"))
        for name in STAR_TABLES
    }


def test_product_deduplication_resolves_attributes_independently(spark):
    lines_df = table(
        spark,
        STAGING,
        [
            line(1, category="Z", product_name="a"),
            line(2, category="Y", product_name="b"),
        ],
    )
    assert collect_tuples(
        deduplicate_members(lines_df, PRODUCT), "category", "product_name", "variants"
    ) == [("Z", "b", 2)]


def test_geo_join_allows_null_only_in_postal_code_and_does_not_fan_out(spark):
    geo_rows = [
        dimension_row(1),
        dimension_row(3, postal_code=None),
        dimension_row(2, postal_code=""),
        dimension_row(4, state=None),
    ]
    lines = [
        line(1),
        line(2, postal_code=None),
        line(3, postal_code=""),
        line(4, state=None),
        line(5, city="ASHFORD"),
    ]
    facts_df = build_fact_rows(
        table(spark, STAGING, lines), star(spark, [], dim_geo=geo_rows)
    )
    assert collect_tuples(facts_df, "row_id", "geo_key") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, None),
        (5, None),
    ]


def test_rebuild_resets_surrogate_keys_and_rolls_back_on_failure(warehouse):
    rebuild(warehouse, [line(n, customer_id=f"C-{n}") for n in (1, 2, 3)])
    conflicting_lines = [
        line(8, customer_id="C-3"),
        line(9, customer_id="C-3", segment="Trade"),
    ]
    rebuild(warehouse, conflicting_lines)

    assert collect_tuples(warehouse[FACTS], "sales_key", "row_id", "customer_key") == [
        (1, 8, 1),
        (2, 9, 1),
    ]
    assert collect_tuples(warehouse[CUSTOMER_CONFLICTS]) == [("C-3", 2)]
    assert all(
        warehouse[name].schema == WAREHOUSE_SCHEMAS[name].toNullable()
        for name in STAR_TABLES
    )

    rows_before = collect_star_rows(warehouse)
    with pytest.raises(RuleViolationError, match="conflicting"):
        rebuild(warehouse, [line(7), *conflicting_lines], strict=True)
    with pytest.raises(RuleViolationError, match="not unique"):
        rebuild(warehouse, [line(7), line(7)])
    assert collect_star_rows(warehouse) == rows_before


@pytest.mark.parametrize(
    ("facts", "dimensions", "problem"),
    [
        ([fact(1, order_date=None)], {}, "required fields are null"),
        ([fact(1), fact(1, row_id=2)], {}, "fact keys are not unique"),
        (
            [fact(1)],
            {"dim_product": [dimension_row(1), dimension_row(2)]},
            "dimension keys are not unique",
        ),
        ([fact(1, geo_key=2)], {}, "do not exist"),
    ],
)
def test_validation_reports_violated_constraint(spark, facts, dimensions, problem):
    with pytest.raises(RuleViolationError, match=problem):
        validate_star(star(spark, facts, **dimensions))


@pytest.mark.parametrize("audit", [broken_unique_keys, dangling_keys])
def test_strict_audits_raise_only_on_violations(spark, audit):
    valid_facts = [fact(1), fact(2, customer_key=None)]
    assert audit(star(spark, valid_facts, stg_orders=[line(1)]), strict=True).isEmpty()
    with pytest.raises(RuleViolationError):
        audit(
            star(
                spark, [*valid_facts, fact(3, row_id=1, product_key=5)], stg_orders=[]
            ),
            strict=True,
        )


def test_customer_upsert_preserves_surrogate_key_and_created_at(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace(
            CUSTOMER.table, table(spark, CUSTOMER.table, [dimension_row(5)])
        )
    lines = [
        line(1, order_date="2024-04-01", customer_name="Ada Oak", segment=None),
        line(2, customer_name="Ada Yew", segment="Trade"),
        line(3, customer_id="C-2"),
    ]
    for _ in range(2):
        with warehouse.transaction() as transaction:
            upsert_customers(transaction, table(spark, STAGING, lines))
        customers_df = warehouse[CUSTOMER.table]
        assert collect_tuples(
            customers_df,
            CUSTOMER.key,
            *CUSTOMER.columns,
            customers_df.created_at == PAST_TIMESTAMP,
        ) == [
            (5, "C-1", "Ada Oak", "Home", True),
            (6, "C-2", "Ada Birch", "Home", False),
        ]


def test_merge_into_star_is_idempotent(spark, warehouse):
    with warehouse.transaction() as transaction:
        for name, df in star(
            spark, [fact(1), fact(2, customer_key=40), fact(3, row_id=1)]
        ).items():
            transaction.replace(name, df)
    lines_df = table(
        spark, STAGING, [line(1, quantity=5), line(7, customer_id="C-2", state=None)]
    )

    merge_results = []
    for _ in range(2):
        with warehouse.transaction() as transaction:
            merge_into_star(transaction, lines_df)
        merge_results.append(collect_star_rows(warehouse))

    assert merge_results[0] == merge_results[1]
    facts_df = warehouse[FACTS]
    assert collect_tuples(
        facts_df,
        "sales_key",
        "row_id",
        "customer_key",
        "quantity",
        facts_df.loaded_at > PAST_TIMESTAMP,
    ) == [
        (1, 1, 1, 5, True),
        (2, 2, 40, 1, False),
        (4, 7, 41, 1, True),
    ]


def test_update_reports_conflicts_and_rolls_back_on_failure(warehouse):
    rebuild(warehouse, [line(1)])
    rows_before = collect_star_rows(warehouse)
    conflicting_lines = [line(2, customer_name="Ada Oak"), line(3, customer_id="C-2")]
    with pytest.raises(RuleViolationError, match="conflicting"):
        update(warehouse, conflicting_lines, strict=True)
    with pytest.raises(RuleViolationError, match="not unique"):
        update(warehouse, [line(7, customer_id="C-7"), line(7)])
    assert collect_star_rows(warehouse) == rows_before

    update(warehouse, conflicting_lines)
    assert collect_tuples(warehouse[CUSTOMER_CONFLICTS]) == [("C-1", 2)]


def test_update_does_not_scan_unaffected_fact_files(warehouse):
    rebuild(warehouse, [line(1)])
    initial_files = set(warehouse[FACTS].inputFiles())
    update(warehouse, [line(1_000_000 + offset) for offset in range(50)])
    files = [
        Path(path_of(file).removeprefix("file:"))
        for file in set(warehouse[FACTS].inputFiles()) - initial_files
    ]
    original_contents = {file: file.read_bytes() for file in files}
    # Zero out the row data so that any scan fails. Keep the Parquet footer, which holds the statistics.
    for file, content in original_contents.items():
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        file.write_bytes(footer.rjust(len(content), b"\0"))
        file.with_name(f".{file.name}.crc").write_bytes(b"")

    update(warehouse, [line(1, quantity=9), line(2_000_000)])
    for file, content in original_contents.items():
        file.write_bytes(content)
    changed_df = warehouse[FACTS].filter("row_id NOT BETWEEN 1000000 AND 1000049")
    assert collect_tuples(changed_df, "sales_key", "row_id", "quantity") == [
        (1, 1, 9),
        (52, 2_000_000, 1),
    ]
    assert warehouse[FACTS].count() == 52


@pytest.mark.parametrize("monthly_by", [None, "order_date"])
def test_repair_star_is_idempotent(spark, warehouse, monthly_by):
    facts = [
        fact(1, order_id=None),
        fact(2, row_id=1, customer_key=2),
        fact(3, row_id=1),
        fact(4, geo_key=9),
    ]
    with warehouse.transaction() as transaction:
        for name, df in star(
            spark,
            facts,
            dim_customer=[dimension_row(1), dimension_row(2, segment="Trade")],
        ).items():
            transaction.replace(
                name, df, monthly_by=monthly_by if name == FACTS else None
            )
    for _ in range(2):
        with warehouse.transaction() as transaction:
            repair_star(transaction)
        assert collect_tuples(
            warehouse[FACTS], "sales_key", "customer_key", "geo_key"
        ) == [(2, 1, 1), (4, 1, None)]
        assert collect_tuples(warehouse[REMOVED_FACTS], "sales_key", "reason") == [
            (1, "missing_required"),
            (3, "duplicate"),
        ]
        assert collect_tuples(warehouse[CUSTOMER.table], CUSTOMER.key, "segment") == [
            (1, "Home")
        ]


def test_csv_export_round_trips_edge_case_strings_and_overwrites_previous_export(
    spark, warehouse
):
    names = [
        *NAMES,
        '"',
        "\\",
        '\\"',
        "a\rb",
        "a\r\nb\n",
        "\t padded ",
        "#1",
        "007",
        "null",
        "x" * 100_000,
    ]
    products = [dimension_row(key, product_name=name) for key, name in enumerate(names)]
    facts = [fact(key, product_key=key) for key in range(len(names))]
    export_sales(star(spark, [fact(99)]), warehouse)
    export_sales(star(spark, facts, dim_product=products), warehouse)

    assert collect_tuples(warehouse[SALES_EXPORT], "sales_key", "product_name") == [
        *enumerate(name or None for name in names)
    ]
