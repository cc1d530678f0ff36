"""Compare the skew-safe operators with brute-force results on skewed inputs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support.builders import create_df
from tests.support.results import collect_column, collect_tuples
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_sets, build_baskets
from tillhouse.operators.joins import build_key_range_filter, join_null_safe
from tillhouse.operators.ordered import (
    with_running_aggregates,
    number_new_ids,
    number_rows,
    number_stored_rows,
)
from tillhouse.operators.repeats import count_duplicate_ids, mark_duplicates

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_rows_are_numbered_in_order_across_partitions(spark):
    values = random.Random(0).sample(range(10_000), 300)
    numbered_df = number_rows(
        create_df(spark, "value int", [(v,) for v in values]),
        [F.desc("value")],
        "place",
        after=10,
    )
    assert collect_tuples(numbered_df) == list(
        enumerate(sorted(values, reverse=True), 11)
    )


def test_stored_row_numbers_are_independent_of_file_splits(spark, tmp_path, configure):
    path = str(tmp_path / "ids")
    spark.range(0, 6000, numPartitions=3).write.option(
        "parquet.block.size", 2048
    ).parquet(path)
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    assert collect_tuples(number_stored_rows(spark.read.parquet(path), "place")) == [
        (n, n + 1) for n in range(6000)
    ]


def test_running_aggregates_handle_hot_key_spanning_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, "a", "z", *["hot"] * 12]), n, rng.choice([n, *[None] * 30]))
        for n in range(400)
    ]
    expected = set()
    running_sums = Counter()
    latest_values = {}
    for key, position, value in rows:
        expected.add((key, position, value, running_sums[key], latest_values.get(key)))
        running_sums[key] += position
        latest_values[key] = latest_values.get(key) if value is None else value

    result_df = with_running_aggregates(
        create_df(spark, "key string, position int, value int", rows),
        ["key"],
        ["position"],
        sums={"before": F.col("position")},
        latest={"previous": F.col("value")},
    )
    assert Counter(collect_tuples(result_df)) == Counter(expected)


def test_mark_duplicates_references_first_row_and_treats_nulls_as_equal(spark):
    df = create_df(
        spark,
        "position int, key string",
        [(3, "a"), (1, "a"), (2, "b"), (4, None), (5, None), (6, "a")],
    )
    marked_df = mark_duplicates(df, ["key"], F.col("position"), "original")
    assert dict(collect_tuples(marked_df, "position", "original")) == {
        1: None,
        2: None,
        3: 1,
        4: None,
        5: 4,
        6: 1,
    }


def test_duplicate_count_is_exact_for_dense_sparse_and_negative_ids(spark):
    rng = random.Random(0)
    ids = (
        [rng.randrange(-200, 200) for _ in range(600)]
        + [2**63 - 1, -(2**63), 2**40, 2**40]
        + [7] * 300
    )
    counts_df = count_duplicate_ids(
        create_df(spark, "id bigint", [(value,) for value in ids]), "id"
    )
    assert collect_tuples(counts_df) == [(len(ids), len(ids) - len(set(ids)))]


def test_null_safe_join_matches_null_keys(spark):
    df = create_df(spark, "key string", [(None,), ("",), ("a",)])
    labels_df = create_df(spark, "key string, label int", [(None, 1), ("a", 2)])
    assert collect_tuples(join_null_safe(df, labels_df, ["key"])) == [
        (None, 1),
        ("", None),
        ("a", 2),
    ]


def test_key_range_filter_keeps_all_potential_matches(spark):
    history_df = spark.range(10)
    batch_df = create_df(spark, "id bigint", [(3,), (None,), (5,)])
    assert collect_column(
        history_df.filter(build_key_range_filter(batch_df, "id")), "id"
    ) == [3, 4, 5]
    assert history_df.filter(build_key_range_filter(batch_df.limit(0), "id")).isEmpty()


@pytest.mark.parametrize("key", ["id", "format_string('CA-%07d', id)"])
def test_outlier_key_does_not_widen_key_range_filter(spark, key):
    history_df = spark.range(300_000).selectExpr("id", f"{key} AS key")
    batch_df = history_df.filter("id = 7 OR id >= 290000")
    assert history_df.filter(build_key_range_filter(batch_df, "key")).count() == 10_001


def test_connected_components_of_long_chain_hub_and_ring(spark):
    nodes = random.Random(0).sample(range(100_000), 1500)
    chain = nodes[:1000]
    hub = nodes[1000:1490]
    ring = nodes[1490:]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, hub[0]) for spoke in hub[1:]),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    components_df = connected_components(
        create_df(spark, "node bigint, neighbour bigint", edges)
    )
    groups_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_column(groups_df, "nodes") == sorted(map(sorted, (chain, hub, ring)))


@pytest.mark.parametrize(
    "width_limit", [5, 100], ids=["some baskets are wide", "none is wide"]
)
def test_frequent_itemsets_are_exact_for_narrow_and_wide_baskets(spark, width_limit):
    rng = random.Random(0)
    baskets = [rng.choices(range(8), k=rng.randint(1, 5)) for _ in range(80)]
    baskets += [rng.sample(range(20), rng.randint(6, 20)) for _ in range(6)]
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(set(basket)), size)
    )
    items_df = create_df(
        spark,
        "basket int, item int",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    baskets_df = build_baskets(items_df, width_limit, min_support=4)

    assert baskets_df.count() == len(baskets)
    expected = sorted(
        (list(itemset), support)
        for itemset, support in support_counts.items()
        if support >= 4
    )
    assert (
        collect_tuples(frequent_sets(baskets_df, min_support=4, max_size=4)) == expected
    )


def test_new_ids_are_numbered_in_order_whether_dense_or_sparse(spark, as_on_a_cluster):
    ids = sorted(
        {-(2**63), 2**63 - 1, *range(-130, 200), *(7**power for power in range(22))}
    )
    existing_ids = [*ids[1::5], 250]
    new_ids = sorted(set(ids) - set(ids[1::5]))
    df, existing_df = (
        spark.createDataFrame([(id_,) for id_ in id_list], "id bigint")
        for id_list in (ids * 2, existing_ids)
    )
    expected_numbers = {id_: number for number, id_ in enumerate(new_ids, 11)}
    numbered_df = number_new_ids(df, df, existing_df, "number", after=10)
    assert [tuple(row) for row in numbered_df.orderBy("id").collect()] == [
        (id_, expected_numbers.get(id_)) for id_ in sorted(ids * 2)
    ]
