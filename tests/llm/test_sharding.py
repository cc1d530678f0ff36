import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, documents, collect_and_check_passthrough
from tests.support.results import collect_dicts, collect_tuples
from tillhouse.llm.sharding import (
    MoveGroup,
    assign_shards,
    select_balanced_moves,
    write_shards,
)


def create_links_df(spark, links):
    return spark.createDataFrame(links, "source bigint, target bigint")


def loads(rows):
    totals = Counter()
    for row in rows:
        totals[row["shard"]] += len((row["text"] or "").encode()) + 1
    return totals


def assert_slots_have_no_gaps(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_colocates_communities_in_balanced_shards(spark):
    rng = random.Random(4)
    rows = [(i, "x" * rng.randint(50, 150)) for i in range(960)]
    links = [
        (i, i // 12 * 12 + rng.randrange(12)) for i in range(960) for _ in range(4)
    ]
    assignments = collect_dicts(
        assign_shards(
            documents(spark, rows),
            create_links_df(spark, links),
            4,
            slack=0.03,
            max_sweeps=5,
        )
    )
    shard_by_doc = {row["doc_id"]: row["shard"] for row in assignments}
    # With random assignment, 75% of the links would cross shards.
    assert sum(
        shard_by_doc[source] != shard_by_doc[target] for source, target in links
    ) < 0.15 * len(links)
    mean_load = loads(assignments).total() / 4
    assert all(
        abs(load - mean_load) <= 0.03 * mean_load + 151
        for load in loads(assignments).values()
    )
    assert_slots_have_no_gaps(assignments)


def test_splits_oversized_component_and_keeps_small_components_together(
    spark, as_on_a_cluster
):
    star_links = [(0, i) for i in range(300)]
    pair_links = [(i, i + 1) for i in range(300, 500, 2)]
    docs_df = documents(spark, [(i, "x" * 9) for i in range(900)])
    assignments = collect_dicts(
        assign_shards(docs_df, create_links_df(spark, star_links + pair_links), 6)
    )
    shard_by_doc = {row["doc_id"]: row["shard"] for row in assignments}
    assert all(abs(load - 1500) <= 25 for load in loads(assignments).values())
    assert all(
        shard_by_doc[source] == shard_by_doc[target] for source, target in pair_links
    )
    assert sum(shard_by_doc[i] == shard_by_doc[0] for i in range(300)) > 100


def test_shard_assignment_is_independent_of_partitioning(spark):
    docs_df = documents(spark, [(i, "x" * (i % 17)) for i in range(200)])
    links_df = create_links_df(spark, [(1, 2), (2, 9)])
    assert collect_tuples(assign_shards(docs_df, links_df, 3)) == collect_tuples(
        assign_shards(docs_df.repartition(5, "text"), links_df, 3)
    )


def test_shards_are_written_in_slot_order(spark, tmp_path, as_on_a_cluster):
    docs_df = documents(spark, [(i, f"text {i:03}") for i in range(200)])
    write_shards(
        assign_shards(docs_df, create_links_df(spark, []), 2), str(tmp_path / "shards")
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_rows = [
            row for file in files for row in pq.read_table(file).to_pylist()
        ]
        assert len(files) > 1 and [row["slot"] for row in written_rows] == list(
            range(100)
        )
        assert all(row["text"] == f"text {row['doc_id']:03}" for row in written_rows)


def test_allows_cyclic_moves_between_full_shards():
    cycle = [MoveGroup(5, 0, 1, 30), MoveGroup(5, 1, 2, 30), MoveGroup(5, 2, 0, 30)]
    assert (
        select_balanced_moves(
            [*cycle, MoveGroup(1, 0, 1, 10)], np.full(3, 100.0), 100, 0.01
        )
        == cycle
    )


def test_limits_outgoing_moves_when_shard_cannot_be_refilled():
    moves = [MoveGroup(target, 0, target, 9) for target in (1, 2, 3)]
    assert select_balanced_moves(moves, np.full(4, 100.0), 100, 0.1) == moves[2:]
    assert select_balanced_moves(moves, np.full(4, 50.0), 100, 0.1) == moves


def test_assigns_every_row_with_edge_case_documents_and_links(spark, odd_documents):
    links_df = create_links_df(
        spark, [(1, 2), (2, 1), (1, 2), (3, 3), (5, 6), (None, 1), (2, 777)]
    )
    assignments = collect_and_check_passthrough(
        assign_shards(odd_documents, links_df, 16), "shard"
    )
    assert Counter((row["doc_id"], row["text"]) for row in assignments) == Counter(
        EDGE_CASE_ROWS
    )
    assert {row["shard"] for row in assignments} <= set(range(16))
    assert_slots_have_no_gaps(assignments)


def test_distributes_equal_size_rows_evenly_despite_duplicate_ids(spark):
    docs_df = documents(spark, [(7, "same")] * 50 + [(None, None)] * 50)
    assignments_df = assign_shards(
        docs_df, create_links_df(spark, []), 16, size=F.lit(None)
    )
    assert set(
        Counter(row["shard"] for row in collect_dicts(assignments_df)).values()
    ) == {6, 7}


def test_empty_input_produces_no_assignments(spark, no_documents):
    assert (
        assign_shards(no_documents, create_links_df(spark, [(1, 2)]), 16)
        .select("shard", "slot")
        .count()
        == 0
    )
