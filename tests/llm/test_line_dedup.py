import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    run_sql,
    collect_and_check_passthrough,
)
from tests.support.results import assert_same_rows, collect_dicts, collect_tuples
from tillhouse.llm.cuckoo import CuckooFilter, may_contain
from tillhouse.llm.line_dedup import (
    COUNTS,
    FILTERS,
    LineIndex,
    LineDedupConfig,
    drop_repeated_lines,
)
from tillhouse.sql_files import load_sql

COPYRIGHT_NOTICE = "All rights reserved, and then a few more words"


def summarise_results(rows):
    return [
        {name: row[name] for name in ("doc_id", "n_lines", "n_dropped")}
        | {"kept_sha256": hashlib.sha256(row["text"].encode()).hexdigest()}
        for row in rows
    ]


def get_expected_rows(docs_df):
    return run_sql(
        load_sql("repeated_lines"), docs_df.select("doc_id", "text").toArrow()
    )


def test_cuckoo_filter_membership_reflects_inserts_and_deletes(spark):
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(6000)]
    cuckoo_filter = CuckooFilter.holding(hashes[:2000])
    assert all(map(cuckoo_filter.insert, hashes[2000:3000]))
    for value in hashes[:1000]:
        cuckoo_filter.delete(value)
    probes_df = spark.createDataFrame(
        [(hashes, cuckoo_filter.slots)], "hashes array<bigint>, slots array<smallint>"
    )
    probes_df = probes_df.select("slots", F.explode("hashes").alias("hash"))
    hits = {
        value
        for (value,) in probes_df.filter(may_contain(F.col("slots"), F.col("hash")))
        .select("hash")
        .collect()
    }
    assert set(hashes[1000:3000]) <= hits and len(hits) <= 2005


def test_line_repeated_in_five_documents_is_kept_only_in_last(spark):
    infrequent_line = f"{COPYRIGHT_NOTICE}, but only four times"
    short_line = "é" * 39
    rows = [
        (i, f"{short_line}\n\t{COPYRIGHT_NOTICE.upper()} \r\n{infrequent_line}\n")
        for i in range(4)
    ]
    rows.append((9, f"{COPYRIGHT_NOTICE}\n{short_line}\n{COPYRIGHT_NOTICE}"))
    assert collect_tuples(drop_repeated_lines(documents(spark, rows))) == [
        *((i, f"{short_line}\n{infrequent_line}\n", 4, 1) for i in range(4)),
        (9, rows[-1][1], 3, 0),
    ]


def test_edge_case_rows_match_reference_sql(spark):
    docs = [
        *EDGE_CASE_ROWS,
        *((doc_id, f"{COPYRIGHT_NOTICE}\n{text}") for doc_id, text in EDGE_CASE_ROWS),
        (7, f"{COPYRIGHT_NOTICE}\n" * 50_000),
    ]
    docs = documents(spark, docs, clashing=True)
    assert_same_rows(
        summarise_results(collect_and_check_passthrough(drop_repeated_lines(docs))),
        get_expected_rows(docs),
    )


def test_empty_input_returns_no_rows(no_documents):
    assert drop_repeated_lines(no_documents).count() == 0


def test_index_matches_full_recompute_after_inserts_and_deletes(
    spark, warehouse, as_on_a_cluster
):
    rng = random.Random(2)

    def generate_batch(doc_ids, pool_size):
        return [
            (
                i,
                "\n".join(
                    f"{COPYRIGHT_NOTICE} {rng.randrange(pool_size)}" for _ in range(8)
                ),
            )
            for i in doc_ids
        ]

    def assert_index_matches(rows):
        docs_df = documents(spark, rows)
        reopened = LineIndex(warehouse, config)
        assert_same_rows(
            summarise_results(
                collect_dicts(reopened.deduplicate(docs_df, broadcast_bytes=0))
            ),
            get_expected_rows(docs_df),
        )
        fingerprint_count = sum(
            slot != 0
            for shard in warehouse[FILTERS].collect()
            for slot in shard["slots"]
        )
        assert fingerprint_count == reopened.repeated_lines().count() > 0

    config = LineDedupConfig(shards=2)
    index = LineIndex(warehouse, config)
    first_batch = generate_batch(range(10), 12)
    second_batch = generate_batch(range(10, 160), 150)
    index.insert(documents(spark, first_batch))
    # The second batch overflows the cuckoo filters built for the first and reinserts some documents.
    index.insert(documents(spark, second_batch + first_batch[:3]))
    assert_index_matches(first_batch + second_batch)
    index.delete(spark.range(10, 1000).toDF("doc_id"))
    assert_index_matches(first_batch)


def test_index_update_appends_counts_only_for_affected_lines(spark, warehouse):
    def get_index_state():
        return (
            collect_tuples(index.repeated_lines(), "documents", "keeper"),
            warehouse[COUNTS].count(),
        )

    index = LineIndex(warehouse, LineDedupConfig(shards=2))
    initial_rows = [
        *((i, COPYRIGHT_NOTICE) for i in range(5)),
        *((i, f"{COPYRIGHT_NOTICE} {i}") for i in range(100, 1100)),
    ]
    index.insert(documents(spark, initial_rows))
    initial_files = set(warehouse[COUNTS].inputFiles())
    assert get_index_state() == ([(5, 4)], 1001)
    index.delete(spark.range(4, 5).toDF("doc_id"))
    assert get_index_state() == ([], 1002)
    index.insert(documents(spark, [(-1, COPYRIGHT_NOTICE), (-2, COPYRIGHT_NOTICE)]))
    assert get_index_state() == ([(6, 3)], 1003)
    assert initial_files <= set(warehouse[COUNTS].inputFiles())


def test_index_rejects_mismatched_config(warehouse):
    LineIndex(warehouse)
    with pytest.raises(ValueError, match="was built with"):
        LineIndex(warehouse, LineDedupConfig(min_documents=2))
