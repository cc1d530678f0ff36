from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    run_sql,
    collect_and_check_passthrough,
)
from tests.support.results import assert_same_rows, collect_column, collect_tuples
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillhouse.sql_files import load_sql

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_each_dedup_stage_resolves_collisions_from_previous_stage(
    spark, as_on_a_cluster
):
    rows = list(
        enumerate(
            ["abcdef", "ABCdef", "abcdeX", "Xbcdef", "abcdefg", "Éa", "éa", "ÉA"], 1
        )
    )
    result_df = find_exact_duplicates(documents(spark, rows), prefix_length=3)
    assert collect_tuples(result_df.filter("group_size > 1"), *DEDUP_COLUMNS) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (6, 8, 2, False),
        (8, 8, 2, True),
    ]
    assert collect_column(
        drop_exact_duplicates(documents(spark, rows), prefix_length=3), "doc_id"
    ) == [2, 3, 4, 5, 7, 8]


def test_dedup_is_case_sensitive_when_fold_case_is_disabled(spark):
    docs_df = documents(spark, [(1, "a"), (2, "A"), (3, "a")])
    assert collect_column(
        drop_exact_duplicates(docs_df, fold_case=False), "doc_id"
    ) == [2, 3]


def test_edge_case_rows_match_reference_sql(odd_documents):
    actual = collect_and_check_passthrough(find_exact_duplicates(odd_documents), "kept")
    expected = run_sql(
        load_sql("exact_copies"), odd_documents.select("doc_id", "text").toArrow()
    )
    assert_same_rows(
        *(
            [{name: row[name] for name in DEDUP_COLUMNS} for row in rows]
            for rows in (actual, expected)
        )
    )


def test_edge_case_rows_deduplicate_to_one_row_per_text(odd_documents):
    deduped = [
        (row["doc_id"], row["text"])
        for row in collect_and_check_passthrough(drop_exact_duplicates(odd_documents))
    ]
    assert sorted(text for _, text in deduped) == sorted(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert {
        (2, ""),
        (5, generate_text("twice")),
        (None, generate_text("no id")),
    } <= set(deduped)


def test_empty_input_returns_no_rows(no_documents):
    assert (
        find_exact_duplicates(no_documents).count()
        == drop_exact_duplicates(no_documents).count()
        == 0
    )
