from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_and_check_passthrough,
    words,
)
from tests.support.results import collect_column, collect_dicts

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Corpus directory with clean and corrupted documents, exact and near duplicates, and a fake secret."""
    clean_rows = [(i, generate_text(i, 100 + i * 3)) for i in range(80)]
    corrupted_rows = [(i, "### ".join(words(i, i)).upper()) for i in range(100, 130)]
    injected_rows = [
        (200, clean_rows[50][1][0].lower() + clean_rows[50][1][1:]),
        (201, clean_rows[60][1] + " And the end."),
        (202, generate_text(202, 300).replace(" the ", " token=madeupvalue ", 1)),
        (203, None),
    ]
    path = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark,
        [*clean_rows, *corrupted_rows, *injected_rows, clean_rows[0]],
        clashing=True,
    )
    docs_df.withColumn("n_chars", F.length("text").cast("bigint")).write.parquet(
        str(path / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in clean_rows + corrupted_rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_removes_only_its_target_defects(spark, folder, tmp_path):
    plan_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    filtered_df, exact_dedup_df, near_dedup_df, redacted_df, _ = stage_outputs
    assert collect_column(filtered_df, "doc_id") == [0, *range(80), 200, 201, 202]
    assert collect_column(exact_dedup_df, "doc_id") == [
        i for i in (*range(80), 200, 201, 202) if i != 50
    ]
    assert (
        collect_column(near_dedup_df, "doc_id")
        == [i for i in collect_column(exact_dedup_df, "doc_id") if i != 60]
        == collect_column(plan_df, "doc_id")
    )
    (redacted_row,) = collect_dicts(redacted_df.exceptAll(near_dedup_df))
    assert "token=[SECRET] " in redacted_row["text"] and redacted_row["n_chars"] == len(
        redacted_row["text"]
    )
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    assert (
        filtered_df.dtypes
        == exact_dedup_df.dtypes
        == near_dedup_df.dtypes
        == redacted_df.dtypes
        == input_df.dtypes
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_returns_unmodified_subset_of_edge_case_rows(
    spark, folder, odd_documents, name, stage
):
    row_counts = Counter(
        (row["doc_id"], row["text"])
        for row in collect_and_check_passthrough(stage(spark, odd_documents, folder))
    )
    assert row_counts and row_counts <= Counter(EDGE_CASE_ROWS)


def test_packing_includes_every_edge_case_row(spark, folder, odd_documents):
    plan_df = corpus_pipeline.pack_batches(spark, odd_documents, folder)
    assert Counter(
        collect_column(plan_df.filter("token_start = 0"), "doc_id")
    ) == Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark, empty_data_dir):
    assert corpus_pipeline.run(spark, empty_data_dir).collect() == []
