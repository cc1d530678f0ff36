"""Test the corpus queries on sample and empty tables against independently computed expected results."""

import hashlib
import html
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import run_sql
from tests.llm.plain_versions import (
    brute_force_clusters,
    make_tiktoken_encoder,
    brute_force_neighbours,
)
from tests.support.results import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)
from tillhouse.llm import queries
from tillhouse.llm.__main__ import main
from tillhouse.llm.bpe import Vocabulary
from tillhouse.sources.tables import table_path
from tillhouse.sql_files import load_sql

pytestmark = pytest.mark.slow

EXPECTED_SCHEMAS = {
    "balanced_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    "repeated_lines": "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    "nearest_neighbours": "query_id bigint, rank int, vec_id bigint, score double",
    "quality_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "length_bucket_batches": "doc_id bigint, token_start bigint, n_tokens bigint, bucket int, padded_length int, "
    "batch_id bigint, batch_row int",
    "similar_documents": "doc_id bigint, class_id bigint, n_links bigint",
    "page_main_texts": "page_id bigint, url string, text string, n_chars bigint",
    "bpe_tokens": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "secret_spans": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, "
    "least_log10_guesses double",
    "exact_copies": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(data_dir, "documents")
    }


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_data_dir, name):
    result_df = getattr(queries, name)(spark, empty_data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[name]
    assert result_df.collect() == []


@pytest.mark.parametrize("name", ["exact_copies", "repeated_lines"])
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(load_sql(name), pq.read_table(table_path(data_dir, "documents")))
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_cli_writes_query_result_to_new_directory(spark, data_dir, texts, tmp_path):
    main(["exact_copies", data_dir, str(tmp_path / "copies")])
    assert spark.read.parquet(str(tmp_path / "copies")).count() == len(texts)
    assert [query.__name__ for query in queries.QUERIES] == list(EXPECTED_SCHEMAS)


def test_shards_are_balanced_and_colocate_identical_texts(spark, data_dir, texts):
    rows = collect_dicts(queries.balanced_shards(spark, data_dir))
    expected = sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
        shards_by_text[texts[row["doc_id"]]].add(row["shard"])
    assert [shard_sizes[shard] for shard in range(16)] == pytest.approx(
        [shard_sizes.total() / 16] * 16, rel=0.02
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, large_data_dir):
    rows = sorted(
        read_table_rows(large_data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = [row["embedding"] for row in rows]
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            points, range(0, len(points), 100)
        )
    }
    actual = collect_tuples(
        queries.nearest_neighbours(spark, large_data_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_quality_scores_predict_held_out_labels_without_leakage(
    spark, data_dir, tmp_path
):
    labels = pq.read_table(table_path(data_dir, "labels")).to_pandas()
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels["doc_id"]]
    )
    scores = queries.quality_scores(spark, data_dir).toPandas().set_index("doc_id")
    assert list(scores["held_out"][labels["doc_id"]]) == list(held_out)
    assert (
        np.mean(
            scores["predicted"][labels["doc_id"]].to_numpy()[held_out]
            == labels["quality"][held_out]
        )
        >= 0.97
    )

    labels.assign(quality=labels["quality"] ^ held_out).to_parquet(
        table_path(tmp_path, "labels")
    )
    pq.write_table(
        pq.read_table(table_path(data_dir, "documents")),
        table_path(tmp_path, "documents"),
    )
    retrained_scores = queries.quality_scores(spark, str(tmp_path)).toPandas()
    assert list(retrained_scores["score"]) == pytest.approx(
        list(scores["score"]), abs=1e-6
    )


def test_batches_cover_all_words_with_low_padding_overhead(spark, data_dir, texts):
    rows = collect_dicts(queries.length_bucket_batches(spark, data_dir))
    word_count = sum(len(text.encode().split()) for text in texts.values())
    assert sum(row["n_tokens"] for row in rows) == word_count
    assert sum(row["padded_length"] or 0 for row in rows) < 1.15 * word_count


def test_similar_documents_match_brute_force(spark, data_dir, texts):
    assert collect_tuples(
        queries.similar_documents(spark, data_dir)
    ) == brute_force_clusters(sorted(texts.items()))


def test_main_texts_match_article_blocks(spark, data_dir):
    def extract_article_text(page_html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = read_table_rows(data_dir, "pages")
    expected = sorted(
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    )
    assert collect_tuples(queries.page_main_texts(spark, data_dir)) == expected


def test_token_hashes_match_tiktoken(spark, data_dir, texts):
    token_ids_by_doc = dict(
        zip(
            texts,
            map(make_tiktoken_encoder(Vocabulary.load()), texts.values()),
            strict=True,
        )
    )
    assert collect_tuples(queries.bpe_tokens(spark, data_dir)) == sorted(
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(texts[doc_id].encode()),
        )
        for doc_id, ids in token_ids_by_doc.items()
    )


def test_secret_spans_include_reference_regex_matches(spark, data_dir, texts):
    patterns = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    rows = collect_dicts(queries.secret_spans(spark, data_dir))
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        matches = sorted(
            (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
            for order, (kind, pattern, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, texts[row["doc_id"]])
            if len(match[1]) >= min_length
        )
        spans = [span for _, _, span in matches]
        assert row["base_sha256"] == sha256(",".join(spans).encode())
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind, _, _ in patterns
        )
        assert set(spans) <= set(row["spans"].split(","))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These are fake test credentials.
    expected = {
        '😀 Token = "' + "0a" * 12 + '"': "assign:2:35,hex:11:35",
        "passwd=short api_key:AKIA" + "MADEUP42" * 2: "assign:13:41,access:21:41",
        "AKIA" + "MADEUP42" * 2 + "SECRET=made-up": "access:0:26,assign:20:34",
        None: "",
    }
    table = pa.table({"doc_id": range(len(expected)), "text": list(expected)})
    pq.write_table(table, table_path(str(tmp_path), "documents"))
    assert collect_tuples(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    ) == [
        (doc_id, spans, sha256(spans.encode()))
        for doc_id, spans in enumerate(expected.values())
    ]
