import os
import random
import struct

import pytest

from tests.llm.corpus import documents, generate_text, collect_and_check_passthrough
from tests.llm.plain_versions import make_tiktoken_encoder
from tests.support.results import collect_dicts
from tillhouse.llm import bpe
from tillhouse.llm.bpe import Vocabulary, decode, encode, encode_and_decode


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def awkward_texts():
    rng = random.Random(7)
    whitespace = "  \n\t\u00a0\u0085\u001c\u2003"
    fragments = [
        *whitespace,
        *"aabe'1.é日😀\u0301\x00-=",
        "'s",
        "'LL",
        "<|endoftext|>",
        "the",
        "\r\n",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(600)
    ]
    runs = [
        unit * count
        for unit in ("a", "ab", "aab", " ", "=", "0", "é", "-=")
        for count in (*range(1, 80), 1001)
    ]
    long_words = [
        "".join(rng.choices(alphabet, k=700))
        for alphabet in ("ab", "etaoinshr", "01", "-=_.", "日本語の")
    ]
    return [*random_texts, *runs, *long_words, "x" * 200_000]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, awkward_texts, name):
    vocabulary = Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    rows = collect_dicts(
        decode(
            encode(documents(spark, enumerate(awkward_texts)), vocabulary), vocabulary
        )
    )
    assert len(rows) == len(awkward_texts)
    assert not [
        row["text"] for row in rows if row["ids"] != tiktoken_encode(row["text"])
    ]
    assert all(row["decoded"] == row["text"].encode() for row in rows)


def test_pretokenization_matches_tiktoken_across_code_points(spark):
    # These merges join a letter, digit or punctuation mark to the next character only within the same pre-token.
    byte_tokens = [bytes([byte]) for byte in range(256)]
    tokens = [
        *byte_tokens,
        *(first + second for first in (b"a", b"1", b"!") for second in byte_tokens),
    ]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    chunks = (characters[i : i + 256] for i in range(0, len(characters), 256))
    texts = [
        "".join(f"a{char}\n1{char}\n!{char}\n" for char in chunk) for chunk in chunks
    ]
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    rows = encode(documents(spark, enumerate(texts)), vocabulary).toArrow().to_pylist()
    assert len(rows) == len(texts)
    assert not [
        hex(ord(row["text"][1]))
        for row in rows
        if row["ids"] != tiktoken_encode(row["text"])
    ]


def test_encoding_is_correct_after_word_cache_eviction(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_SLICE_BYTES", 2000)
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 0)
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    rows = collect_dicts(
        encode(documents(spark, [(i, generate_text(i)) for i in range(30)]), vocabulary)
    )
    assert [row["ids"] for row in rows] == [
        tiktoken_encode(generate_text(i)) for i in range(30)
    ]


def test_edge_case_rows_round_trip_with_packed_ids(odd_documents, vocabulary):
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    rows = collect_and_check_passthrough(
        encode_and_decode(odd_documents, vocabulary), "ids"
    )
    for row in rows:
        ids = tiktoken_encode(row["text"] or "")
        assert (row["ids"], row["decoded"]) == (
            struct.pack(f"<{len(ids)}I", *ids),
            (row["text"] or "").encode(),
        )
    assert (
        collect_dicts(
            decode(encode(odd_documents, vocabulary, packed=True), vocabulary)
        )
        == rows
    )


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark, vocabulary):
    assert (
        decode(spark.createDataFrame([(None,)], "ids array<int>"), vocabulary).first()[
            "decoded"
        ]
        == b""
    )
    with pytest.raises(Exception, match="unknown token id 60000"):
        decode(
            spark.createDataFrame([([1, 60_000],)], "ids array<int>"), vocabulary
        ).collect()


def test_empty_input_returns_no_rows(no_documents, vocabulary):
    assert encode_and_decode(no_documents, vocabulary).collect() == []


def test_load_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="not a byte-level vocabulary"):
        Vocabulary.load(str(tmp_path / "ranks"))
