"""Byte-level BPE encoding and decoding, run as queries on one DuckDB instance per partition.

Texts are split into words by the vocabulary's pattern. Words not yet cached in the partition are expanded to
one (token, position) row per byte, and a recursive query applies the merge table until no mergeable pair
remains. Decoding is an ordered aggregation. The queries are in ``sql/bpe_*.sql``. No shuffle is needed, and
a task processes a few megabytes at a time, or a single text if that is larger.

Token ids match tiktoken's ``encode_ordinary``: special tokens are treated as ordinary text. Null and empty texts
produce no ids. Ids are returned as an integer array or, with ``packed``, as little-endian uint32 bytes.
Rows are processed independently, so duplicate rows and null ids do not affect other rows, and empty input gives
empty output. Existing ``ids`` and ``decoded`` columns are overwritten; other columns pass through.

Letters and digits are defined by Arrow's Unicode tables, currently the same version as tiktoken's. The ``regex``
package adopts new Unicode versions sooner, and upgrading it must not change the ids of a stored corpus.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillhouse.llm.arrow_text import (
    map_slices,
    map_texts,
    get_bytes_and_offsets,
    find_run_starts,
)
from tillhouse.sql_files import load_sql

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenisation pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MERGE_TABLE_SQL = load_sql("bpe_merge_table")
_CONTRACT_LEFTMOST_PAIR_SQL = load_sql("bpe_contract_leftmost_pair")
_CONTRACT_ALL_OCCURRENCES_SQL = load_sql("bpe_contract_all_occurrences")
_DECODE_SQL = load_sql("bpe_decode")

_SLICE_BYTES = 4 << 20
_DECODE_BATCH_SIZE = 1 << 18
_LONG_WORD_BYTES = 64
_REMEMBERED_BYTES = 32 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# The end of the Unicode planes reserved for scripts, and a code point that will never be assigned.
_SCRIPTS_END, _UNASSIGNED = 0x40000, "\uffff"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to token id (also its merge rank), with the pre-tokenisation pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load base64 tokens and their ranks from ``path``, defaulting to the ranks file in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                f"{file} is not a byte-level vocabulary: some single bytes have no token"
            )
        return cls(ranks, pattern)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, *, packed: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each row's text."""
    codec = _BpeCodec(vocabulary)
    if packed:
        ids = map_texts(
            lambda texts: _pack(codec.encode(texts)), "binary", slice_bytes=_SLICE_BYTES
        )
    else:
        ids = map_texts(codec.encode, "array<int>", slice_bytes=_SLICE_BYTES)
    return documents.withColumn("ids", ids)


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column, packed or unpacked, into a binary ``decoded`` column.

    The result is binary because a partial token sequence may end mid-character. A null ``ids`` value decodes to
    empty bytes. An individual id that is null or out of vocabulary fails the job.
    """
    codec = _BpeCodec(vocabulary)
    packed = rows.schema["ids"].dataType == BinaryType()
    ids = F.coalesce("ids", F.lit(b"") if packed else F.array().cast("array<int>"))
    decoded = map_slices(
        ids, lambda batch: codec.decode(_unpack(batch) if packed else batch), "binary"
    )
    return rows.withColumn("decoded", decoded)


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run a packed ``encode`` and ``decode`` in one pass, without sending the ids through the JVM in between."""
    codec = _BpeCodec(vocabulary)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [_pack(ids), codec.decode(ids)], ["ids", "decoded"]
        )

    result = map_texts(
        round_trip, "struct<ids: binary, decoded: binary>", slice_bytes=_SLICE_BYTES
    )
    return documents.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class _BpeCodec:
    """Per-task BPE codec with a lazily opened DuckDB connection and a word-to-tokens cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._recent = _build_newer_unicode_class()
        self._database: duckdb.DuckDBPyConnection | None = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        self._open()
        words = self._split(texts)
        dict_encoded = words.flatten().dictionary_encode()
        tokens = self._tokens_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(words.offsets), tokens.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        self._open()
        text_indices = np.repeat(
            np.arange(len(ids), dtype=np.int32), ids.value_lengths()
        )
        tokens = ids.flatten()
        rows = pa.table(
            {
                "text": text_indices,
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        decoded = [bytearray() for _ in range(len(ids))]
        for start in range(0, len(rows), _DECODE_BATCH_SIZE):
            self._database.register(
                "text_tokens", rows.slice(start, _DECODE_BATCH_SIZE)
            )
            for text_index, data in self._database.execute(_DECODE_SQL).fetchall():
                decoded[text_index] += data
        return pa.array(decoded, pa.binary())

    def _open(self) -> None:
        if self._database is not None:
            return
        ranks = self._vocabulary.ranks
        entries = pa.table(
            {
                "word": pa.array(ranks, pa.binary()),
                "token": pa.array(ranks.values(), pa.int32()),
            }
        )
        self._database = duckdb.connect(
            config={"threads": 1, "temp_directory": ""}
        ).register("entries", entries)
        self._database.execute(
            "CREATE TABLE vocabulary AS SELECT token, hex(word) AS spelling FROM entries"
        )
        self._database.execute(_MERGE_TABLE_SQL)
        self._token_of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        single_tokens = pa.ListArray.from_arrays(
            np.arange(len(ranks) + 1), entries["token"].combine_chunks()
        )
        self._known = pa.table({"word": entries["word"], "tokens": single_tokens})

    def _split(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into words, matching letters and digits unknown to Arrow as an unassigned code point."""
        pattern = regex.compile(self._vocabulary.pattern)

        def split_words(text: str, needs_masking: bool) -> list[str]:
            if not needs_masking:
                return pattern.findall(text)
            masked = regex.sub(self._recent, _UNASSIGNED, text)
            return [
                text[match.start() : match.end()] for match in pattern.finditer(masked)
            ]

        masking_flags = pc.match_substring_regex(texts, self._recent).to_pylist()
        return pa.array(
            map(split_words, texts.to_pylist(), masking_flags),
            pa.list_(pa.binary()),
            size=len(texts),
        )

    def _tokens_of(self, words: pa.Array) -> pa.ListArray:
        """Return the tokens of distinct words, caching new ones. Vocabulary entries come first and are never evicted."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = self._known[: len(self._vocabulary.ranks)]
        uncached = words.filter(pc.invert(pc.is_in(words, self._known["word"])))
        is_long = pc.binary_length(uncached).to_numpy() > _LONG_WORD_BYTES
        for mask, query in (
            (~is_long, _CONTRACT_LEFTMOST_PAIR_SQL),
            (is_long, _CONTRACT_ALL_OCCURRENCES_SQL),
        ):
            if mask.any():
                self._known = pa.concat_tables(
                    [self._known, self._contract(uncached.filter(mask), query)]
                )
        return (
            self._known["tokens"]
            .take(pc.index_in(words, self._known["word"]))
            .combine_chunks()
        )

    def _contract(self, words: pa.Array, query: str) -> pa.Table:
        data, offsets = get_bytes_and_offsets(words)
        tokens = self._token_of_byte[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        rows = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets)),
            "start": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        merged = (
            self._database.register("word_bytes", pa.table(rows))
            .execute(query)
            .fetchnumpy()
        )
        starts = np.searchsorted(merged["word"], np.arange(len(words) + 1))
        return pa.table(
            {
                "word": words,
                "tokens": pa.ListArray.from_arrays(
                    starts, merged["token"], _TOKEN_IDS_TYPE
                ),
            }
        )


def _build_newer_unicode_class() -> str:
    """Build a character class of the letters and digits recognised by ``regex`` but not by Arrow."""
    chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(_SCRIPTS_END))))
    )
    newer_chars = chars.filter(
        pc.invert(pc.or_(pc.utf8_is_alpha(chars), pc.utf8_is_numeric(chars)))
    ).to_pylist()
    starts = find_run_starts(
        np.fromiter(map(ord, newer_chars), np.int64) - np.arange(len(newer_chars))
    )
    ranges = (
        f"{newer_chars[start]}-{newer_chars[stop - 1]}"
        for start, stop in pairwise([*starts, len(newer_chars)])
    )
    return f"[{_UNASSIGNED}{''.join(ranges)}]"


def _pack(ids: pa.ListArray) -> pa.Array:
    buffers = [
        ids.offsets.to_numpy().astype(np.int64) * 4,
        ids.values.to_numpy().astype("<u4"),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    ).cast(pa.binary())


def _unpack(packed: pa.Array) -> pa.ListArray:
    data, offsets = get_bytes_and_offsets(packed)
    if (offsets % 4).any():
        raise ValueError("packed ids take four bytes each")
    return pa.ListArray.from_arrays(offsets // 4, data.view("<u4").astype(np.int32))
