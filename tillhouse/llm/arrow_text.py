"""Utilities for processing Arrow text arrays within a task, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.columns import text_or_empty

SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20

# 2^64 divided by the golden ratio, the standard multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ArrayFunction = Callable[[pa.Array], pa.Array]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    The default batch is 10,000 rows, and a task holds several copies of it outside the JVM heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def slices(values: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Yield slices of about ``target_size`` bytes or list elements without splitting a value. Nulls are not supported."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    for start, stop in pairwise(
        [*find_run_starts(np.cumsum(lengths.to_numpy()) // target_size), len(values)]
    ):
        yield values[start:stop]


def map_slices(
    column: Column,
    func: ArrayFunction,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``slices`` of a column using an Arrow UDF."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch, slice_bytes))
        # Release unused memory because the worker process outlives the task.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)(column)


def map_texts(
    func: ArrayFunction,
    result_type: str,
    col_name: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``map_slices`` to a text column, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return map_slices(
        F.make_valid_utf8(text_or_empty(col_name)), func, result_type, slice_bytes
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.arange(len(columns[0])) == 0
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their start offsets. The last offset is the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a float64 matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists), np.float64).reshape(len(lists), -1)


class TextTokens(NamedTuple):
    """The non-empty tokens (words or lines) of a batch of texts, in order and dictionary-encoded.

    For each token, ``owners`` holds the index of its text and ``codes`` holds its index into ``distinct``.
    """

    texts: int
    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, lists: pa.ListArray) -> TextTokens:
        tokens = lists.flatten().dictionary_encode()
        codes = tokens.indices.to_numpy()
        non_empty = (pc.binary_length(tokens.dictionary).to_numpy() > 0)[codes]
        return cls(
            len(lists),
            pc.list_parent_indices(lists).to_numpy()[non_empty],
            codes[non_empty],
            tokens.dictionary,
        )

    @classmethod
    def words(cls, texts: pa.Array) -> TextTokens:
        """Lowercase the texts and split them on whitespace."""
        # Trim first: Arrow reads past the end of a text with trailing whitespace and may emit a spurious word.
        return cls.of(
            pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(pc.utf8_lower(texts)))
        )

    def per_text(
        self, token_weights: pa.Array | np.ndarray | None = None
    ) -> np.ndarray:
        """Return the token count per text, or the sum of ``token_weights`` (aligned with ``distinct``) if given."""
        weights = (
            None if token_weights is None else np.asarray(token_weights)[self.codes]
        )
        return np.bincount(self.owners, weights, minlength=self.texts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and 64-bit hash of each n-gram. Short or empty texts are padded to one n-gram."""
        distinct = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        counts = self.per_text()
        padding = np.maximum(n - counts, 0)
        padded = np.insert(hashes[self.codes], np.repeat(np.cumsum(counts), padding), 0)
        text_indices = np.repeat(np.arange(self.texts), counts + padding)
        ngrams = np.zeros(len(padded) - n + 1, np.uint64)
        for offset in range(n):
            ngrams = (ngrams ^ (ngrams >> np.uint64(29))) * _HASH_MULTIPLIER + padded[
                offset : offset + len(ngrams)
            ]
        within_text = text_indices[: len(ngrams)] == text_indices[n - 1 :]
        return text_indices[n - 1 :][within_text], ngrams[within_text]
