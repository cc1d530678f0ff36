"""MinHash signatures, LSH banding and exact Jaccard similarity for word n-gram sets."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrow_text import TextTokens, matrix_to_lists, find_run_starts

_SEED = 1
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters. Two texts are candidates if all ``rows`` MinHash values match in any of ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, target_recall: float, max_hashes: int
    ) -> LshBanding:
        """Return the most selective banding within ``max_hashes`` that reaches ``target_recall`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < target_recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= target_recall:
                    return cls(bands, rows)
        required_hashes = math.ceil(math.log1p(-target_recall) / math.log1p(-threshold))
        raise ValueError(
            f"a recall of {target_recall} at similarity {threshold} needs at least {required_hashes} hashes"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, texts: pa.Array, n: int) -> pa.Array:
        """Return each text's band hashes. Each band is hashed differently, so all bands can share one shuffle."""
        text_indices, ngrams = TextTokens.words(texts).ngrams(n)
        offsets, ngrams = find_run_starts(text_indices), (
            ngrams >> np.uint64(32)
        ).astype(np.uint32)
        rng = np.random.default_rng(_SEED)
        # The n-grams are already hashed, so multiplying by an odd number is as good as a random permutation.
        multipliers = (
            rng.integers(1 << 32, size=self.bands * self.rows, dtype=np.uint32) | 1
        )
        signatures = np.stack(
            [
                np.minimum.reduceat(ngrams * multiplier, offsets)
                for multiplier in multipliers
            ],
            axis=1,
        )
        weights = rng.integers(1 << 63, size=(self.bands, self.rows)) | 1
        return matrix_to_lists(
            (signatures.reshape(len(texts), self.bands, self.rows) * weights).sum(
                axis=2
            )
        )


def jaccard_matrix(
    texts: pa.Array, n: int, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise n-gram Jaccard similarities between the texts at ``left_indices`` and ``right_indices``."""
    postings, offsets, doc_freqs = _build_postings(texts, n)

    # Collapse n-grams with identical posting lists, such as those of a shared passage, into one weighted column.
    text_hashes = np.random.default_rng(_SEED).integers(1 << 63, size=len(texts))
    shared_ngrams = np.flatnonzero(doc_freqs > 1)
    _, first_indices, weights = np.unique(
        np.add.reduceat(text_hashes[postings], offsets)[shared_ngrams],
        return_index=True,
        return_counts=True,
    )
    ngram_to_column = np.full(len(offsets), -1)
    ngram_to_column[shared_ngrams[first_indices]] = np.arange(len(first_indices))
    columns = np.repeat(ngram_to_column, doc_freqs)

    intersection_sizes = np.zeros((len(left_indices), len(right_indices)))
    for start in range(0, len(weights), _COLUMN_BATCH_SIZE):
        batch_weights = weights[start : start + _COLUMN_BATCH_SIZE]
        in_batch = (columns >= start) & (columns < start + len(batch_weights))
        incidence = np.zeros((len(texts), len(batch_weights)))
        incidence[postings[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += (incidence[left_indices] * batch_weights) @ incidence[
            right_indices
        ].T
    set_sizes = np.bincount(postings)
    return intersection_sizes / (
        set_sizes[left_indices, None] + set_sizes[right_indices] - intersection_sizes
    )


def similarity_to_consensus(
    texts: pa.Array, n: int, is_reference: np.ndarray
) -> np.ndarray:
    """Compute each text's Jaccard similarity to the set of n-grams found in a majority of the reference texts."""
    postings, offsets, doc_freqs = _build_postings(texts, n)
    in_consensus = (
        2 * np.add.reduceat(is_reference[postings], offsets, dtype=np.int64)
        > is_reference.sum()
    )
    intersection_sizes = np.bincount(postings, np.repeat(in_consensus, doc_freqs))
    return intersection_sizes / (
        np.bincount(postings) + in_consensus.sum() - intersection_sizes
    )


def _build_postings(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted n-gram index as (concatenated posting lists, start offsets, document frequencies)."""
    text_indices, ngrams = TextTokens.words(texts).ngrams(n)
    order = np.argsort(ngrams, kind="stable")
    distinct_indices = order[find_run_starts(ngrams[order], text_indices[order])]
    offsets = find_run_starts(ngrams[distinct_indices])
    return (
        text_indices[distinct_indices],
        offsets,
        np.diff(offsets, append=len(distinct_indices)),
    )
