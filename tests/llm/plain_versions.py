"""Simple reference implementations used to validate the Spark operators."""

import math
from collections import Counter
from itertools import combinations

import pytest
import tiktoken


def ngrams(text):
    tokens = (text or "").lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}


def links(rows):
    """Return the Jaccard similarity of each pair of row indices scoring at least 0.8, computed by brute force."""
    shingles = [ngrams(text) for _, text in rows]
    pairs = (
        pair
        for pair in combinations(range(len(rows)), 2)
        if not shingles[pair[0]].isdisjoint(shingles[pair[1]])
    )
    similarities = {
        (i, j): len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j])
        for i, j in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_clusters(rows):
    """Return (doc_id, class_id, n_links) for each row, using the connected components of the similarity graph."""
    edges = links(rows)
    components = [{i} for i in range(len(rows))]
    for left, right in edges:
        for i in (merged := components[left] | components[right]):
            components[i] = merged
    degrees = Counter(i for pair in edges for i in pair)
    member_ids = [
        [rows[member][0] for member in group if rows[member][0] is not None]
        for group in components
    ]
    return [
        (doc_id, max(member_ids[i], default=None), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def brute_force_neighbours(points, query_ids, k=10):
    """Yield (query_id, rank, vec_id, score) for each query's k nearest neighbours. Ids are indices into ``points``."""
    for query_id in query_ids:
        nearest = sorted(
            (math.dist(points[query_id], point), i)
            for i, point in enumerate(points)
            if i != query_id
        )
        yield from (
            (query_id, rank, i, pytest.approx(distance))
            for rank, (distance, i) in enumerate(nearest[:k], 1)
        )


def make_tiktoken_encoder(vocabulary):
    pattern = vocabulary.pattern
    ranks = dict(vocabulary.ranks)
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
