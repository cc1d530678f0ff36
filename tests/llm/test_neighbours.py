import math

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.llm.plain_versions import brute_force_neighbours
from tests.support.results import collect_tuples
from tillhouse.llm import neighbours
from tillhouse.llm.neighbours import VectorIndex, find_exact_neighbours
from tillhouse.llm.routing import partition_graph


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("partition", "query_id", "rank", "score", "own")
        }
    )


def test_search_on_clustered_vectors_has_high_recall_with_few_probes(spark):
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(40, 12)) * 3
    points = (
        centres[rng.integers(40, size=3000)] + rng.normal(size=(3000, 12))
    ).tolist()
    vectors_df = create_vectors_df(spark, enumerate(points))
    index = VectorIndex.build(vectors_df, sample_size=1500)
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in collect_tuples(
            index.search(vectors_df.filter("vec_id % 50 = 0"))
        )
    }
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(points, range(0, 3000, 50))
    }
    assert (
        len(actual) == 600
        and len(expected & actual.keys()) >= 0.9 * 600
        and index.recall >= 0.97
    )
    assert all(
        score == pytest.approx(math.dist(points[query_id], points[vec_id]))
        for (query_id, vec_id), score in actual.items()
    )
    assert index.sizes.sum() == 3000 and index.sizes.max() < 2 * index.sizes.mean()
    assert index.probes <= len(index.sizes) / 4


def test_loaded_index_matches_original_and_reads_only_probed_partitions(
    spark, tmp_path
):
    rng = np.random.default_rng(13)
    points = rng.normal(size=(8, 6))[np.arange(800) % 8] * 20 + rng.normal(
        size=(800, 6)
    )
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    query_df = vectors_df.filter("vec_id = 0")
    index = VectorIndex.build(vectors_df, partitions=8)
    index.save(str(tmp_path))
    unprobed = index.router.likeliest(points[:1], 8)[0, index.probes :]
    files = [
        file
        for partition in unprobed
        for file in tmp_path.glob(f"vectors/partition={partition}/*.parquet")
    ]
    for file in files:
        # Deliberately corrupt the unprobed partitions so the search fails if it reads any of them.
        file.write_bytes(b"not Parquet")

    loaded = VectorIndex.load(spark, str(tmp_path))
    actual = collect_tuples(loaded.search(query_df))
    assert (
        files and len(actual) == 10 and actual == collect_tuples(index.search(query_df))
    )
    assert (loaded.probes, loaded.recall) == (index.probes, index.recall)
    assert loaded.search(query_df.limit(0)).collect() == []


def test_empty_index_round_trips_and_save_rejects_overwrite(spark, tmp_path):
    empty_df = create_vectors_df(spark, [])
    with pytest.raises(FileNotFoundError):
        VectorIndex.load(spark, str(tmp_path))
    VectorIndex.build(empty_df).save(str(tmp_path))
    loaded = VectorIndex.load(spark, str(tmp_path))
    assert loaded.search(empty_df).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        loaded.save(str(tmp_path))


def test_graph_partitioning_reduces_edge_cut_and_stays_balanced():
    rng = np.random.default_rng(11)
    points = rng.normal(size=(600, 10))
    neighbour_ids = np.linalg.norm(points[:, None] - points, axis=2).argsort(axis=1)[
        :, 1:11
    ]
    edges = np.column_stack([np.repeat(np.arange(600), 10), neighbour_ids.ravel()])
    labels = partition_graph(points, edges, 6, rng)
    assert 90 <= np.bincount(labels).min() and np.bincount(labels).max() <= 110
    # For comparison, random partitioning would cut 5/6 of the edges.
    assert np.mean(labels[edges[:, 0]] != labels[edges[:, 1]]) < 0.45


def test_blockwise_search_is_exact_and_breaks_ties_by_smallest_id(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 8)
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 40)
    # A third of the vectors are identical, and the large offset makes squared norms too imprecise to rank distances.
    points = (
        np.random.default_rng(12).integers(4, size=(300, 3))
        * (np.arange(300) % 3 > 0)[:, None]
        + 1e9
    ).tolist()
    vectors_df = create_vectors_df(spark, enumerate(points))
    result_df = find_exact_neighbours(vectors_df.filter("vec_id % 10 = 0"), vectors_df)
    assert collect_tuples(result_df) == list(
        brute_force_neighbours(points, range(0, 300, 10))
    )


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (1, [1.0, 3.0]),
        (2, [5.0, 0.0]),
        (3, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    invalid_rows = [
        (None, [1.0, 1.0]),
        *((100 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows)
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 100 = 0")
    )
    assert collect_tuples(result_df) == [
        (0, 1, 3, 0.0),
        (0, 2, 1, 3.0),
        (0, 3, 1, 3.0),
        (0, 4, 2, 4.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])]])
def test_search_returns_no_rows_without_other_vectors(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    result_df = VectorIndex.build(vectors_df).search(vectors_df)
    assert result_df.collect() == [] and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
