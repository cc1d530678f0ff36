"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier is trained to
predict them. Each vector is stored in its most probable partition. A query probes several of its most probable
partitions, and the candidates are reranked on the original vectors. The probe count is tuned against a
brute-force search, so data with little structure gets more probes instead of lower recall.

Input rows have ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if its id is null, or
if its vector is null, is all zeros, has a null or non-finite component, or does not have the most common
dimension. A query never matches its own id. Rows with duplicate ids are separate candidates, but as queries
they are deduplicated to the lexicographically smallest vector. Results are (query_id, rank, vec_id, score),
ranked from 1 by ascending distance with ties broken by the smaller id. ``score`` is the distance in double
precision. Empty input gives empty output.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrow_text import matrix_to_lists, lists_to_matrix
from tillhouse.llm.routing import Router, partition_graph, train_router
from tillhouse.llm.selection import bounded_sample
from tillhouse.operators.repeats import top_n_per_group
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import StoragePath, require_path_exists

# Approximate number of queries and indexed vectors that a task compares at a time.
BLOCK_QUERIES, BLOCK_VECTORS = 1024, 4096

_GRAPH_DEGREE = 10
_SAMPLE_PER_PARTITION = 48
_MAX_VALIDATION_QUERIES = 256
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_VECTORS_FOLDER = "vectors"
_INDEX_FILE = "index.json"


@dataclass(frozen=True)
class VectorIndex:
    """An index holding all valid vectors with their ``partition``, the partition sizes, and the query router.

    ``recall`` is the fraction of true neighbours found by validation queries probing ``probes`` partitions each.
    """

    vectors: DataFrame
    sizes: np.ndarray
    router: Router | None
    probes: int = 1
    recall: float = 1.0

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        *,
        target_recall: float = 0.97,
        k: int = 10,
        sample_size: int = 16384,
        partitions: int | None = None,
        seed: int = 0,
    ) -> VectorIndex:
        """Index all valid rows and tune the probe count to reach ``target_recall`` for the ``k`` nearest neighbours.

        At most ``sample_size`` vectors are collected to the driver. Up to a quarter of them are held out from
        training as validation queries. ``partitions`` defaults to half the square root of the row count and is
        capped by the amount of training data, so a larger corpus benefits from a larger sample.
        """
        spark = rows.sparkSession
        valid_vectors = _filter_valid_vectors(rows)
        dimension_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
        if most_common is None:
            return cls(
                valid_vectors.withColumn("partition", F.lit(0)),
                np.zeros(0, np.int64),
                None,
            )
        valid_vectors = valid_vectors.filter(
            F.size("embedding") == most_common["length"]
        )

        rng = np.random.default_rng(seed)
        sample = bounded_sample(
            valid_vectors, sample_size, "vec_id", "embedding"
        ).toArrow()
        validation_size = min(_MAX_VALIDATION_QUERIES, sample.num_rows // 4)
        train_vectors = np.unique(
            lists_to_matrix(sample["embedding"][validation_size:]), axis=0
        )
        target_partitions = partitions or math.isqrt(most_common["count"]) // 2
        partitions = max(
            1, min(target_partitions, len(train_vectors) // _SAMPLE_PER_PARTITION)
        )
        nodes = spark.createDataFrame(
            pa.table(
                {
                    "vec_id": np.arange(len(train_vectors)),
                    "embedding": matrix_to_lists(train_vectors),
                }
            )
        )
        graph = find_exact_neighbours(nodes, nodes, _GRAPH_DEGREE).toArrow()
        edges = np.column_stack([graph["query_id"], graph["vec_id"]])
        router = train_router(
            train_vectors,
            edges,
            partition_graph(train_vectors, edges, partitions, rng),
            partitions,
            rng,
        )

        vectors = materialize(
            valid_vectors.withColumn(
                "partition", _predict_top_partitions(router, 1)[0]
            ),
            "vectors",
        )
        partition_sizes = _get_partition_sizes(vectors)
        index = cls(
            vectors,
            np.array(
                [partition_sizes.get(partition, 0) for partition in range(partitions)]
            ),
            router,
        )
        return (
            index._tuned(
                spark.createDataFrame(sample[:validation_size]), k, target_recall
            )
            if partitions > 1
            else index
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index that ``save`` wrote to ``path``."""
        require_path_exists(spark, f"{path}/{_INDEX_FILE}")
        metadata = json.loads(StoragePath(spark, f"{path}/{_INDEX_FILE}").read_text())
        vectors = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{path}/{_VECTORS_FOLDER}"
        )
        router = metadata["router"] and Router(
            **{name: np.array(values) for name, values in metadata["router"].items()}
        )
        return cls(
            vectors,
            np.array(metadata["sizes"], np.int64),
            router,
            metadata["probes"],
            metadata["recall"],
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. Once loaded from there, it reads only the partitions that it probes."""
        index_file = StoragePath(self.vectors.sparkSession, f"{path}/{_INDEX_FILE}")
        self.vectors.hint("rebalance", "partition").write.partitionBy(
            "partition"
        ).parquet(f"{path}/{_VECTORS_FOLDER}")
        metadata = {
            "schema": self.vectors.schema.jsonValue(),
            "sizes": self.sizes.tolist(),
            "router": self.router
            and {name: values.tolist() for name, values in vars(self.router).items()},
            "probes": self.probes,
            "recall": self.recall,
        }
        # Write the metadata last so that a partially written index cannot be loaded.
        if not index_file.publish_text(json.dumps(metadata)):
            raise FileExistsError(f"{index_file} exists already")

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, or all other vectors if there are fewer."""
        if self.router is None:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        router = self.router
        sizes = self.sizes
        probes = self.probes

        @F.arrow_udf("array<int>")
        def route_queries(embeddings: pa.Array) -> pa.Array:
            ranked_partitions = router.likeliest(
                lists_to_matrix(embeddings), router.partitions
            )
            # Probe additional partitions until there are k candidates besides the query itself.
            is_probed = (np.arange(len(sizes)) < probes) | (
                np.cumsum(sizes[ranked_partitions], axis=1) - sizes[ranked_partitions]
                <= k
            )
            return pa.ListArray.from_arrays(
                np.cumsum([0, *is_probed.sum(axis=1)]), ranked_partitions[is_probed]
            )

        valid_queries = _deduplicate_queries(
            _filter_valid_vectors(queries).filter(
                F.size("embedding") == len(router.centre)
            )
        )
        routed_queries = materialize(
            valid_queries.withColumn("partition", route_queries("embedding")),
            "routed-queries",
        )
        return _rerank(
            routed_queries.withColumn("partition", F.explode("partition")),
            self.vectors,
            k,
        )

    def _tuned(
        self, validation_queries: DataFrame, k: int, target_recall: float
    ) -> VectorIndex:
        """Return a copy with the fewest probes that reach ``target_recall``, validated by exact search over all vectors."""
        routes = _deduplicate_queries(validation_queries).select(
            "vec_id", _predict_top_partitions(self.router, len(self.sizes))
        )
        ground_truth = find_exact_neighbours(validation_queries, self.vectors, k).join(
            routes.toDF("query_id", "route"), "query_id"
        )
        # The ground truth is small enough to broadcast: at most k rows per validation query.
        neighbours_by_probe = self.vectors.join(
            F.broadcast(ground_truth), "vec_id"
        ).groupBy(F.expr("array_position(route, partition)"))
        hits_by_probe = dict(neighbours_by_probe.count().collect())
        cumulative_hits = np.cumsum(
            [hits_by_probe.get(probe, 0) for probe in range(1, len(self.sizes) + 1)]
        )
        recalls = (
            cumulative_hits / cumulative_hits[-1]
            if cumulative_hits[-1]
            else np.ones(len(cumulative_hits))
        )
        probes = int(np.argmax(recalls >= target_recall)) + 1
        return replace(self, probes=probes, recall=float(recalls[probes - 1]))


def find_exact_neighbours(
    queries: DataFrame, rows: DataFrame, k: int = 10
) -> DataFrame:
    """Find each query's exact ``k`` nearest neighbours by blockwise brute-force search. Dimensions must match."""
    single_partition = {"partition": F.lit(0)}
    return _rerank(
        _deduplicate_queries(_filter_valid_vectors(queries)).withColumns(
            single_partition
        ),
        _filter_valid_vectors(rows).withColumns(single_partition),
        k,
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return rows.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _get_partition_sizes(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy("partition").count().collect())


def _predict_top_partitions(router: Router, count: int) -> Column:
    @F.arrow_udf("array<int>")
    def predict_partitions(embeddings: pa.Array) -> pa.Array:
        return matrix_to_lists(router.likeliest(lists_to_matrix(embeddings), count))

    return predict_partitions("embedding")


def _rerank(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest vectors within the partitions that each query is routed to.

    Large partitions are split into blocks, and partitions without queries are pruned before the shuffle.
    """

    def get_block_count(partition_sizes: dict[int, int], block_size: int) -> Column:
        block_counts = [
            math.ceil(partition_sizes.get(partition, 1) / block_size)
            for partition in range(max(partition_sizes, default=0) + 1)
        ]
        return F.coalesce(F.get(F.lit(block_counts), F.col("partition")), F.lit(1))

    def assign_block_pairs(
        rows: DataFrame, num_blocks: Column, num_other_blocks: Column
    ) -> DataFrame:
        block = F.pmod(F.hash("vec_id", "embedding"), num_blocks)
        columns = (
            F.col(name).alias(name) for name in ("partition", "vec_id", "embedding")
        )
        return rows.select(
            *columns,
            block.alias("own"),
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias("other"),
        )

    query_counts = _get_partition_sizes(queries)
    vectors = vectors.filter(F.col("partition").isin(list(query_counts)))
    num_query_blocks = get_block_count(query_counts, BLOCK_QUERIES)
    num_vector_blocks = get_block_count(_get_partition_sizes(vectors), BLOCK_VECTORS)
    grouped_queries = assign_block_pairs(
        queries, num_query_blocks, num_vector_blocks
    ).groupBy("partition", "own", "other")
    grouped_vectors = assign_block_pairs(
        vectors, num_vector_blocks, num_query_blocks
    ).groupBy("partition", "other", "own")
    candidates = grouped_queries.cogroup(grouped_vectors).applyInArrow(
        lambda left, right: _find_nearest_in_block(left, right, k),
        "query_id bigint, vec_id bigint, score double",
    )
    ranked = top_n_per_group(candidates, ["query_id"], ["score", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _find_nearest_in_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Shortlist each query's ``k`` nearest vectors and near ties with a matrix product, then rerank by exact distance."""
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    results = [(query_ids[:0], vector_ids[:0], np.zeros(0))]
    if len(query_ids) and len(vector_ids):
        query_matrix = lists_to_matrix(queries["embedding"])
        vector_matrix = lists_to_matrix(vectors["embedding"])
        squared_norms = (vector_matrix**2).sum(axis=1)
        tolerances = 1e-12 * (squared_norms.max() + (query_matrix**2).sum(axis=1))
        kth = min(k, len(vector_ids)) - 1
        for query_id, query, dot_products, tolerance in zip(
            query_ids,
            query_matrix,
            query_matrix @ vector_matrix.T,
            tolerances,
            strict=True,
        ):
            is_not_self = vector_ids != query_id
            approx_scores = np.where(
                is_not_self, squared_norms - 2 * dot_products, np.inf
            )
            candidates = np.flatnonzero(
                is_not_self
                & ~(approx_scores > np.partition(approx_scores, kth)[kth] + tolerance)
            )
            distances = np.sqrt(((vector_matrix[candidates] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((vector_ids[candidates], distances))[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    vector_ids[candidates[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )
