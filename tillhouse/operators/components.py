"""Connected components of ids linked by shared labels."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.repeats import find_duplicate_rows
from tillhouse.sources.scratch import materialize_with_count


def with_component(
    df: DataFrame, labels_df: DataFrame, id_column: str, label_columns: Sequence[str]
) -> DataFrame:
    """Add a ``component`` column that is equal for ids transitively connected by shared labels.

    ``labels_df`` maps ids to labels; labels with a null in any column are ignored. Each id is linked only to
    the minimum id with the same label, so a label shared by n ids produces n - 1 edges.
    """
    edges = find_duplicate_rows(
        labels_df.dropna(subset=list(label_columns)),
        label_columns,
        id_column,
        "neighbour",
    )
    components = connected_components(
        edges.select(F.col(id_column).alias("node"), "neighbour")
    )
    joined = df.join(components.withColumnRenamed("node", id_column), id_column, "left")
    return joined.withColumn("component", F.coalesce("component", id_column))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node of an undirected graph given as (node, neighbour) edges.

    Each iteration contracts every partition-local component into one node; nodes that appear in multiple
    partitions produce the edges for the next iteration. Roots are chosen in random order, so even a long
    path shrinks by a constant factor per iteration (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Runs until no edges remain, with no iteration limit.
    """
    contractions: list[DataFrame] = []
    while True:
        # A node has at most one root per partition.
        roots = (
            _find_local_roots(edges, len(contractions))
            .groupBy("node")
            .agg(F.collect_set("root").alias("roots"))
        )
        roots, num_shared_nodes = materialize_with_count(
            roots, "roots", F.size("roots") > 1
        )
        contractions.append(
            roots.select("node", F.array_min("roots").alias("component"))
        )
        if not num_shared_nodes:
            break
        edges = roots.select(
            F.array_min("roots").alias("node"), F.explode("roots").alias("neighbour")
        )
        edges = edges.filter(F.col("node") != F.col("neighbour")).distinct()

    components = contractions.pop()
    for contraction in reversed(contractions):
        merged = contraction.join(
            components.toDF("component", "merged_into"), "component", "left"
        )
        components = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, root) per partition. Rebalancing co-locates a node's edges unless there are too many."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        node, neighbour, node_rank, neighbour_rank = pa.Table.from_batches(
            batches
        ).columns
        endpoints = pa.concat_arrays(node.chunks + neighbour.chunks).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate([node_rank.to_numpy(), neighbour_rank.to_numpy()])
        rank_order = np.argsort(ranks)
        left, right = np.split(np.argsort(rank_order)[codes], 2)

        root = np.arange(len(rank_order))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        nodes = endpoints.dictionary.take(rank_order)
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    ranked = symmetric_edges.hint("rebalance", "node").withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("node", "neighbour")
        }
    )
    node_type = edges.schema["node"].dataType.simpleString()
    return ranked.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
