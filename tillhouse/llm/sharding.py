"""Assign documents to evenly sized shards, co-locating linked documents with balanced label propagation.

Linked documents are first distributed evenly. Each iteration joins every document to its neighbours' shards
and proposes moving it to the shard with the most neighbours. Quotas between shards determine which moves are
accepted (based on Ugander and Backstrom, 2013). Unlinked documents do not affect the edge cut, so they are
assigned last to even out the shard sizes.

Only byte totals per shard and per shard pair are collected to the driver.

Every row is assigned without being split, regardless of length. Null or empty text has size 1, and empty input
gives empty output. Ties are broken by id hash. Other columns pass through; ``shard`` and ``slot`` are overwritten.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    PASSTHROUGH_COLUMN,
    unpack_columns,
    text_or_empty,
    pack_columns,
)
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Tiers are assigned in this order so that small rows can correct any remaining imbalance.
_LINKED, _LARGE, _SMALL = range(3)

# Moves between two shards are accepted in groups, ordered by gain with ties broken randomly.
_MAX_GAIN = 8
_MOVE_GROUPS_PER_GAIN = 1 << 14


class MoveGroup(NamedTuple):
    """Proposed moves that are accepted or rejected together, with their total size in bytes."""

    priority: int
    shard: int
    target: int
    size: int


def stored_size() -> Column:
    """Return a document's size in UTF-8 bytes, plus one for its separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    size: Column | None = None,
    slack: float = 0.01,
    max_sweeps: int = 12,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its 0-based index in the shard in deterministic pseudo-random order.

    ``links`` has two id columns; link direction, duplicate links and unknown ids are ignored. No move takes a
    shard more than ``slack`` away from the mean ``size``, so a group too large for one shard is split, and
    shards deviate from the mean by at most that tolerance plus one document. ``size`` defaults to
    ``stored_size``; values that are null or below 1 count as 1. Rows with a null id are unlinked, and if an id
    is duplicated, only one of its rows gets the links. Label propagation uses only ids and sizes; the other
    columns are materialized once and joined back at the end.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    weight = F.greatest(
        (stored_size() if size is None else size).cast("bigint"), F.lit(1)
    )
    df = documents.select(pack_columns(documents), "doc_id", weight.alias("size"))
    df = df.withColumn("serial", F.monotonically_increasing_id())
    staged, (total_size, count) = materialize_with_metric(
        df, "sizes", F.array(F.sum("size"), F.count("*"))
    )
    if not count:
        return unpack_columns(
            staged, {"shard": F.lit(0), "slot": F.lit(0).cast("bigint")}
        )
    df = staged.drop(PASSTHROUGH_COLUMN)

    symmetric_edges = links.toDF("one", "other").selectExpr(
        "stack(2, one, other, other, one) AS (doc_id, neighbour)"
    )
    edges = materialize(
        symmetric_edges.filter(F.col("doc_id") != F.col("neighbour")).distinct(),
        "edges",
    )
    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    linked = (
        df.groupBy("doc_id")
        .agg(F.min("serial").alias("serial"))
        .join(degrees, "doc_id")
        .drop("doc_id")
    )
    tier = (
        F.when(F.col("degree") > 0, _LINKED)
        .when(F.col("size") > total_size / count, _LARGE)
        .otherwise(_SMALL)
    )
    hash_order = [F.xxhash64("doc_id"), "size", "serial"]
    tiered = df.join(linked, "serial", "left").withColumn("tier", tier)
    offsets, tier_sizes = materialize_with_metric(
        with_running_aggregates(
            tiered, ["tier"], hash_order, sums={"offset": F.col("size")}
        ),
        "queue",
        F.array(
            *(
                F.sum(F.when(F.col("tier") == tier_id, F.col("size")).otherwise(0))
                for tier_id in range(3)
            )
        ),
    )

    def assign_tier(tier_id: int, loads: np.ndarray) -> DataFrame:
        return offsets.filter(F.col("tier") == tier_id).withColumn(
            "shard", _fill_smallest_shards(loads, tier_sizes[tier_id])
        )

    assigned = _propagate_labels(
        assign_tier(_LINKED, np.zeros(num_shards)),
        edges,
        num_shards,
        total_size / num_shards,
        slack,
        max_sweeps,
    )
    for tier_id in (_LARGE, _SMALL):
        assigned = assigned.unionByName(
            assign_tier(tier_id, _compute_shard_loads(assigned, num_shards))
        )
    assigned = assigned.select("doc_id", "size", "serial", "shard")
    numbered = with_running_aggregates(
        assigned, ["shard"], [F.hash("doc_id"), *hash_order], sums={"slot": F.lit(1)}
    )
    return unpack_columns(
        staged.join(numbered, "serial"),
        {"shard": F.col("shard"), "slot": F.col("slot")},
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet to a new directory, partitioned by ``shard``.

    Each shard is written by multiple tasks, one slot range each. Sorting its files by name gives slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def select_balanced_moves(
    groups: Iterable[MoveGroup], loads: np.ndarray, mean_load: float, slack: float
) -> list[MoveGroup]:
    """Accept all move groups except the lowest-priority ones into overloaded or out of underloaded shards.

    Opposing or cyclic moves offset each other. ``loads`` holds the bytes of linked documents per shard. A shard
    may drop below the minimum load as long as the unassigned documents can cover the deficit.
    """
    max_loads = np.maximum(loads, mean_load * (1 + slack))
    min_load = mean_load * (1 - slack)
    max_deficit = max(
        mean_load * len(loads) - loads.sum(), np.maximum(min_load - loads, 0).sum()
    )
    accepted, new_loads = set(groups), loads.copy()
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for group in sorted(accepted, reverse=True):
        incoming[group.target].append(group)
        outgoing[group.shard].append(group)
        new_loads[[group.shard, group.target]] += (-group.size, group.size)
    while True:
        if (new_loads > max_loads).any():
            group = incoming[np.argmax(new_loads - max_loads)].pop()
        elif np.maximum(min_load - new_loads, 0).sum() > max_deficit:
            group = outgoing[
                np.argmin(np.where(new_loads < loads, new_loads, np.inf))
            ].pop()
        else:
            return sorted(accepted)
        if group in accepted:
            accepted.remove(group)
            new_loads[[group.shard, group.target]] += (group.size, -group.size)


def _propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    num_shards: int,
    mean_load: float,
    slack: float,
    max_sweeps: int,
) -> DataFrame:
    """Run label propagation on the linked rows until convergence, for at most ``max_sweeps`` iterations."""
    columns, stalled_iterations = nodes.columns, 0
    for iteration in range(max_sweeps):
        nodes, num_candidates = materialize_with_count(
            _with_target_shard(nodes.select(columns), edges, iteration),
            "targets",
            F.col("target") != F.col("shard"),
        )
        if not num_candidates:
            break
        proposals = materialize(
            _propose_moves(nodes, edges, num_shards, iteration), "requests"
        )
        groups = (
            proposals.groupBy("priority", "shard", "target")
            .agg(F.sum("size"))
            .collect()
        )
        accepted = select_balanced_moves(
            (MoveGroup(*row) for row in groups),
            _compute_shard_loads(nodes, num_shards),
            mean_load,
            slack,
        )
        stalled_iterations = 0 if accepted else stalled_iterations + 1
        if stalled_iterations == 2:
            break
        accepted_df = nodes.sparkSession.createDataFrame(
            accepted, "priority bigint, shard int, target int, size bigint"
        )
        moves = proposals.join(
            F.broadcast(accepted_df), ["priority", "shard", "target"], "left_semi"
        )
        moved = nodes.join(
            moves.select("doc_id", F.col("target").alias("granted")), "doc_id", "left"
        )
        nodes = materialize(
            moved.withColumn("shard", F.coalesce("granted", "shard")).select(columns),
            "placement",
        )
    return nodes.select(columns)


def _with_target_shard(nodes: DataFrame, edges: DataFrame, iteration: int) -> DataFrame:
    """Add ``target``, the shard with the most neighbours. Ties prefer the current shard, then break by hash."""
    neighbour_shards = edges.join(
        nodes.select(F.col("doc_id").alias("neighbour"), "shard"), "neighbour"
    )
    shard_counts = neighbour_shards.groupBy("doc_id", "shard").count().groupBy("doc_id")
    shard_counts = shard_counts.agg(
        F.collect_list(F.struct("count", "shard")).alias("pulls")
    )

    def score_shard(entry: Column) -> Column:
        tiebreaker = F.xxhash64("doc_id", entry["shard"], F.lit(iteration))
        return F.struct(
            entry["count"],
            entry["shard"] == F.col("shard"),
            tiebreaker,
            entry["shard"].alias("target"),
        )

    target = F.coalesce(
        F.array_max(F.transform("pulls", score_shard))["target"], "shard"
    )
    return (
        nodes.join(shard_counts, "doc_id", "left")
        .withColumn("target", target)
        .drop("pulls")
    )


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, num_shards: int, iteration: int
) -> DataFrame:
    """Return the moves that still reduce the edge cut if higher-precedence neighbours also move.

    Precedence stops two neighbours from swapping shards indefinitely. Lower-degree nodes go first. The order is
    reversed every other iteration so that a node can move to its neighbours when its own shard cannot fit them.
    """
    order = (F.col("degree"), F.xxhash64("doc_id", F.lit(iteration // 2)))
    nodes = nodes.withColumn(
        "precedence", F.struct(*(map(F.bitwise_not, order) if iteration % 2 else order))
    )
    neighbours = nodes.select(
        F.col("doc_id").alias("neighbour"),
        F.struct("precedence", "shard", "target").alias("other"),
    )
    pairs = edges.join(nodes.filter(F.col("target") != F.col("shard")), "doc_id").join(
        neighbours, "neighbour"
    )
    expected_shard = F.expr(
        "if(other.precedence < precedence, other.target, other.shard)"
    )
    gain = F.sum(
        (expected_shard == F.col("target")).cast("int")
        - (expected_shard == F.col("shard")).cast("int")
    )
    gains = (
        pairs.groupBy("doc_id", "size", "shard", "target")
        .agg(gain.alias("gain"))
        .filter(F.col("gain") > 0)
    )
    num_buckets = max(1, _MOVE_GROUPS_PER_GAIN // num_shards**2)
    bucket = F.pmod(F.hash("doc_id", F.lit(iteration)), F.lit(num_buckets))
    return gains.withColumn(
        "priority", F.least("gain", F.lit(_MAX_GAIN)) * num_buckets + bucket
    )


def _compute_shard_loads(df: DataFrame, num_shards: int) -> np.ndarray:
    totals = dict(df.groupBy("shard").agg(F.sum("size")).collect())
    return np.array([totals.get(shard, 0) for shard in range(num_shards)], np.float64)


def _fill_smallest_shards(loads: np.ndarray, total_size: int) -> Column:
    """Return each row's shard, distributing ``total_size`` bytes over the least-loaded shards by water-filling."""
    target_load = np.min(
        (np.cumsum(np.sort(loads)) + total_size) / np.arange(1, len(loads) + 1)
    )
    end_offsets = F.lit(
        np.cumsum(np.maximum(target_load - loads, 0))[:-1].tolist()
    ).cast("array<double>")
    return F.size(
        F.filter(end_offsets, lambda end: end <= F.col("offset") + F.col("size") / 2)
    )
