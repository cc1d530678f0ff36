"""Similarity self-join of a corpus on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Deduplicate identical texts, keeping a count of their copies.
2. Shuffle on band hashes to find the buckets with more than one text. Other texts need no further work.
3. Split texts that share buckets into blocks of bounded size. A tile is a pair of blocks that share a bucket,
   or a block paired with itself. Each text is routed to the tiles in which it has a candidate.
4. Verify each tile in one task against the full n-gram sets, as a single matrix product.

Candidate pairs are never materialized as rows, and each is verified once however many bands it shares. A skewed
bucket is split into evenly sized tasks instead of being truncated. There are no false positives.

A very large group of near-duplicates would still produce a quadratic number of tiles. Texts that span several
blocks are therefore first checked in linear time for dense groups (the ``crowd`` column), whose members do not
need pairwise comparison.

Texts are lowercased and tokenized on whitespace. A text with fewer than n words is a single n-gram, so null,
empty and blank texts match each other and nothing else. The threshold is inclusive. Long texts are not
truncated, duplicate rows count as copies of each other, and empty input gives empty output.
Other columns pass through unless an output column of the same name replaces them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrow_text import map_texts
from tillhouse.llm.columns import (
    PASSTHROUGH_COLUMN,
    digest,
    unpack_columns,
    text_or_empty,
    pack_columns,
)
from tillhouse.llm.minhash import LshBanding, similarity_to_consensus, jaccard_matrix
from tillhouse.llm.selection import split_possible_matches
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.repeats import keep_first
from tillhouse.sources.scratch import materialize, materialize_with_count

_NO_DENSE_GROUP = b""


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and sizing parameters for the similarity search.

    A pair exactly at ``threshold`` is found with probability at least ``recall``, and more similar pairs with
    higher probability. Each block is limited to roughly ``block_texts`` texts and ``block_bytes`` bytes.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 512
    block_bytes: int = 2 << 20


def find_similarity_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every row without its text, adding ``text_id``, ``class_id`` and ``n_links``.

    ``n_links`` is the number of other similar rows, including exact duplicates. ``text_id`` is the largest id
    among rows with identical text, and ``class_id`` is the largest id in the row's cluster (connected
    component). Either is null if none of those rows has an id.

    Only cliques are treated as dense groups here, since their match counts follow from their size. Loosely
    connected texts are still compared pairwise.
    """
    search = _CandidateSearch(documents, config)
    cliques = search.cliques()
    summaries = search.summaries(search.routes(cliques))
    if cliques is not None:
        members = cliques.join(search.texts, "digest")
        clique_stats = members.groupBy("crowd").agg(
            F.min("digest").alias("root"), F.sum("copies").alias("rows")
        )
        members = join_aggregate(members, clique_stats, ["crowd"])
        summaries = summaries.union(
            members.select("digest", "root", "text_id", F.col("rows") - F.col("copies"))
        )
    node_stats = summaries.groupBy("node").agg(
        F.sum("links").alias("links"), F.max("id").alias("id")
    )
    matched = materialize(
        node_stats.join(_find_components(summaries), "node"), "linked-texts"
    )
    clusters = matched.groupBy("component").agg(F.max("id").alias("class_id"))
    matched = join_aggregate(matched, clusters, ["component"]).withColumnRenamed(
        "node", "digest"
    )
    texts = search.texts.select("digest", "text_id", "copies").join(
        matched, "digest", "left"
    )
    return unpack_columns(
        join_aggregate(
            search.rows.select(PASSTHROUGH_COLUMN, "digest"), texts, ["digest"], "inner"
        ),
        {
            "text_id": F.col("text_id"),
            "class_id": F.coalesce("class_id", "text_id"),
            "n_links": F.col("copies") - 1 + F.coalesce("links", F.lit(0)),
        },
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the largest id in each cluster, unchanged. Ties are broken arbitrarily.

    Only cluster membership matters here, so any connected set of texts can be treated as a dense group.
    """
    search = _CandidateSearch(documents.select("doc_id", "text"), config)
    dense_groups = search.connected_crowds()
    edges = search.summaries(search.routes(dense_groups)).select("node", "neighbour")
    if dense_groups is not None:
        edges = edges.union(dense_groups)
    text_components = search.texts.join(
        _find_components(edges).toDF("digest", "component"), "digest", "left"
    )
    duplicates = text_components.filter(
        F.col("component").isNotNull() | (F.col("copies") > 1)
    )
    clusters = materialize(
        duplicates.select("digest", F.coalesce("component", "digest").alias("group")),
        "text-groups",
    )

    candidates, singletons = split_possible_matches(
        documents.select(
            pack_columns(documents), digest(text_or_empty()).alias("digest")
        ),
        clusters,
        "digest",
    )
    order_by = [F.desc(f"{PASSTHROUGH_COLUMN}.doc_id"), "digest"]
    distinct_texts = keep_first(candidates, ["digest"], order_by).join(
        clusters, "digest", "left"
    )
    representatives = keep_first(
        distinct_texts.withColumn("group", F.coalesce("group", "digest")),
        ["group"],
        order_by,
    )
    return unpack_columns(
        singletons.select(PASSTHROUGH_COLUMN).union(
            representatives.select(PASSTHROUGH_COLUMN)
        )
    )


def find_similar_pairs(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (left_id, right_id, jaccard) for each matching pair of distinct texts, identified by ``text_id``."""

    def build_pairs(
        tile: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "one": tile["text_id"].take(left),
                "other": tile["text_id"].take(right),
                "jaccard": jaccard,
            }
        )

    search = _CandidateSearch(documents.select("doc_id", "text"), config)
    pairs = search.verify(
        search.routes(), build_pairs, "one bigint, other bigint, jaccard double"
    )
    sorted_ids = F.sort_array(F.array("one", "other"))
    return pairs.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
    )


class _CandidateSearch:
    """LSH candidate generation and verification for a corpus.

    Routes are (digest, block, partner) rows, one for each block that a text must be compared with.
    """

    def __init__(self, documents: DataFrame, config: SimilarityConfig) -> None:
        self.documents = documents
        self.similarity = config
        banding = LshBanding.for_recall(
            config.threshold, config.recall, config.max_hashes
        )
        n = config.n
        signatures = documents.select(
            pack_columns(documents, "text"),
            digest(text_or_empty()).alias("digest"),
            F.octet_length(text_or_empty()).alias("size"),
            map_texts(
                lambda texts: banding.band_hashes(texts, n), "array<bigint>"
            ).alias("bands"),
        )
        self.rows = materialize(signatures, "signatures")
        distinct_texts = self.rows.groupBy("digest").agg(
            F.max(f"{PASSTHROUGH_COLUMN}.doc_id").cast("bigint").alias("text_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("size", "bands")),
        )
        self.texts = materialize(distinct_texts, "distinct-texts")
        assignments = self._in_blocks(
            materialize(_assign_home_buckets(self.texts), "homes")
        )
        self.homes, self.crowded = materialize_with_count(
            assignments, "blocks", F.col("blocks") > 1
        )

    def cliques(self) -> DataFrame | None:
        """Find dense groups in which every pair of texts matches.

        The first block of each home bucket defines a consensus n-gram set by majority vote. Jaccard distance is
        a metric, so by the triangle inequality, texts within half the distance threshold of the consensus all
        match each other.
        """
        if not self.crowded:
            return None
        n = self.similarity.n
        min_similarity = (1 + self.similarity.threshold) / 2

        def filter_clique_members(table: pa.Table) -> pa.Table:
            block_indices = table["part"].to_numpy()
            similarities = similarity_to_consensus(
                table["text"].combine_chunks(), n, block_indices == 0
            )
            return table.select(["digest", "home"]).filter(
                (block_indices == table["sent_to"].to_numpy())
                & (similarities > min_similarity)
            )

        multi_block_texts = self._with_text(
            self.homes.filter(F.col("blocks") > 1)
        ).withColumn("part", _block_index(0))
        target_block = F.explode(
            F.expr("if(part = 0, sequence(0, blocks - 1), array(part))")
        ).alias("sent_to")
        blocks = multi_block_texts.select(
            "digest", "text", "home", "part", target_block
        ).groupBy("home", "sent_to")
        members = blocks.applyInArrow(
            filter_clique_members, "digest binary, home bigint"
        )
        return self._large(members.selectExpr("digest", "unhex(hex(home))"))

    def connected_crowds(self) -> DataFrame | None:
        """Find connected dense groups by comparing adjacent blocks. Each is identified by a member's digest."""
        if not self.crowded:
            return None
        partner = F.explode(
            F.array_distinct(F.array(*map(_block_key, (-1, 0, 1))))
        ).alias("partner")
        adjacent_routes = self.homes.filter(F.col("blocks") > 1).select(
            "digest", "block", partner
        )
        return self._large(_find_components(self.summaries(adjacent_routes)))

    def routes(self, dense_groups: DataFrame | None = None) -> DataFrame:
        """Route each text to every block it shares a bucket with, except those in its own dense group.

        The number of blocks per bucket is unbounded, so they are joined as rows and never collected into a list.
        """
        assignments = self.homes.withColumn("crowd", F.lit(_NO_DENSE_GROUP))
        if dense_groups is not None:
            assignments = self.homes.drop("blocks").join(dense_groups, "digest", "left")
            home_bucket = F.when(F.col("crowd").isNull(), F.col("home")).otherwise(
                F.xxhash64("crowd")
            )
            assignments = assignments.withColumns(
                {
                    "home": home_bucket,
                    "crowd": F.coalesce("crowd", F.lit(_NO_DENSE_GROUP)),
                }
            )
            assignments = self._in_blocks(materialize(assignments, "homes"))
        members = assignments.select(
            "digest", "crowd", "block", F.explode("buckets").alias("bucket")
        )
        partner_blocks = members.select(
            "bucket", "crowd", F.col("block").alias("partner")
        ).distinct()
        if dense_groups is not None:
            partner_blocks = _route_between_dense_groups(
                materialize(partner_blocks, "bucket-blocks")
            )
        routes = join_aggregate(members, partner_blocks, ["bucket", "crowd"], "inner")
        return materialize(
            routes.select("digest", "block", "partner").distinct(), "routes"
        )

    def summaries(self, routes: DataFrame) -> DataFrame:
        """Return (node, neighbour, id, links) per tile and matched text. ``neighbour`` is in the same cluster."""
        summaries = self.verify(
            routes,
            _summarise_tile,
            "node binary, neighbour binary, id bigint, links bigint",
        )
        return materialize(summaries, "tile-summaries")

    def verify(
        self, routes: DataFrame, build_result: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Compute exact similarities within each tile and return the output of ``build_result``.

        The callback receives the tile, the left and right row indices of its matches, and their similarities.
        """
        config = self.similarity

        def verify_tile(key: tuple[pa.Scalar, pa.Scalar], tile: pa.Table) -> pa.Table:
            left, right = (
                np.flatnonzero(tile["block"].to_numpy() == block.as_py())
                for block in key
            )
            jaccard = jaccard_matrix(
                tile["text"].combine_chunks(), config.n, left, right
            )
            is_match = jaccard >= config.threshold
            rows, columns = np.nonzero(
                np.triu(is_match, 1) if key[0] == key[1] else is_match
            )
            return build_result(
                tile, left[rows], right[columns], jaccard[rows, columns]
            )

        candidates = self._with_text(routes).join(self.texts, "digest")
        routed_texts = candidates.select(
            "digest", "text", "text_id", "copies", "block", "partner"
        )
        tiles = routed_texts.withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        return (
            tiles.drop("partner")
            .groupBy("low", "high")
            .applyInArrow(verify_tile, schema)
        )

    def _with_text(self, df: DataFrame) -> DataFrame:
        candidates, _ = split_possible_matches(
            self.documents.select(digest(text_or_empty()).alias("digest"), "text"),
            df,
            "digest",
        )
        joined = keep_first(candidates, ["digest"], ["digest"]).join(df, "digest")
        return joined.withColumn("text", F.make_valid_utf8(text_or_empty()))

    def _large(self, groups: DataFrame) -> DataFrame | None:
        """Return the (digest, crowd) rows of groups larger than one block, or None if there are none."""
        groups = materialize(groups.toDF("digest", "crowd"), "groups")
        large_groups = (
            groups.groupBy("crowd")
            .count()
            .filter(F.col("count") > self.similarity.block_texts)
        )
        dense_groups, member_count = materialize_with_count(
            join_aggregate(groups, large_groups, ["crowd"], "left_semi"), "crowds"
        )
        return dense_groups.select("digest", "crowd") if member_count else None

    def _in_blocks(self, assignments: DataFrame) -> DataFrame:
        required_blocks = F.greatest(
            F.count("*") / self.similarity.block_texts,
            F.sum("size") / self.similarity.block_bytes,
        )
        block_counts = assignments.groupBy("home").agg(
            F.ceil(required_blocks).alias("blocks")
        )
        return join_aggregate(assignments, block_counts, ["home"]).withColumn(
            "block", _block_key(0)
        )


def _assign_home_buckets(texts: DataFrame) -> DataFrame:
    """Return (digest, size, buckets, home) for each text that shares a bucket with another.

    ``home`` is derived from the text's largest bucket, so that most of its candidates are in its own block.
    """
    bucket_entries = texts.select("digest", "size", F.explode("bands").alias("bucket"))
    buckets = bucket_entries.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.max(F.xxhash64("digest")).alias("anchor")
    )
    buckets = materialize(buckets.filter(F.col("texts") > 1), "buckets")
    candidates, _ = split_possible_matches(bucket_entries, buckets, "bucket")
    buckets_by_text = candidates.join(buckets, "bucket").groupBy("digest", "size")
    home_bucket = F.max(F.struct("texts", "anchor"))["anchor"]
    return buckets_by_text.agg(
        F.collect_list("bucket").alias("buckets"), home_bucket.alias("home")
    )


def _route_between_dense_groups(blocks: DataFrame) -> DataFrame:
    """Map each dense group's own blocks to the blocks it must be compared with, both as (bucket, crowd, partner)."""
    bucket_groups = blocks.select("bucket", "crowd").distinct()
    candidates = join_aggregate(
        blocks.withColumnRenamed("crowd", "owner"), bucket_groups, ["bucket"], "inner"
    )
    return candidates.filter(
        (F.col("owner") == _NO_DENSE_GROUP) | (F.col("owner") != F.col("crowd"))
    ).drop("owner")


def _block_index(shift: int) -> Column:
    """Return a text's block index within its home bucket, offset by ``shift`` modulo the block count."""
    return F.pmod(F.hash("digest").cast("bigint") + shift, F.col("blocks"))


def _block_key(shift: int) -> Column:
    return F.xxhash64("home", _block_index(shift))


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.select("node", "neighbour").filter(F.col("node") != F.col("neighbour"))
    )


def _summarise_tile(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return one row per matched text, with its matching row count and component root within the tile."""
    sources = np.concatenate([left, right])
    targets = np.concatenate([right, left])
    match_counts = np.bincount(
        sources, tile["copies"].to_numpy()[targets], tile.num_rows
    ).astype(np.int64)
    roots = np.arange(tile.num_rows)
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    summary = {
        "node": tile["digest"],
        "neighbour": tile["digest"].take(roots),
        "id": tile["text_id"],
        "links": match_counts,
    }
    return pa.table(summary).filter(match_counts > 0)
