"""Line-level deduplication across documents, backed by an index that supports inserts and deletes.

The index consists of three tables updated in one transaction. ``line_references`` maps lines to the documents
that contain them. ``line_counts`` stores each line's exact document count and the document that retains it.
``line_filters`` stores sharded cuckoo filters of the repeated lines. A line is inserted when its count reaches
the threshold and deleted when the count drops below it, so an absent entry is never deleted from a filter.

Each update appends new counts for the affected lines only, and the latest row for a line takes precedence.
Counts for other lines are scanned, but not shuffled or rewritten.

Most lines are not repeated. The filters rule them out during the scan, and only filter hits are looked up in
the exact counts. The index never stores or modifies texts, so deleting documents gives exactly the same
results as never having inserted them.

Every input row is returned, including duplicates, with no limit on the number of lines checked. Empty input
gives empty output. Other columns pass through unless an output column of the same name replaces them.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.columns import (
    PASSTHROUGH_COLUMN,
    digest,
    fold_ascii_case,
    unpack_columns,
    text_or_empty,
    pack_columns,
)
from tillhouse.llm.cuckoo import FILTER_SCHEMA, update_filters, may_contain
from tillhouse.llm.selection import left_join_with_prefilter, split_possible_matches
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.repeats import keep_first
from tillhouse.sources.scratch import materialize, materialize_with_count
from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.warehouse import Transaction, Warehouse, create_scratch_warehouse

REFERENCES = "line_references"
COUNTS = "line_counts"
FILTERS = "line_filters"

_SCHEMAS = {
    REFERENCES: StructType().add("key", "binary").add("doc_id", "long"),
    COUNTS: (
        StructType()
        .add("key", "binary")
        .add("change", "long")
        .add("before", "long")
        .add("documents", "long")
        .add("keeper", "long")
    ),
    FILTERS: FILTER_SCHEMA,
}
_TRIM_CHARACTERS = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for detecting repeated lines, and the number of filter shards.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least
    ``min_length`` code points is repeated if it occurs under at least ``min_documents`` distinct ids. Each shard
    is updated by a single task, so choose ``shards`` to keep each below a few million repeated lines.
    """

    min_length: int = 40
    min_documents: int = 5
    shards: int = 1024


class LineIndex:
    """An incrementally updated index of document lines, stored in a dedicated warehouse.

    Rows with the same id count as one document. Rows with a null id are not indexed, but repeated lines are
    still removed from them.
    """

    def __init__(
        self, warehouse: Warehouse, config: LineDedupConfig = LineDedupConfig()
    ) -> None:
        self.warehouse, self.rule = warehouse, config
        with warehouse.transaction() as txn:
            txn.create(_SCHEMAS)
            txn.notes.setdefault("filter_bytes", 0)
            if txn.notes.setdefault("line_rule", asdict(config)) != asdict(config):
                raise ValueError(
                    f"{warehouse.root} was built with {txn.notes['line_rule']}"
                )

    def insert(self, documents: DataFrame) -> None:
        """Add the documents' lines to the index. This operation is idempotent."""
        lines = self._lines(documents.filter(F.col("doc_id").isNotNull()))
        new_references = materialize(
            lines.select("key", F.col("doc_id").cast("bigint")).distinct(),
            "new-references",
        )
        with self.warehouse.transaction() as txn:
            counts = txn[COUNTS]
            if txn.tables[REFERENCES].paths:
                existing_references, _ = split_possible_matches(
                    txn[REFERENCES], new_references, "doc_id"
                )
                new_references = materialize(
                    new_references.join(
                        existing_references, ["key", "doc_id"], "left_anti"
                    ),
                    "unknown-references",
                )
                counts = _get_previous_counts(
                    txn, materialize(new_references.select("key").distinct(), "keys")
                )
            txn.append(REFERENCES, new_references)
            self._recount(txn, counts, new_references)

    def delete(self, doc_ids: DataFrame) -> None:
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored."""
        doc_ids = materialize(
            doc_ids.select(F.col("doc_id").cast("bigint")).dropna().distinct(),
            "deleted-ids",
        )
        with self.warehouse.transaction() as txn:
            affected_keys = materialize(
                _filter_by_keys(txn[REFERENCES], doc_ids, "doc_id")
                .select("key")
                .distinct(),
                "keys",
            )
            txn.merge(REFERENCES, doc_ids)
            # The document that retained a line may have been deleted, so recount from the remaining references.
            counts = _get_previous_counts(txn, affected_keys).select("key", "before")
            self._recount(
                txn, counts, _filter_by_keys(txn[REFERENCES], affected_keys, "key")
            )

    def repeated_lines(self) -> DataFrame:
        """Return (key, documents, keeper) for each currently repeated line.

        These are the line's hash, its document count, and the id of the document that retains it.
        """
        return self._repeated(self.warehouse.snapshot())

    def deduplicate(
        self, documents: DataFrame, *, broadcast_bytes: int = 64 << 20
    ) -> DataFrame:
        """Remove repeated lines from each row's ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

        Texts are split on line feeds. A null or empty text counts as one empty line and is returned as an empty
        string. A repeated line is retained, with all its occurrences, only in the indexed document with the
        largest id that contains it. The filters are broadcast if their total size is at most
        ``broadcast_bytes``; otherwise line hashes are shuffled to them.
        """
        snapshot = self.warehouse.snapshot()
        filters = (
            F.broadcast(snapshot[FILTERS])
            if snapshot.notes["filter_bytes"] <= broadcast_bytes
            else snapshot[FILTERS]
        )
        probes = (
            self._lines(documents).withColumns(self._address()).join(filters, "shard")
        )
        hits = probes.filter(may_contain(F.col("slots"), F.col("hash")))
        repeated = join_aggregate(hits, self._repeated(snapshot), ["key"], "inner")
        duplicates = repeated.filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        positions_to_drop = materialize(
            duplicates.groupBy("version").agg(
                F.collect_set("position").alias("dropped")
            ),
            "drops",
        )

        joined = left_join_with_prefilter(
            documents.select(pack_columns(documents), _version_hash()),
            positions_to_drop,
            "version",
        )
        text = text_or_empty(f"{PASSTHROUGH_COLUMN}.text")
        joined = joined.withColumn("lines", F.split(text, "\n"))
        lines = F.col("lines")
        dropped = F.col("dropped")
        retained_lines = F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped),
            lambda pos: lines[pos],
        )
        return unpack_columns(
            joined,
            {
                "text": F.when(dropped.isNull(), text).otherwise(
                    F.array_join(retained_lines, "\n")
                ),
                "n_lines": F.size(lines).cast("bigint"),
                "n_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("bigint"),
            },
        )

    def _lines(self, documents: DataFrame) -> DataFrame:
        """Return (doc_id, version, position, key) for each line that meets the minimum length."""
        texts = documents.select(
            "doc_id", _version_hash(), F.split(text_or_empty(), "\n").alias("lines")
        )
        lines = texts.select(
            "doc_id", "version", F.posexplode("lines").alias("position", "line")
        )
        lines = lines.withColumn("line", F.btrim("line", F.lit(_TRIM_CHARACTERS)))
        long_lines = lines.filter(F.length("line") >= self.rule.min_length)
        return long_lines.withColumn(
            "key", digest(fold_ascii_case(F.col("line")))
        ).drop("line")

    def _address(self) -> dict[str, Column]:
        # Keep the shard non-nullable, or Spark computes every key twice, the first time just to filter out nulls.
        shard = F.coalesce(F.pmod(F.hash("key"), F.lit(self.rule.shards)), F.lit(0))
        return {"shard": shard, "hash": F.xxhash64("key")}

    def _is_repeated(self, count_column: str) -> Column:
        return F.col(count_column) >= self.rule.min_documents

    def _repeated(self, snapshot: Snapshot) -> DataFrame:
        # A row below the threshold is only needed if it supersedes a count that was at or above the threshold.
        relevant_counts = snapshot[COUNTS].filter(
            self._is_repeated("documents") | self._is_repeated("before")
        )
        return (
            _get_latest_counts(relevant_counts)
            .filter(self._is_repeated("documents"))
            .select("key", "documents", "keeper")
        )

    def _recount(
        self, txn: Transaction, counts: DataFrame, references: DataFrame
    ) -> None:
        """Append the totals of ``counts`` and ``references``, and update the filters for lines that crossed the threshold."""
        increments = references.select(
            "key", F.lit(1).alias("documents"), F.col("doc_id").alias("keeper")
        )
        sum_exprs = (
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("before", "documents")
        )
        counts_by_key = counts.unionByName(
            increments, allowMissingColumns=True
        ).groupBy("key")
        txn_version = F.lit(txn.version)
        txn.append(
            COUNTS,
            counts_by_key.agg(*sum_exprs, F.max("keeper").alias("keeper")).withColumn(
                "change", txn_version
            ),
        )

        updated_counts = txn[COUNTS].filter(F.col("change") == txn_version)
        updated_counts = updated_counts.withColumns(
            {**self._address(), "inserted": self._is_repeated("documents")}
        )
        filter_updates = updated_counts.filter(
            F.col("inserted") != self._is_repeated("before")
        ).select("shard", "hash", "inserted")
        is_full = F.col("slots").isNull()
        filters, overflow_count = materialize_with_count(
            update_filters(txn[FILTERS], filter_updates), "filters", is_full
        )
        if overflow_count:
            repeated = self._repeated(txn).withColumns(
                {**self._address(), "inserted": F.lit(True)}
            )
            full_shard_entries = repeated.join(
                filters.filter(is_full), "shard", "left_semi"
            )
            rebuilt_filters = update_filters(
                txn[FILTERS].limit(0), full_shard_entries.select(filter_updates.columns)
            )
            filters = filters.filter(~is_full).union(rebuilt_filters)
        txn.replace(FILTERS, filters.hint("rebalance"))
        txn.notes["filter_bytes"] = (
            txn[FILTERS].agg(F.sum(F.size("slots")) * 2).first()[0] or 0
        )


def drop_repeated_lines(
    documents: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Run ``LineIndex.deduplicate`` with a temporary index built from these documents only."""
    index = LineIndex(create_scratch_warehouse(documents.sparkSession), config)
    index.insert(documents)
    return index.deduplicate(documents)


def _version_hash() -> Column:
    """Build a non-null join key from a row's id and text hash, which together determine the lines to drop."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "version"
    )


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    return keep_first(counts, ["key"], [F.desc("change")])


def _get_previous_counts(txn: Transaction, keys: DataFrame) -> DataFrame:
    return _get_latest_counts(_filter_by_keys(txn[COUNTS], keys, "key")).withColumn(
        "before", F.col("documents")
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    candidates, _ = split_possible_matches(df, keys, join_key)
    return candidates.join(keys, join_key, "left_semi")
