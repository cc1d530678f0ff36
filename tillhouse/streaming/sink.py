"""Streaming sinks that commit each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.errors import JobRefused
from tillhouse.sources.scratch import short_lived_scratch
from tillhouse.sources.warehouse import Transaction, Warehouse


def commit_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that runs ``process_batch`` on each micro-batch in a transaction.

    The caller sets the trigger and starts the query.

    The batch id is committed atomically with the batch's writes. If the job stops between that commit and
    Spark's checkpoint commit, Spark replays the batch on restart and the sink skips it. Batch ids are only
    meaningful within one checkpoint, so a stream that has lost its original checkpoint is rejected.
    """
    progress_key = f"stream:{stream_name}"
    checkpoint_path = f"{warehouse.root}/_streams/{stream_name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # A streaming query runs in its own session, so the settings and scratch space must apply to that session.
        spark = batch.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with short_lived_scratch(spark), Warehouse(
            spark, warehouse.root
        ).transaction() as transaction:
            progress = transaction.notes.get(
                progress_key, {"query_id": query_id, "batch_id": -1}
            )
            if progress["query_id"] != query_id:
                raise JobRefused(
                    f"{checkpoint_path} is not the checkpoint that {stream_name} was loaded with"
                )
            if batch_id > progress["batch_id"]:
                process_batch(transaction, batch)
                transaction.notes[progress_key] = {
                    "query_id": query_id,
                    "batch_id": batch_id,
                }
            else:
                # Force evaluation of the skipped batch; a stateful query does not save its state otherwise.
                batch.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint_path
    )


def publish_aggregate(
    aggregate_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Return a writer that overwrites a table with the complete streaming aggregate after each micro-batch.

    Intended for low-cardinality grouping keys, such as days or months. The state stays small without a
    watermark, so late data never has to be dropped.
    """

    def overwrite_table(transaction: Transaction, batch: DataFrame) -> None:
        transaction.replace(table_name, transform(batch).hint("rebalance"))

    return commit_batches(
        aggregate_df, warehouse, table_name, overwrite_table
    ).outputMode("complete")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
