"""Streaming upserts into keyed tables.

The state grows with the data and must never expire, so it is kept in the tables themselves instead of
Spark's state store. Each micro-batch rewrites only the files that contain changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.measures import total
from tillhouse.operators.joins import build_key_range_filter
from tillhouse.operators.repeats import keep_first
from tillhouse.plans.model.merges import upsert_products
from tillhouse.schemas import FACTS, ORDER_FIELDS, PRODUCT, STAGING
from tillhouse.sources.scratch import materialize, materialize_with_count
from tillhouse.sources.warehouse import (
    Transaction,
    Warehouse,
    create_scratch_warehouse,
    create_shallow_clone,
)
from tillhouse.streaming.sink import run_available_now, commit_batches
from tillhouse.streaming.sources import replay_table

ORDER_LINES = "live_order_lines"
ORDER_TOTALS = "live_order_totals"


def maintain_products(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert products from incoming staging lines into the product dimension."""
    return commit_batches(
        lines.select(*PRODUCT.columns), warehouse, PRODUCT.table, upsert_products
    )


def maintain_order_totals(facts: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain totals per order, using the fact with the lowest ``sales_key`` per row id regardless of arrival order."""
    lines_df = facts.select("sales_key", *ORDER_FIELDS, "sales", "profit")
    return commit_batches(lines_df, warehouse, ORDER_TOTALS, _upsert_order_lines)


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate dates, line counts, sales and profit per order."""
    return (
        lines.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.max("ship_date").alias("last_ship_date"),
            F.count("*").alias("line_items"),
            F.count_if(F.isnull("ship_date")).alias("unshipped_lines"),
            total("sales").alias("total_sales"),
            total("profit").alias("total_profit"),
        )
    )


def _upsert_order_lines(transaction: Transaction, batch: DataFrame) -> None:
    """Upsert deduplicated lines and recompute totals for affected orders, including those of replaced lines."""
    transaction.create(
        {ORDER_LINES: batch.schema, ORDER_TOTALS: compute_order_totals(batch).schema}
    )
    existing_df = transaction[ORDER_LINES].filter(
        build_key_range_filter(batch, "row_id")
    )
    existing_df = existing_df.selectExpr(
        "row_id", "sales_key AS stored_key", "order_id AS stored_order"
    )
    candidates_df = keep_first(batch, ["row_id"], ["sales_key"]).join(
        existing_df, "row_id", "left"
    )
    is_update = F.col("sales_key") < F.col("stored_key")
    upserts_df, update_count = materialize_with_count(
        candidates_df.filter(F.isnull("stored_key") | is_update), "lines", is_update
    )
    if update_count:
        transaction.merge(
            ORDER_LINES, outdated=upserts_df.filter(is_update).select("row_id")
        )
    transaction.append(ORDER_LINES, upserts_df)

    affected_orders_df = (
        upserts_df.select(
            F.explode(F.array("order_id", "stored_order")).alias("order_id")
        )
        .dropna()
        .distinct()
    )
    affected_orders_df = materialize(affected_orders_df, "affected-orders")
    lines_df = (
        transaction[ORDER_LINES]
        .filter(build_key_range_filter(affected_orders_df, "order_id"))
        .join(affected_orders_df, "order_id", "left_semi")
    )
    transaction.merge(
        ORDER_TOTALS, outdated=affected_orders_df, rows=compute_order_totals(lines_df)
    )


def stream_merge_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging table into a shallow clone of the product dimension and return the merged result."""
    warehouse = create_shallow_clone(spark, data_dir, PRODUCT.table)
    existing_keys_df = warehouse[PRODUCT.table].select(
        PRODUCT.key, F.lit(False).alias("is_new")
    )
    run_available_now(
        maintain_products(replay_table(spark, data_dir, STAGING), warehouse)
    )
    merged_df = warehouse[PRODUCT.table].drop("created_at")
    return merged_df.join(existing_keys_df, PRODUCT.key, "left").fillna(
        {"is_new": True}
    )


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table as a stream and return the order totals."""
    warehouse = create_scratch_warehouse(spark)
    run_available_now(
        maintain_order_totals(replay_table(spark, data_dir, FACTS), warehouse)
    )
    return warehouse[ORDER_TOTALS]
