"""Market basket analysis. All orders are counted in full, regardless of size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.itemsets import Baskets, frequent_sets, build_baskets
from tillhouse.operators.joins import join_aggregate
from tillhouse.schemas import FACTS
from tillhouse.sources.tables import read_table


def build_order_baskets(facts: DataFrame, min_support: int = 1) -> Baskets:
    """Build a basket of purchased products per order, excluding returns and products below ``min_support``."""
    purchases = facts.filter(
        "order_id IS NOT NULL AND product_key IS NOT NULL AND quantity > 0"
    )
    return build_baskets(
        purchases.selectExpr("order_id AS basket", "product_key AS item"),
        min_support=min_support,
    )


def compute_pair_affinities(facts: DataFrame, min_support: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_support`` orders, with the confidence and lift of a -> b."""
    baskets = build_order_baskets(facts, min_support)
    pairs = frequent_sets(baskets, min_support, max_size=2).selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "support AS pair_orders"
    )
    supports, counts = baskets.item_supports(), pairs
    for side in ("a", "b"):
        counts = join_aggregate(
            counts,
            supports.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    confidence = F.col("pair_orders") / F.col("orders_a")
    lift = confidence * baskets.count() / F.col("orders_b")
    return counts.select(
        *pairs.columns,
        "orders_a",
        "orders_b",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def find_frequent_itemsets(
    facts: DataFrame, min_support: int = 5, max_size: int = 4
) -> DataFrame:
    """Return every set of two to ``max_size`` products found in at least ``min_support`` orders."""
    itemsets = frequent_sets(
        build_order_baskets(facts, min_support), min_support, max_size
    )
    return itemsets.selectExpr(
        "items AS product_keys", "size(items) AS set_size", "support AS order_count"
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are ordered together at least three times."""
    return compute_pair_affinities(read_table(spark, data_dir, FACTS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of two to four products that appear in at least five orders."""
    return find_frequent_itemsets(read_table(spark, data_dir, FACTS))
