"""Recommend products to each customer using association rules and popularity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.repeats import top_n_per_group
from tillhouse.plans.analysis.baskets import compute_pair_affinities
from tillhouse.schemas import FACTS
from tillhouse.sources.scratch import materialize_with_count
from tillhouse.sources.tables import read_table

# Minimum confidence for an association rule a -> b. This also bounds the number of rules per product.
MIN_CONFIDENCE = 0.02
# Pseudocount added to the confidence denominator to down-weight rules for rare products.
CONFIDENCE_PRIOR_ORDERS = 10
# Weight of rule confidence relative to popularity (a product's share of all purchases).
RULE_WEIGHT = 0.3

_RANKS_PER_ROW = 1024


def get_top_recommendations(
    facts: DataFrame, top_n: int = 10, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each customer's ``top_n`` highest-scoring products among those only other customers have bought.

    For each product a customer has bought, a candidate scores its own overall popularity plus the weighted
    confidence of any association rule that meets ``min_confidence``. The result is exact without scoring every
    product, because only rule consequents and the most popular products can reach the top.
    """
    purchases = facts.filter(
        "customer_key IS NOT NULL AND product_key IS NOT NULL AND quantity > 0"
    )
    owned, owned_count = materialize_with_count(
        purchases.select("customer_key", "product_key").distinct(), "owned"
    )
    customers = owned.groupBy("customer_key").agg(F.count("*").alias("products"))
    popularity = owned.groupBy("product_key").agg(
        (F.count("*") / owned_count).alias("popularity")
    )
    ranking = number_rows(popularity, [F.desc("popularity"), "product_key"], "place")

    rules = _build_association_rules(purchases).filter(
        F.col("confidence") >= min_confidence
    )
    by_rule = (
        owned.withColumnRenamed("product_key", "premise")
        .join(rules, "premise")
        .drop("premise")
    )
    by_popularity = (
        _generate_popularity_ranks(customers, top_n)
        .join(ranking, "place")
        .select("customer_key", "product_key")
    )
    candidates = (
        by_rule.unionByName(by_popularity, allowMissingColumns=True)
        .groupBy("customer_key", "product_key")
        .agg(F.coalesce(F.sum("confidence"), F.lit(0)).alias("confidence"))
        .join(owned, ["customer_key", "product_key"], "left_anti")
    )
    score = F.col("products") * F.col("popularity") + RULE_WEIGHT * F.col("confidence")
    enriched = join_aggregate(candidates, customers, ["customer_key"]).join(
        ranking, "product_key"
    )
    order_by = [F.desc("score"), "product_key"]
    top_products = top_n_per_group(
        enriched.withColumn("score", score),
        ["customer_key"],
        order_by,
        top_n,
        "offer_rank",
    )
    return top_products.select("customer_key", "offer_rank", "product_key", "score")


def _build_association_rules(purchases: DataFrame) -> DataFrame:
    """Return (premise, product_key, confidence). Confidence is a decimal so sums and rankings are deterministic."""
    directed_pairs = compute_pair_affinities(purchases).selectExpr(
        "stack(2, product_a, orders_a, product_b, product_b, orders_b, product_a) AS (premise, orders, product_key)",
        "pair_orders",
    )
    confidence = (
        F.col("pair_orders") / (F.col("orders") + CONFIDENCE_PRIOR_ORDERS)
    ).cast("decimal(7,6)")
    return directed_pairs.select(
        "premise", "product_key", confidence.alias("confidence")
    )


def _generate_popularity_ranks(customers: DataFrame, top_n: int) -> DataFrame:
    """Generate enough popularity ranks per customer, starting at 1, to cover ``top_n`` unpurchased products.

    Ranks are exploded in chunks to avoid a huge array for a customer who has bought nearly every product.
    """
    max_rank = F.col("products") + top_n
    start = F.col("start")
    chunks = customers.withColumn(
        "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence(start, F.least(start + _RANKS_PER_ROW - 1, max_rank))
    return chunks.select("customer_key", F.explode(ranks).alias("place"))


def recommend_products(
    spark: SparkSession, data_dir: str, train_before: date = date(2021, 1, 1)
) -> DataFrame:
    """Return the top ten recommendations per customer, based on orders placed before ``train_before``."""
    return get_top_recommendations(
        read_table(spark, data_dir, FACTS).filter(F.col("order_date") < train_before)
    )
