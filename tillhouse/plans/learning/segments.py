"""Segment customers by clustering on recency, frequency and monetary value."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.analysis.customers import customer_activity, with_recency
from tillhouse.schemas import FACTS
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table


def assign_clusters(
    facts: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's activity metrics and k-means cluster.

    Order count and sales are log-transformed so the largest accounts do not dominate the clusters,
    and all three features are standardised to give them equal weight.
    """
    customers = with_recency(materialize(customer_activity(facts), "customer-activity"))
    features = [
        F.log1p("order_count"),
        F.log1p(F.greatest("total_sales", F.lit(0))),
        F.col("recency_days"),
    ]
    stats = customers.agg(
        *(F.struct(F.mean(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if stddev
    ]
    if not scaled:
        return customers.withColumn("cluster", F.lit(0))
    training_data = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.02, predictionCol="cluster"
    ).fit(training_data)
    return model.transform(training_data).drop("features")


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five clusters."""
    return assign_clusters(read_table(spark, data_dir, FACTS))
