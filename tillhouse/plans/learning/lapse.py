"""Predict customer churn, defined as making no purchase in the next year."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.learning.fitting import fit_pipeline
from tillhouse.schemas import FACTS
from tillhouse.sources.scratch import materialize, materialize_with_count
from tillhouse.sources.tables import read_table

# Half-lives, in days, of the three exponentially decayed counts of purchase days.
HALF_LIVES = (30, 120, 480)
# L2 regularisation strength, relative to one customer's log loss. The features are highly correlated.
SHRINKAGE = 5


def predict_churn_probabilities(facts: DataFrame, as_of: date) -> DataFrame:
    """Return each existing customer's churn probability and actual outcome for the year starting at ``as_of``.

    A logistic regression is trained on a snapshot from one year earlier, so no data from ``as_of`` onwards leaks
    into the model. Facts are first deduplicated to one row per customer and day, which bounds the rows per customer.
    """
    purchases = facts.filter(
        "customer_key IS NOT NULL AND order_date IS NOT NULL AND quantity > 0"
    )
    purchase_days = materialize(
        purchases.select("customer_key", "order_date").distinct(), "purchase-days"
    )
    snapshot = _build_customer_features(
        purchase_days.filter(F.col("order_date") < as_of),
        F.add_months(F.lit(as_of), -12),
    )
    # Add one synthetic example per class so the model can be fitted with less than a year of history.
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(_feature_columns())))
    synthetic_examples = facts.sparkSession.range(0, 2, 1, 1).select(zero_vector, "id")
    training_data = snapshot.select(
        "features", F.col("lapsed").cast("int").alias("label")
    ).union(synthetic_examples)
    training_data, example_count = materialize_with_count(
        training_data, "lapse-examples"
    )
    model = fit_pipeline(
        training_data, LogisticRegression(regParam=SHRINKAGE / example_count, tol=1e-9)
    )
    # Round because the last digits depend on the solver's floating-point summation order.
    probability = F.round(vector_to_array("probability")[1], 4).alias(
        "lapse_probability"
    )
    return model.transform(
        _build_customer_features(purchase_days, F.lit(as_of))
    ).select("customer_key", "lapsed", probability)


def _build_customer_features(purchase_days: DataFrame, as_of: Column) -> DataFrame:
    """Return (customer_key, features, lapsed) for customers with a purchase before ``as_of``."""
    age = F.when(F.col("order_date") < as_of, F.datediff(as_of, "order_date"))
    in_label_window = (F.col("order_date") >= as_of) & (
        F.col("order_date") < F.add_months(as_of, 12)
    )
    customer_stats = purchase_days.groupBy("customer_key").agg(
        F.count(age).alias("visits"),
        F.min(age).alias("silence"),
        F.max(age).alias("tenure"),
        # Sum as decimals so the result does not depend on summation order.
        *(
            F.sum(F.pow(0.5, age / half_life).cast("decimal(8,7)")).alias(
                f"faded_{half_life}"
            )
            for half_life in HALF_LIVES
        ),
        (~F.some(in_label_window)).alias("lapsed"),
    )
    features = array_to_vector(F.array(*_feature_columns())).alias("features")
    return customer_stats.filter(F.col("visits") > 0).select(
        "customer_key", features, "lapsed"
    )


def _feature_columns() -> list[Column]:
    """Return the feature expressions. Inactivity signals churn relative to the customer's usual purchase rate."""
    recency = F.col("silence")
    frequency = F.col("visits")
    purchase_rate = frequency / (F.col("tenure") - recency + 180)
    missed_purchases = purchase_rate * recency
    return [
        F.log(frequency),
        F.log(purchase_rate),
        F.log(recency),
        F.log1p(missed_purchases),
        F.least(missed_purchases, F.lit(8.0)),
        *(F.log1p(f"faded_{half_life}") for half_life in HALF_LIVES),
    ]


def predict_customer_lapse(
    spark: SparkSession, data_dir: str, as_of: date = date(2021, 1, 1)
) -> DataFrame:
    """Predict each customer's churn probability for the year starting at ``as_of``, training on earlier facts."""
    return predict_churn_probabilities(read_table(spark, data_dir, FACTS), as_of)
