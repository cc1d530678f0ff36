"""Predict missing product sub-categories from product names."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.repeats import keep_first
from tillhouse.schemas import PRODUCT
from tillhouse.sources.tables import read_table


def compute_word_weights(labelled: DataFrame) -> DataFrame:
    """Return (word, label, vote): each word's most frequent sub-category and the weight of its vote.

    The weight is the cube of that sub-category's share of the products containing the word, smoothed by adding
    one to the denominator. This lets one discriminative noun outweigh several brands, colours and codes seen
    only once, which would dominate a naive Bayes model trained on a small catalogue.
    """
    counts = (
        _tokenize_product_names(labelled)
        .groupBy("word", F.col("sub_category").alias("label"))
        .count()
    )
    # Window partitions stay small: each word has at most one row per sub-category.
    shares = counts.withColumn(
        "share", F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    )
    top_labels = keep_first(shares, ["word"], [F.desc("count"), "label"])
    return top_labels.select(
        "word", "label", F.pow("share", 3).cast("decimal(8,7)").alias("vote")
    )


def predict_subcategories(products: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``predicted_sub_category`` by weighted vote of the name's words, defaulting to the most frequent label."""
    votes = join_aggregate(
        _tokenize_product_names(products),
        compute_word_weights(labelled),
        ["word"],
        "inner",
    )
    scores = votes.groupBy("product_key", "label").agg(F.sum("vote").alias("votes"))
    top_labels = keep_first(scores, ["product_key"], [F.desc("votes"), "label"]).select(
        "product_key", "label"
    )
    default_label = labelled.agg(F.mode("sub_category", deterministic=True)).scalar()
    prediction = F.coalesce("label", default_label).alias("predicted_sub_category")
    return products.join(top_labels, "product_key", "left").select(
        *products.columns, prediction
    )


def _tokenize_product_names(products: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    # Converting back to upper case also case-folds letters that expand, such as sharp s (U+00DF) to "SS".
    normalised_words = F.array_distinct(F.transform(words, F.upper))
    return products.select(
        "product_key", "sub_category", F.explode(normalised_words).alias("word")
    )


def infer_product_subcategory(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2020, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict sub-categories for unlabelled products and a labelled holdout created on or after ``train_before``."""
    products = read_table(spark, data_dir, PRODUCT.table).filter(
        F.isnotnull("product_name")
    )
    is_training = F.isnotnull("sub_category") & (F.col("created_at") < train_before)
    predictions = predict_subcategories(
        products.filter(~is_training), products.filter(is_training)
    )
    return predictions.select("product_key", "sub_category", "predicted_sub_category")
