"""Predict which order lines are unprofitable before their cost is booked."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import with_dimension_attributes
from tillhouse.plans.learning.fitting import fit_pipeline
from tillhouse.schemas import FACTS
from tillhouse.sources.scratch import materialize_with_metric
from tillhouse.sources.tables import Tables, open_tables

ATTRIBUTES = ("category", "sub_category", "region", "segment", "ship_mode")
INPUTS = ("discount_step", *ATTRIBUTES)
DISCOUNT_STEP = 0.05
# L2 regularisation strength, relative to one order line's log loss.
SHRINKAGE = 0.5

_MAX_VOCAB_SIZE = 2**31 - 1


def train_loss_model(facts: DataFrame, star: Tables) -> PipelineModel:
    """Fit a logistic regression on facts with a non-null profit. The model supports standard Spark ML persistence.

    All inputs have low cardinality, so facts are aggregated to counts per combination in one pass and the solver
    iterates over those weighted rows instead of the facts. Every feature gets a coefficient, however rare it is.
    """
    combinations = (
        _add_input_columns(facts.filter(F.isnotnull("profit")), star)
        .groupBy("kind", *INPUTS, (F.col("profit") < 0).cast("int").alias("label"))
        .agg(F.count("*").alias("lines"))
        .select(_feature_tokens(), "label", "lines")
    )
    # Add one synthetic example per class so the model can be fitted on empty or single-class data.
    prior = facts.sparkSession.sql("SELECT array('sale'), explode(array(0, 1)), 1")
    training_data, line_count = materialize_with_metric(
        combinations.union(prior), "loss-counts", F.sum("lines")
    )
    encoder = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    regression = LogisticRegression(
        weightCol="lines",
        regParam=SHRINKAGE / line_count,
        standardization=False,
        tol=1e-4,
    )
    return fit_pipeline(training_data, encoder, regression)


def score_lines(model: PipelineModel, facts: DataFrame, star: Tables) -> DataFrame:
    """Add ``loss_probability`` to facts. Feature values not seen during training are ignored."""
    scored = model.transform(
        _add_input_columns(facts, star).select("*", _feature_tokens())
    )
    return scored.select(
        *facts.columns, vector_to_array("probability")[1].alias("loss_probability")
    )


def _add_input_columns(facts: DataFrame, star: Tables) -> DataFrame:
    is_return = (F.col("quantity") < 0) | (F.col("sales") < 0)
    return with_dimension_attributes(facts, star, *ATTRIBUTES).withColumns(
        {
            "kind": F.when(is_return, "return")
            .when(F.col("sales") == 0, "free")
            .otherwise("sale"),
            "discount_step": F.rint(F.col("discount") / DISCOUNT_STEP).cast("int"),
        }
    )


def _feature_tokens() -> Column:
    """Build tokens such as ``sale:region=Upland``. Returns reverse sales, so they get separate coefficients."""
    return F.array(
        "kind", *(F.concat_ws("", "kind", F.lit(f":{name}="), name) for name in INPUTS)
    ).alias("traits")


def predict_loss_lines(
    spark: SparkSession, data_dir: str, train_before: date = date(2021, 1, 1)
) -> DataFrame:
    """Train on facts before ``train_before`` and return loss probabilities and actual outcomes from that date on."""
    star = open_tables(spark, data_dir)
    facts = star[FACTS].filter(F.isnotnull("profit"))
    is_training = F.col("order_date") < train_before
    scored = score_lines(
        train_loss_model(facts.filter(is_training), star),
        facts.filter(~is_training),
        star,
    )
    return scored.select(
        "sales_key", (F.col("profit") < 0).alias("is_loss"), "loss_probability"
    )
