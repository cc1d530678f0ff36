"""Fit Spark ML models that can be serialised to tasks in any session."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.sql import DataFrame

from tillhouse.sources.scratch import scratch_path


def fit_pipeline(training_data: DataFrame, *stages: Estimator) -> PipelineModel:
    """Fit a pipeline, then save and reload the model to drop its training summaries.

    A summary references its session, and Spark cannot serialise a session that has observed any metric.
    """
    path = scratch_path(training_data.sparkSession, "model")
    Pipeline(stages=list(stages)).fit(training_data).save(path)
    return PipelineModel.load(path)
