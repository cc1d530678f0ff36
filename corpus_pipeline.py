"""Build a training batch plan from raw documents: filter, deduplicate, redact, pack.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. A stage
consumes the full output of the previous one, and all but the last preserve the input columns. The first stage drops
documents with no words and the second drops duplicate rows. Extra columns and nulls in the non-text columns,
including the id, are tolerated. Empty input produces no batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.packing import plan_batches
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import train_quality_model, read_corpus
from tillhouse.llm.secret_scan import fit_scanner, redact_secrets
from tillhouse.sources.scratch import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop low-quality documents."""
    return drop_low_quality(docs, train_quality_model(spark, docs, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute ``n_chars`` if the column exists."""
    redacted_df = redact_secrets(docs, fit_scanner(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a plan that assigns each document's word ranges to batches."""
    return plan_batches(docs.select("doc_id", "text"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("secret_scan", remove_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to a new ``output_dir`` subdirectory named after the stage, then read
    back by the next stage. Without ``output_dir``, outputs are kept only for the lifetime of the Spark application.
    """
    output_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
