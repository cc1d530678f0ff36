"""Queries that run each corpus operator over a full table, all with the signature ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. When an operator returns long texts or token
ids, the query reports their hashes so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrow_text import configure_arrow_batch_size
from tillhouse.llm.bpe import Vocabulary, encode_and_decode
from tillhouse.llm.columns import digest, fold_ascii_case, text_or_empty
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.html_extraction import (
    extract_main_text,
    label_declared_articles,
    fit_weights,
)
from tillhouse.llm.jaccard_join import find_similarity_clusters
from tillhouse.llm.line_dedup import drop_repeated_lines
from tillhouse.llm.neighbours import VectorIndex
from tillhouse.llm.packing import plan_batches
from tillhouse.llm.quality import (
    DEFAULT_QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    quality_score,
)
from tillhouse.llm.secret_scan import (
    FIXED_PATTERNS,
    SECRET_KINDS,
    find_secrets,
    fit_scanner,
)
from tillhouse.llm.sharding import assign_shards, stored_size
from tillhouse.operators.repeats import find_duplicate_rows
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import table_path

NUM_SHARDS = 16
QUERY_SAMPLE_INTERVAL = 100


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in ``data_dir``. Also applies ``configure_arrow_batch_size`` to the session."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return true for the 25% of ids whose labels are held out for evaluation, and false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model on ``documents`` using the labels in ``data_dir`` that are not held out."""
    return fit_quality_model(
        documents, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, co-locating duplicate texts where capacity allows."""
    text = text_or_empty()
    sizes = _texts(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text).alias("text_crc32"),
        digest(text).alias("digest"),
    )
    sizes = materialize(sizes, "document-sizes")
    duplicate_pairs = find_duplicate_rows(
        sizes, ["digest"], "doc_id", "original"
    ).select("doc_id", "original")
    sharded_df = assign_shards(
        sizes.drop("digest"), duplicate_pairs, NUM_SHARDS, size=F.col("size")
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the last such document."""
    deduplicated_df = drop_repeated_lines(_texts(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    documents = _texts(spark, data_dir)
    score = quality_score(train_quality_model(spark, documents, data_dir))
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= DEFAULT_QUALITY_THRESHOLD).cast("int")
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan training batches for all documents, using word counts as token counts."""
    return plan_batches(_texts(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster id and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_similarity_clusters(_texts(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights trained on pages with explicit article markup."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(pages, fit_weights(label_declared_articles(pages)))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def bpe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through BPE encoding and decoding with the default vocabulary."""
    return encode_and_decode(_texts(spark, data_dir), Vocabulary.load()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a hash of the fixed-pattern matches.

    Assignment spans cover the full match, from the key name to the end of the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        entry = F.concat_ws(":", span["kind"], span["match_start"], span["end"])
        return F.struct(
            span["match_start"],
            F.array_position(F.lit(list(SECRET_KINDS)), span["kind"]),
            entry.alias("entry"),
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["entry"], ","
        )

    documents = _texts(spark, data_dir)
    return find_secrets(documents, fit_scanner(documents)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FIXED_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*FIXED_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_min("secrets.guess_cost").alias("least_log10_guesses"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the largest id in each group as kept."""
    documents = _texts(spark, data_dir).withColumn(
        "text_sha256", F.sha2(fold_ascii_case(text_or_empty()), 256)
    )
    return find_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


QUERIES = (
    balanced_shards,
    repeated_lines,
    nearest_neighbours,
    quality_scores,
    length_bucket_batches,
    similar_documents,
    page_main_texts,
    bpe_tokens,
    secret_spans,
    exact_copies,
)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")
