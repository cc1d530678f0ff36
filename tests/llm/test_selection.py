from pyspark.sql import functions as F

from tests.support.results import collect_column, collect_tuples
from tillhouse.llm.selection import (
    BLOOM_FILTER_WORDS_KEY,
    bounded_sample,
    left_join_with_prefilter,
    split_possible_matches,
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_possible_matches(
        spark.range(20_000), spark.range(0, 20_000, 20), "id"
    )
    candidate_ids = set(collect_column(candidates_df, "id"))
    assert set(range(0, 20_000, 20)) <= candidate_ids and len(candidate_ids) < 1010
    assert unmatched_df.count() == 20_000 - len(candidate_ids)


def test_prefiltered_join_is_exact_with_undersized_bloom_filter(spark, configure):
    configure({BLOOM_FILTER_WORDS_KEY: "2"})
    df = spark.range(500)
    lookup_df = spark.range(0, 600, 7).withColumn("double", F.col("id") * 2)
    assert collect_tuples(
        left_join_with_prefilter(df, lookup_df, "id")
    ) == collect_tuples(df.join(lookup_df, "id", "left"))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        collect_column(
            bounded_sample(spark.range(0, 5000, 1, n_partitions), 40, "id"), "id"
        )
        for n_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 40
    assert bounded_sample(spark.range(5), 40, "id").count() == 5
