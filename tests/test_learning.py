"""Evaluate the ML models on holdout data and against simple baselines."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.builders import fact, dimension_row, star, table
from tests.support.results import (
    assert_same_rows,
    collect_column,
    run_sql,
    read_table_rows,
    collect_tuples,
)
from tillhouse.plans.learning.forecast import forecast_category_sales, forecast_sales
from tillhouse.plans.learning.lapse import (
    predict_churn_probabilities,
    predict_customer_lapse,
)
from tillhouse.plans.learning.losses import (
    predict_loss_lines,
    score_lines,
    train_loss_model,
)
from tillhouse.plans.learning.offers import get_top_recommendations, recommend_products
from tillhouse.plans.learning.segments import assign_clusters, cluster_customers
from tillhouse.plans.learning.subcategories import (
    infer_product_subcategory,
    predict_subcategories,
)
from tillhouse.schemas import FACTS, PRODUCT
from tillhouse.sources.tables import open_tables

pytestmark = pytest.mark.slow

CUTOFF_DATE = date(2021, 1, 1)


def area_under_roc_curve(scores, is_positive):
    num_positives = is_positive.sum()
    return (
        scores.rank()[is_positive].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (~is_positive).sum())


def test_loss_model_beats_discount_and_base_rate_baselines(spark, large_data_dir):
    facts = pd.DataFrame(read_table_rows(large_data_dir, FACTS)).dropna(
        subset=["order_date", "profit"]
    )
    base_rate = (facts[facts.order_date < CUTOFF_DATE].profit < 0).mean()
    scored = (
        predict_loss_lines(spark, large_data_dir)
        .toPandas()
        .merge(facts, on="sales_key")
    )

    assert sorted(scored.sales_key) == sorted(
        facts[facts.order_date >= CUTOFF_DATE].sales_key
    )
    assert (scored.is_loss == (scored.profit < 0)).all()
    assert scored.loss_probability.between(0, 1).all()
    discount_auc = area_under_roc_curve(
        scored.discount.astype(float).fillna(0), scored.is_loss
    )
    assert area_under_roc_curve(scored.loss_probability, scored.is_loss) > discount_auc
    assert ((scored.loss_probability - scored.is_loss) ** 2).mean() <= 0.8 * (
        (base_rate - scored.is_loss) ** 2
    ).mean()


def test_loss_model_handles_null_and_unseen_features(spark):
    training_rows = [
        fact(n, discount="0.5", profit="-1") if n % 2 else fact(n) for n in range(40)
    ]
    unseen_row = fact(
        3, discount=None, quantity=None, sales=None, product_key=77, geo_key=None
    )
    tables = star(spark, training_rows)
    model = train_loss_model(tables[FACTS], tables)
    scored_df = score_lines(
        model,
        table(spark, FACTS, [fact(1), fact(2, discount="0.5"), unseen_row]),
        tables,
    )

    full_price_prob, half_price_prob, unseen_prob = dict(
        collect_tuples(scored_df, "sales_key", "loss_probability")
    ).values()
    assert (
        0 <= full_price_prob < 0.1
        and 0.9 < half_price_prob <= 1
        and 0 <= unseen_prob <= 1
    )


def test_loss_model_learns_rare_value_of_high_cardinality_feature(spark):
    products = [
        dimension_row(key, product_id=f"P-{key}", sub_category=f"kind {key}")
        for key in range(5200)
    ]
    training_rows = [
        fact(0, product_key=key) for key in range(1, 5200) for _ in range(7)
    ]
    tables = star(
        spark,
        training_rows + [fact(0, product_key=0, profit="-1")] * 6,
        dim_product=products,
    )
    lines_df = table(spark, FACTS, [fact(key, product_key=key) for key in (0, 1)])
    scored_df = score_lines(train_loss_model(tables[FACTS], tables), lines_df, tables)
    rare_prob, typical_prob = dict(
        collect_tuples(scored_df, "sales_key", "loss_probability")
    ).values()
    assert rare_prob > 0.2 and typical_prob < 0.001


def test_churn_model_beats_recency_and_base_rate_baselines(spark, large_data_dir):
    customers = run_sql(
        large_data_dir,
        """
        SELECT customer_key, NOT bool_or(year(order_date) = 2021) AS stayed_away,
               DATE '2021-01-01' - max(order_date) FILTER (year(order_date) < 2021) AS silence
        FROM fact_sales WHERE customer_key IS NOT NULL AND quantity > 0 GROUP BY ALL HAVING silence IS NOT NULL
        """,
    )
    scored = (
        predict_customer_lapse(spark, large_data_dir)
        .toPandas()
        .merge(pd.DataFrame(customers), how="outer")
    )
    assert (
        scored.lapsed == scored.stayed_away
    ).all() and scored.lapse_probability.between(0, 1).all()
    assert (
        (scored.lapse_probability - scored.lapsed) ** 2
    ).mean() <= 0.8 * scored.lapsed.var(ddof=0)
    recency_auc = area_under_roc_curve(scored.silence, scored.lapsed)
    assert area_under_roc_curve(scored.lapse_probability, scored.lapsed) > recency_auc


def test_churn_model_does_not_leak_future_data(spark, data_dir):
    facts_df = open_tables(spark, data_dir)[FACTS]
    without_future_df, with_future_df = (
        predict_churn_probabilities(df, CUTOFF_DATE)
        for df in (facts_df.where(facts_df.order_date < CUTOFF_DATE), facts_df)
    )
    assert_same_rows(without_future_df.drop("lapsed"), with_future_df.drop("lapsed"))


def test_forecast_beats_prior_year_monthly_average(spark, large_data_dir):
    prior_year_averages = run_sql(
        large_data_dir,
        """
        SELECT category, sum(sales)::DOUBLE / 12 AS baseline
        FROM fact_sales JOIN dim_product USING (product_key) WHERE year(order_date) = 2020 GROUP BY category
        """,
    )
    forecasts = (
        forecast_category_sales(spark, large_data_dir)
        .toPandas()
        .merge(pd.DataFrame(prior_year_averages), on="category")
    )
    actual_sales = forecasts.actual_sales.astype(float)
    expected_sales = run_sql(
        large_data_dir,
        """
        SELECT category, date_trunc('month', order_date)::DATE AS month, sum(sales) AS actual_sales
        FROM fact_sales JOIN dim_product USING (product_key)
        WHERE year(order_date) = 2021 AND category IS NOT NULL GROUP BY ALL
        """,
    )
    assert_same_rows(
        forecasts[["category", "month", "actual_sales"]].to_dict("records"),
        expected_sales,
    )
    assert set(forecasts.groupby("category").size()) == {12}
    assert (forecasts.forecast_sales - actual_sales).abs().sum() <= 0.8 * (
        forecasts.baseline - actual_sales
    ).abs().sum()


def test_forecast_does_not_leak_future_data(spark, data_dir):
    tables = open_tables(spark, data_dir)
    pre_cutoff_tables = {
        PRODUCT.table: tables[PRODUCT.table],
        FACTS: tables[FACTS].where(F.col("order_date") < CUTOFF_DATE),
    }
    without_future_df, with_future_df = (
        forecast_sales(source, CUTOFF_DATE).drop("actual_sales")
        for source in (pre_cutoff_tables, tables)
    )
    assert_same_rows(without_future_df, with_future_df)


def test_clusters_are_compact_and_match_nearest_centroid(spark, large_data_dir):
    customers = cluster_customers(spark, large_data_dir).toPandas()
    sales = customers.total_sales.astype(float).clip(lower=0)
    features = np.column_stack(
        [np.log1p(customers.order_count), np.log1p(sales), customers.recency_days]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    clusters = customers.cluster.to_numpy()
    assert set(clusters) == set(range(5))

    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_clusters = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_clusters == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.35 * (points**2).sum()


def test_identical_customers_share_a_cluster(spark):
    facts_df = table(spark, FACTS, [fact(n, customer_key=n) for n in range(3)])
    assert collect_column(assign_clusters(facts_df), "cluster") == [0, 0, 0]


def test_recommendations_approach_popularity_baseline_hit_rate_with_higher_coverage(
    spark, large_data_dir
):
    past_purchases = defaultdict(set)
    holdout_purchases = set()
    for row in read_table_rows(large_data_dir, FACTS):
        if (
            None not in (row["customer_key"], row["product_key"], row["order_date"])
            and (row["quantity"] or 0) > 0
        ):
            if row["order_date"] < CUTOFF_DATE:
                past_purchases[row["customer_key"]].add(row["product_key"])
            else:
                holdout_purchases.add((row["customer_key"], row["product_key"]))
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (key, product)
        for key in past_purchases
        for product in islice(
            (p for p in best_sellers if p not in past_purchases[key]), 10
        )
    }

    ranked_rows = (
        recommend_products(spark, large_data_dir)
        .orderBy("customer_key", "offer_rank")
        .collect()
    )
    recommendations = {(row.customer_key, row.product_key) for row in ranked_rows}
    assert ranked_rows == sorted(
        ranked_rows, key=lambda row: (row.customer_key, -row.score, row.product_key)
    )
    assert Counter(key for key, _ in recommendations) == Counter(
        key for key, _ in baseline
    )
    assert not any(product in past_purchases[key] for key, product in recommendations)
    assert len(recommendations & holdout_purchases) >= 0.9 * len(
        baseline & holdout_purchases
    )
    assert len({product for _, product in recommendations}) > len(
        {product for _, product in baseline}
    )


def test_recommends_all_unpurchased_products_when_few_remain(spark):
    purchases = [(1, 1), (1, 2), (1, 3), (2, 3), (3, 2), (3, 3)]
    facts_df = table(
        spark,
        FACTS,
        [fact(0, customer_key=key, product_key=product) for key, product in purchases],
    )
    assert collect_tuples(
        get_top_recommendations(facts_df), "customer_key", "offer_rank", "product_key"
    ) == [(2, 1, 2), (2, 2, 1), (3, 1, 1)]


def test_subcategory_prediction_meets_holdout_accuracy_threshold(spark, large_data_dir):
    labelled_rows = (
        infer_product_subcategory(spark, large_data_dir)
        .dropna(subset="sub_category")
        .collect()
    )
    assert len(labelled_rows) >= 100
    assert sum(
        row.sub_category == row.predicted_sub_category for row in labelled_rows
    ) >= 0.7 * len(labelled_rows)


def test_subcategory_prediction_uses_full_name_and_ignores_case(spark):
    examples = [
        ("Steel Spade", "Tools"),
        ("Oak Spade", "Tools"),
        ("Steel Rake", "Tools"),
        ("Große Vase", "Decor"),
    ]
    labelled_df = table(
        spark,
        PRODUCT.table,
        [
            dimension_row(0, product_name=name, sub_category=label)
            for name, label in examples
        ],
    )
    names = ["GROSSE", "padding " * 2000 + "vase", "spade", "unheard of", ""]
    products_df = table(
        spark,
        PRODUCT.table,
        [dimension_row(key, product_name=name) for key, name in enumerate(names)],
    )
    predictions = collect_tuples(
        predict_subcategories(products_df, labelled_df),
        "product_key",
        "predicted_sub_category",
    )
    assert predictions == list(enumerate(["Decor", "Decor", "Tools", "Tools", "Tools"]))
