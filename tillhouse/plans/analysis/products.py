"""Product analysis: ABC classification by sales and entity resolution of product ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import total
from tillhouse.functions.text import empty_as_null
from tillhouse.operators.components import with_component
from tillhouse.operators.joins import join_aggregate, with_dimension_attributes
from tillhouse.operators.ordered import with_running_aggregates
from tillhouse.schemas import FACTS, STAGING
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Tables, open_tables, read_table


def assign_abc_classes(
    star: Tables, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank and classify products by sales. Class A covers the first ``a_percent`` of sales, B up to ``b_percent``."""
    by_key = (
        star[FACTS]
        .groupBy("product_key")
        .agg(total("sales").alias("total_sales"))
        .filter("total_sales > 0")
    )
    products = with_dimension_attributes(
        by_key, star, "product_id", how="inner"
    ).select("product_id", "total_sales")
    sales = F.col("total_sales")
    prior_sum = F.col("sales_before")
    overall = F.col("overall")
    ranked = with_running_aggregates(
        products,
        [],
        [sales.desc(), "product_id"],
        sums={"ahead": F.lit(1), "sales_before": sales},
    )
    abc_class = F.when(prior_sum * 100 < overall * a_percent, "A").when(
        prior_sum * 100 < overall * b_percent, "B"
    )
    return ranked.withColumn("overall", ranked.agg(F.sum(sales)).scalar()).select(
        *products.columns,
        (F.col("ahead") + 1).alias("sales_rank"),
        ((prior_sum + sales).cast("double") / overall).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def families(staging: DataFrame) -> DataFrame:
    """Map each product id to a family: a connected component of ids linked by name, keyed by its minimum id."""
    pairs = staging.filter(F.isnotnull("product_id")).select(
        "product_id", empty_as_null("product_name").alias("name")
    )
    names = materialize(pairs.distinct(), "product-names")
    components = with_component(
        names.select("product_id").distinct(), names, "product_id", ["name"]
    )
    summaries = components.groupBy("component").agg(
        F.min("product_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return join_aggregate(components, summaries, ["component"]).drop("component")


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales rank, cumulative share and ABC class."""
    return assign_abc_classes(open_tables(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the product ids in staging into families."""
    return families(read_table(spark, data_dir, STAGING))
