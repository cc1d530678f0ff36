"""Match returns, which have their own order ids, to the original purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.schemas import FACTS
from tillhouse.sources.tables import read_table

_CUSTOMER_PRODUCT_KEYS = ("customer_key", "product_key")


def join_returns_to_purchases(facts: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product on or before the return date.

    This as-of join avoids generating all return-purchase pairs. Facts are aggregated to one row per customer,
    product and day before the shuffle by customer and product, so the number of days bounds the rows per key,
    both in each task and in the window that forward-fills the latest purchase.
    """
    daily_keys = [*_CUSTOMER_PRODUCT_KEYS, "order_date"]
    quantity = F.col("quantity")
    returns = facts.filter(quantity < 0)
    return_keys = returns.select(*_CUSTOMER_PRODUCT_KEYS).distinct()
    dated_facts = facts.filter((quantity != 0) & F.isnotnull("order_date"))

    purchase_key = F.when(quantity > 0, F.col("sales_key"))
    daily = dated_facts.groupBy(daily_keys).agg(
        F.max(purchase_key).alias("sales_key"),
        F.max_by(quantity, purchase_key).alias("quantity"),
        F.some(quantity < 0).alias("has_return"),
    )
    daily = daily.join(return_keys, list(_CUSTOMER_PRODUCT_KEYS), "left_semi")
    purchase = F.when(
        F.isnotnull("sales_key"), F.struct("sales_key", "order_date", "quantity")
    )
    window = Window.partitionBy(*_CUSTOMER_PRODUCT_KEYS).orderBy("order_date")
    matches = daily.withColumn(
        "purchase", F.last(purchase, ignorenulls=True).over(window)
    ).filter("has_return")
    return returns.join(
        matches.select(*daily_keys, "purchase"), daily_keys, "left"
    ).select(
        "sales_key",
        F.col("purchase.sales_key").alias("purchase_key"),
        F.datediff("order_date", "purchase.order_date").alias("days_to_return"),
        (quantity + F.col("purchase.quantity") < 0).alias("exceeds_purchase"),
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely original purchase for each negative-quantity fact."""
    return join_returns_to_purchases(read_table(spark, data_dir, FACTS))
