"""Type 2 slowly changing dimension (SCD) for customers, with one version per change of name or segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.plans.model.dimensions import select_dimension_columns
from tillhouse.schemas import CUSTOMER, STAGING
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import create_scratch_warehouse

CUSTOMER_VERSIONS = "dim_customer_history"


def build_customer_versions(staging: DataFrame) -> DataFrame:
    """Build one customer version for each run of order dates with unchanged attributes.

    Each day's attributes come from the line with the highest row id. ``valid_to`` is exclusive and null for
    the current version. The windows run over daily aggregates rather than order lines, so partition size is
    bounded by the number of dates even for the largest customer.
    """
    daily_df = (
        select_dimension_columns(staging, CUSTOMER, "order_date", "row_id")
        .groupBy("customer_id", "order_date")
        .agg(
            F.max_by(F.struct(*CUSTOMER.attributes), "row_id").alias("described"),
            F.count("*").alias("lines"),
        )
    )
    date_window = Window.partitionBy("customer_id").orderBy("order_date")
    version_window = Window.partitionBy("customer_id").orderBy("version")
    return (
        daily_df.withColumn(
            "changed",
            ~F.col("described").eqNullSafe(F.lag("described").over(date_window)),
        )
        .withColumn("version", F.count_if("changed").over(date_window).cast("int"))
        .groupBy("customer_id", "version", "described")
        .agg(
            F.min("order_date").alias("valid_from"), F.sum("lines").alias("line_items")
        )
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select(
            "customer_id",
            "version",
            "described.*",
            "valid_from",
            "valid_to",
            "line_items",
        )
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer history table from staging and return it."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        transaction.replace(
            CUSTOMER_VERSIONS,
            build_customer_versions(read_table(spark, data_dir, STAGING)),
        )
    return warehouse[CUSTOMER_VERSIONS]
