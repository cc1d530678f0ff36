"""Write the fact table partitioned by month for range reads, or as denormalised CSV for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.measures import total
from tillhouse.operators.joins import with_dimension_attributes
from tillhouse.schemas import FACTS, FIELDS
from tillhouse.sources.tables import Tables, open_tables, read_table
from tillhouse.sources.warehouse import Warehouse, create_scratch_warehouse

SALES_EXPORT = "sales_export"


def write_facts_by_month(warehouse: Warehouse, facts: DataFrame) -> int:
    """Write the facts partitioned by order month and return the row count.

    ``Snapshot.read_months`` and ``Transaction.replace_months`` can then operate on individual partitions.
    Later rebuilds and merges preserve the partitioning.
    """
    with warehouse.transaction() as transaction:
        return transaction.replace(FACTS, facts, monthly_by="order_date")


def export_sales(star: Tables, output: Warehouse) -> str:
    """Write the denormalised facts as CSV, overwriting any previous export, and return the output directory."""
    denormalised = with_dimension_attributes(star[FACTS], star, *FIELDS).select(
        "sales_key", *FIELDS
    )
    with output.transaction() as transaction:
        transaction.replace(SALES_EXPORT, denormalised, file_format="csv")
    return transaction.tables[SALES_EXPORT].paths[0]


def store_fact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts partitioned by month and return summary statistics for each partition."""
    warehouse = create_scratch_warehouse(spark)
    write_facts_by_month(warehouse, read_table(spark, data_dir, FACTS))
    by_month = warehouse[FACTS].groupBy(truncate_to_month().alias("month"))
    return by_month.agg(
        F.count("*").alias("line_items"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        total("sales").alias("total_sales"),
    )


def export_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema to CSV and read it back with its declared types."""
    output = create_scratch_warehouse(spark)
    export_sales(open_tables(spark, data_dir), output)
    return output[SALES_EXPORT]
