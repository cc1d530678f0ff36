"""The seven standard KPI reports.

Facts are pre-aggregated by surrogate key before any dimension is joined. The join then has one row per member,
which avoids skew from large customers or best-selling products and keeps text columns out of the fact shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.measures import (
    TOTAL_COLUMNS,
    combined_totals,
    discount_band,
    line_totals,
    profit_margin,
    total,
)
from tillhouse.operators.joins import with_dimension_attributes
from tillhouse.schemas import DIMENSION_KEYS, FACTS
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.storage import path_of
from tillhouse.sources.tables import Tables, open_tables
from tillhouse.sources.warehouse import Transaction, create_scratch_warehouse


@dataclass(frozen=True)
class Kpi:
    """A report definition: facts are aggregated by ``grain``, rolled up to ``labels`` and limited to ``top`` rows."""

    name: str
    table: str
    grain: str
    labels: tuple[str, ...]
    measures: tuple[str, ...]
    top: int | None = None

    @property
    def columns(self) -> list[str]:
        """The report's output columns."""
        return [*self.labels, *self.measures]

    @property
    def order(self) -> list[Column]:
        """The sort order: descending profit (nulls first) for dimension reports, by label for months and bands."""
        by_profit = (
            [F.desc_nulls_first("total_profit")] if self.grain in DIMENSION_KEYS else []
        )
        return [*by_profit, *map(F.asc_nulls_last, self.labels)]

    def groups(self, totals: DataFrame, star: Tables) -> DataFrame:
        """Roll up fact totals, at the report's grain or finer, into report rows with all measures."""
        enriched = with_dimension_attributes(totals, star, *self.labels, how="inner")
        aggregated = (
            enriched.groupBy(*self.labels)
            .agg(*combined_totals())
            .withColumn("profit_margin", profit_margin())
        )
        return (
            aggregated.orderBy(self.order).limit(self.top) if self.top else aggregated
        )


MONTHLY_TREND = Kpi(
    name="month",
    table="kpi_monthly_trend",
    grain="month",
    labels=("month",),
    measures=("total_sales", "total_profit", "profit_margin"),
)
REGIONS = Kpi(
    name="region",
    table="kpi_region",
    grain="geo_key",
    labels=("region",),
    measures=("total_sales", "total_profit"),
)
TOP_PRODUCTS = Kpi(
    name="top_products",
    table="kpi_top_products",
    grain="product_key",
    labels=("product_name",),
    measures=("total_profit", "total_sales"),
    top=10,
)
CATEGORIES = Kpi(
    name="category",
    table="kpi_category",
    grain="product_key",
    labels=("category", "sub_category"),
    measures=("total_sales", "total_profit"),
)
DISCOUNT_IMPACT = Kpi(
    name="discount",
    table="kpi_discount_impact",
    grain="discount_bucket",
    labels=("discount_bucket",),
    measures=("line_items", "total_sales", "total_profit", "profit_margin"),
)
SHIP_MODES = Kpi(
    name="ship_mode",
    table="kpi_ship_mode",
    grain="ship_mode_key",
    labels=("ship_mode",),
    measures=("line_items", "total_sales", "total_profit"),
)
TOP_CUSTOMERS = Kpi(
    name="top_customers",
    table="kpi_top_customers",
    grain="customer_key",
    labels=("customer_name", "segment"),
    measures=("total_profit", "total_sales"),
    top=10,
)
KPIS = (
    MONTHLY_TREND,
    REGIONS,
    TOP_PRODUCTS,
    CATEGORIES,
    DISCOUNT_IMPACT,
    SHIP_MODES,
    TOP_CUSTOMERS,
)

# The three coarse grains share a grouping set because their combined cardinality is still low.
_GROUPING_SETS = (
    ("month", "discount_bucket", "ship_mode_key"),
    ("geo_key",),
    ("product_key",),
    ("customer_key",),
)
_GRAINS = [grain for grouping_set in _GROUPING_SETS for grain in grouping_set]
_SUMMED = ("sales", "profit")

# Tables holding the reports' pre-aggregated totals and the fact table snapshot they were computed from.
FACT_TOTALS = "fact_totals"
TOTALLED_FACTS = "totalled_facts"


def report(kpi: Kpi, star: Tables) -> DataFrame:
    """Build a single report, reading only the fact columns it needs."""
    totals = _with_grains(star[FACTS]).groupBy(kpi.grain).agg(*line_totals())
    return kpi.groups(totals, star).select(kpi.columns).orderBy(kpi.order)


def publish_kpis(transaction: Transaction, star: Tables) -> DataFrame:
    """Overwrite the seven report tables from a single scan of the facts.

    Return all their rows in a common schema: ``report``, ``label``, ``sublabel`` and the three totals.
    """
    return _publish(
        transaction, materialize(_fact_totals(star[FACTS]), "fact-totals"), star
    )


def update_kpis(transaction: Transaction) -> None:
    """``publish_kpis`` for the warehouse's own star, reading only the fact files that changed since the last update.

    Files are never altered, so the stored totals gain those of the new files and lose those of the replaced ones.
    """
    facts = transaction.tables[FACTS]
    current_files, previous_files = (
        (
            set(map(path_of, transaction[name].inputFiles()))
            if name in transaction
            else set()
        )
        for name in (FACTS, TOTALLED_FACTS)
    )

    def aggregate_files(files: set[str]) -> DataFrame:
        non_null_counts = (F.count(name).alias(f"with_{name}") for name in _SUMMED)
        return _fact_totals(
            facts.with_paths(sorted(files)).read(transaction.spark), *non_null_counts
        )

    totals = aggregate_files(current_files - previous_files)
    if current_files & previous_files:
        count_columns = ["line_items", *(f"with_{name}" for name in _SUMMED)]
        retractions = aggregate_files(previous_files - current_files).withColumns(
            {name: -F.col(name) for name in (*count_columns, *TOTAL_COLUMNS)}
        )
        combined = transaction[FACT_TOTALS].unionByName(totals).unionByName(retractions)
        totals = combined.groupBy(*_GRAINS, *(f"by_{grain}" for grain in _GRAINS)).agg(
            *(F.sum(name).alias(name) for name in count_columns),
            *(
                F.when(F.sum(f"with_{name}") > 0, total(f"total_{name}")).alias(
                    f"total_{name}"
                )
                for name in _SUMMED
            ),
        )
    transaction.replace(FACT_TOTALS, totals.filter("line_items > 0"))
    transaction.tables[TOTALLED_FACTS] = facts
    _publish(transaction, transaction[FACT_TOTALS], transaction)


def _fact_totals(facts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    grain_flags = [(F.grouping(grain) == 0).alias(f"by_{grain}") for grain in _GRAINS]
    return (
        _with_grains(facts)
        .groupingSets(_GROUPING_SETS, *_GRAINS)
        .agg(*line_totals(), *extra_aggregates, *grain_flags)
    )


def _publish(transaction: Transaction, totals: DataFrame, star: Tables) -> DataFrame:
    reports = (
        kpi.groups(totals.filter(f"by_{kpi.grain}"), star).withColumn(
            "report", F.lit(kpi.name)
        )
        for kpi in KPIS
    )
    results = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), reports),
        "kpi-results",
    )

    def write_report(kpi: Kpi) -> None:
        report_df = results.filter(F.col("report") == kpi.name).select(kpi.columns)
        transaction.replace(kpi.table, report_df.sortWithinPartitions(kpi.order))

    run_concurrently(transaction.spark, (partial(write_report, kpi) for kpi in KPIS))
    return results.withColumn("month", F.date_format("month", "yyyy-MM")).select(
        "report",
        F.coalesce(*(kpi.labels[0] for kpi in KPIS)).alias("label"),
        F.coalesce(*(label for kpi in KPIS for label in kpi.labels[1:])).alias(
            "sublabel"
        ),
        *TOTAL_COLUMNS,
    )


def _with_grains(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {"month": truncate_to_month(), "discount_bucket": discount_band()}
    )


def kpi_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and margin per order month."""
    return report(MONTHLY_TREND, open_tables(spark, data_dir))


def kpi_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per region."""
    return report(REGIONS, open_tables(spark, data_dir))


def kpi_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable products, grouping products that share a name."""
    return report(TOP_PRODUCTS, open_tables(spark, data_dir))


def kpi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per category and sub-category."""
    return report(CATEGORIES, open_tables(spark, data_dir))


def kpi_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, sales, profit and margin per discount band."""
    return report(DISCOUNT_IMPACT, open_tables(spark, data_dir))


def kpi_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, sales and profit per ship mode."""
    return report(SHIP_MODES, open_tables(spark, data_dir))


def kpi_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable customers, grouping customers that share a name and segment."""
    return report(TOP_CUSTOMERS, open_tables(spark, data_dir))


def publish_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven reports in a single commit and return their combined rows."""
    with create_scratch_warehouse(spark).transaction() as transaction:
        return publish_kpis(transaction, open_tables(spark, data_dir))
