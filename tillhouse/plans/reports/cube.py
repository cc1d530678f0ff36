"""KPI cube over year, region, category and segment, with exact distinct order counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import combined_totals, line_totals, profit_margin
from tillhouse.operators.joins import with_dimension_attributes
from tillhouse.schemas import FACTS
from tillhouse.sources.tables import Tables, open_tables

CUBE_DIMENSIONS = ("order_year", "region", "category", "segment")

# Orders that span more cells than this rarely share a cell set, so they are counted individually.
MAX_SHARED_CELL_SET_SIZE = 8


def cube(star: Tables) -> DataFrame:
    """Aggregate all 16 grouping sets. ``rolled_up`` is a bitmask of the rolled-up dimensions, with 8 for the first.

    A distinct count inside a cube would shuffle every order 16 times. Orders that span the same set of cells
    count equally in every subtotal, so they are first reduced to one row per cell set (``footprint``). Only
    these few rows are expanded, and their contributions are partially aggregated before the shuffle.
    """
    lines = with_dimension_attributes(
        star[FACTS].withColumn("order_year", F.year("order_date")),
        star,
        *CUBE_DIMENSIONS,
    )
    expanded = _count_orders_by_cell_set(_aggregate_order_cells(lines)).withColumn(
        "rolled_up", F.explode(F.lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
    )
    subtotals = (
        expanded.select(
            "*", F.inline(F.array_distinct(F.transform("footprint", _roll_up_cell)))
        )
        .groupBy("rolled_up", *CUBE_DIMENSIONS, "large_order")
        .agg(
            *combined_totals(),
            F.when(F.isnull("large_order"), F.sum("orders"))
            .otherwise(1)
            .alias("orders"),
        )
    )
    line_items, *amounts = combined_totals()
    return (
        subtotals.groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(line_items, F.sum("orders").alias("order_count"), *amounts)
        .withColumn("profit_margin", profit_margin())
    )


def _aggregate_order_cells(lines: DataFrame) -> DataFrame:
    """Return one row per order and cell, plus one row of totals per cell with a null order id.

    Totals are additive across orders, so the far more numerous per-order rows are shuffled without them.
    """
    stacked = lines.selectExpr(
        *CUBE_DIMENSIONS,
        "stack(2, true, NULL, sales, profit, false, order_id, NULL, NULL) AS (is_total, order_id, sales, profit)",
    )
    cells = (
        stacked.filter("is_total OR order_id IS NOT NULL")
        .groupBy("order_id", *CUBE_DIMENSIONS)
        .agg(*line_totals())
    )
    return cells.withColumn(
        "line_items", F.when(F.isnull("order_id"), F.col("line_items"))
    )


def _count_orders_by_cell_set(order_cells: DataFrame) -> DataFrame:
    """Count ``orders`` per cell set (``footprint``). The windows run over an order's cells rather than its lines.

    Each order is counted on the row of its first cell. The totals and each ``large_order`` keep one row
    per cell, which bounds the size of the ``footprint`` array.
    """
    cell = F.struct(*CUBE_DIMENSIONS)
    order_window = Window.partitionBy("order_id")
    is_small_order = F.isnotnull("order_id") & (
        F.col("cells") <= MAX_SHARED_CELL_SET_SIZE
    )
    cell_set = F.collect_list(F.when(is_small_order, cell)).over(order_window)
    return (
        order_cells.withColumn("cells", F.count("*").over(order_window))
        .withColumn(
            "footprint", F.when(is_small_order, cell_set).otherwise(F.array(cell))
        )
        .filter(cell == F.col("footprint")[0])
        .withColumns(
            {
                "footprint": F.sort_array("footprint"),
                "large_order": F.when(~is_small_order, F.col("order_id")),
            }
        )
        .groupBy("footprint", "large_order")
        .agg(*combined_totals(), F.count("order_id").alias("orders"))
    )


def _roll_up_cell(cell: Column) -> Column:
    """Null out each dimension of the cell whose bit is set in ``rolled_up``."""
    is_grouped = {
        dim: F.getbit("rolled_up", F.lit(bit)) == 0
        for bit, dim in enumerate(reversed(CUBE_DIMENSIONS))
    }
    return F.struct(
        *(F.when(is_grouped[dim], cell[dim]).alias(dim) for dim in CUBE_DIMENSIONS)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, order count, sales, profit and margin with all subtotals."""
    return cube(open_tables(spark, data_dir))
