"""Sales measures shared by all reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MARGIN, TOTAL

# Discount bands. The middle bands have an inclusive upper bound; the labels sort in band order.
NO_DISCOUNT = "0%"
DISCOUNT_BOUNDS = {
    "0–10%": Decimal("0.10"),
    "10–20%": Decimal("0.20"),
    "20–30%": Decimal("0.30"),
}
DEEP_DISCOUNT = "30%+"
DISCOUNT_BANDS = (NO_DISCOUNT, *DISCOUNT_BOUNDS, DEEP_DISCOUNT)

TOTAL_COLUMNS = ("line_items", "total_sales", "total_profit")


def total(amount: Column | str) -> Column:
    """Sum an amount, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum an amount, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def line_totals() -> list[Column]:
    """Return expressions that aggregate order lines into ``line_items``, ``total_sales`` and ``total_profit``."""
    return [
        F.count("*").alias("line_items"),
        total("sales").alias("total_sales"),
        total("profit").alias("total_profit"),
    ]


def combined_totals() -> list[Column]:
    """Return expressions that roll up ``line_totals`` to a coarser grain."""
    return [
        F.sum("line_items").alias("line_items"),
        total("total_sales").alias("total_sales"),
        total("total_profit").alias("total_profit"),
    ]


def profit_margin(
    profit: Column | str = "total_profit", sales: Column | str = "total_sales"
) -> Column:
    """Return profit / sales rounded half away from zero to four decimal places, or null if sales are zero."""
    return F.round(F.try_divide(profit, sales), MARGIN.scale).cast(MARGIN)


def discount_band(column: str = "discount") -> Column:
    """Return the first matching band's label. Negative discounts fall in the second band and nulls in the last."""
    discount = F.col(column)
    band = F.when(discount == 0, NO_DISCOUNT)
    for label, upper_bound in DISCOUNT_BOUNDS.items():
        band = band.when(discount <= upper_bound, label)
    return band.otherwise(DEEP_DISCOUNT)
