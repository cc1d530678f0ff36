"""Date parsing and bucketing, independent of the session's time zone and parser policy."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported date formats and the regex that validates each.
DATE_FORMAT_PATTERNS = {
    "M/D/Y": "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}",
    "D/M/Y": "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}",
    "Y-M-D": "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
    "YYYY-MM-DD": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
EXPORT_DATE_FORMAT = "M/D/Y"

_TIME_OF_DAY_PATTERN = r"[ T](?:[01]?[0-9]|2[0-3])(?::[0-5][0-9]){1,2}(?:\.[0-9]+)? ?(?i:[AP]M|Z|[+-][0-9]{2}:?[0-9]{2})?\z"
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, date_format: str = EXPORT_DATE_FORMAT) -> Column:
    """Parse text as a date. Return null if it does not fully match ``date_format`` or is not a valid date."""
    ymd_text = text
    if "/" in date_format:
        positions = (date_format.split("/").index(part) + 1 for part in "YMD")
        ymd_text = F.concat_ws(
            "-",
            *(
                F.substring_index(F.substring_index(text, "/", n), "/", -1)
                for n in positions
            ),
        )
    return F.when(
        text.rlike(rf"\A{DATE_FORMAT_PATTERNS[date_format]}\z"),
        ymd_text.try_cast("date"),
    )


def strip_time_of_day(text: Column) -> Column:
    """Remove a trailing time such as ``14:30`` or ``2:30:00 PM``, leaving the date part unchanged."""
    return F.regexp_replace(text, _TIME_OF_DAY_PATTERN, "")


def truncate_to_month(date_col: Column | str = "order_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def in_months(date_col: str, months: Collection[date | None]) -> Column:
    """Build a predicate matching dates in ``months``, given as month start dates. None matches null dates.

    The predicate includes the overall date range so that Parquet predicate pushdown can skip other months' files.
    """
    month_starts = sorted(month for month in months if month)
    predicate = F.isnull(date_col) & F.lit(None in months)
    if month_starts:
        in_range = F.isnotnull(date_col) & F.col(date_col).between(
            month_starts[0], F.last_day(F.lit(month_starts[-1]))
        )
        predicate |= in_range & truncate_to_month(date_col).isin(month_starts)
    return predicate


def to_month_index(date_col: Column | str) -> Column:
    """Convert a date to a sequential month index, so that month differences and ranges use integer arithmetic."""
    return F.year(date_col) * 12 + F.month(date_col)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
