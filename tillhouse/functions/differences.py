"""Field-level comparison of two versions of a row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def find_differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the names of the fields that differ between two struct columns, using null-safe equality."""
    names = (
        F.when(~F.equal_null(f"{left}.{field}", f"{right}.{field}"), field)
        for field in fields
    )
    return F.array_compact(F.array(*names))
