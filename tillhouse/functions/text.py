"""Cleaning of raw text values and column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
ASCII_WHITE_SPACE = "\t\n\v\f\r "
WHITE_SPACE = ASCII_WHITE_SPACE + (
    "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent missing values in exports.
MISSING_MARKERS = ("", "nan", "None")

_NAME_PART = "[A-Za-z0-9]+"


def trim_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    # Trimming is slower with a larger character set, so use the ASCII subset for the common case of ASCII text.
    is_ascii = F.length(text) == F.octet_length(text)
    return F.btrim(text, F.when(is_ascii, ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def missing_as_null(trimmed: Column, *extra_markers: str) -> Column:
    """Replace missing-value markers with null. Pass a column rather than an expression, as it is evaluated twice."""
    return F.when(~trimmed.isin(*MISSING_MARKERS, *extra_markers), trimmed)


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalise_name(name: Column | str) -> Column:
    """Lowercase a person's name and remove whitespace so that case and spacing variants compare equal."""
    return F.translate(F.lower(name), WHITE_SPACE, "")


def column_name(header: Column) -> Column:
    """The column name that a heading stands for: ``' Sub-Category '`` gives ``sub_category``."""
    return F.lower(
        F.array_join(F.regexp_extract_all(header, F.lit(_NAME_PART), 0), "_")
    )


def normalise_schema_column_name(header: str) -> str:
    """Normalise a schema field name using the same rules as ``column_name``."""
    return "_".join(re.findall(_NAME_PART, header)).lower()
