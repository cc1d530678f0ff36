"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Struct that holds the caller's columns so they do not collide with an operator's intermediate columns.
PASSTHROUGH_COLUMN = "given"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(col_name, F.lit(""))


def fold_ascii_case(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # For ASCII-only text, ``lower`` is equivalent to ``translate`` and many times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, used as a shuffle key in place of the full text."""
    # Spark would compute a nullable join key twice, the first time only to filter out nulls.
    return F.coalesce(F.unhex(F.substring(F.sha2(text, 256), 1, 32)), F.lit(b""))


def pack_columns(df: DataFrame, *exclude: str) -> Column:
    """Pack all columns of ``df`` except those in ``exclude`` into the ``PASSTHROUGH_COLUMN`` struct."""
    return F.struct(
        *(f"`{name.replace('`', '``')}`" for name in df.columns if name not in exclude)
    ).alias(PASSTHROUGH_COLUMN)


def unpack_columns(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and append ``result_columns``, replacing any with the same name."""
    columns = {
        name.lower(): F.col(PASSTHROUGH_COLUMN)[name].alias(name)
        for name in df.schema[PASSTHROUGH_COLUMN].dataType.names
    }
    columns.update(
        {name: column.alias(name) for name, column in (result_columns or {}).items()}
    )
    return df.select(*columns.values())
