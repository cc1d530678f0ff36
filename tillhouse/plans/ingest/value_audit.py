"""Audit the typed fields of an export to show which values fail to parse and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date
from tillhouse.functions.numbers import (
    validate_amount_text,
    is_fractional,
    validate_number_text,
    to_decimal,
    to_bigint,
)
from tillhouse.functions.text import missing_as_null, trim_white_space
from tillhouse.schemas import DECIMAL_FIELD_TYPES, DATE_FIELDS, MEASURES, RAW_LINES
from tillhouse.sources.tables import read_table

TYPED_FIELDS = ("row_id", *DATE_FIELDS, *MEASURES)
VALIDATION_STATUSES = ("missing", "unreadable", "fractional", "overflowing", "valid")


def count_validation_statuses(records: DataFrame) -> DataFrame:
    """Count values by validation status for each file and typed field. Each record is counted once per field."""
    field, text = F.col("field"), F.col("text")
    values = records.unpivot("source_file", list(TYPED_FIELDS), "field", "text")
    number = F.when(field.isin(*DECIMAL_FIELD_TYPES), validate_amount_text(text)).when(
        ~field.isin(*DATE_FIELDS), validate_number_text(text)
    )
    parsed = values.withColumn("text", trim_white_space(text)).withColumn(
        "number", number
    )
    counts = (
        parsed.withColumn("verdict", _validation_status())
        .groupBy("source_file", "field")
        .pivot("verdict", VALIDATION_STATUSES)
        .count()
    )
    return counts.fillna(0)


def _validation_status() -> Column:
    """Derive the validation status from ``field``, its trimmed ``text`` and ``number`` (null if not numeric)."""
    field = F.col("field")
    text = F.col("text")
    number = F.col("number")
    missing, unreadable, fractional, overflowing, valid = VALIDATION_STATUSES
    bigint = to_bigint(number)
    fits_type = F.when(field == "row_id", bigint.isNotNull()).when(
        field == "quantity", bigint.try_cast("int").isNotNull()
    )
    for name, decimal_type in DECIMAL_FIELD_TYPES.items():
        fits_type = fits_type.when(
            field == name, to_decimal(number, decimal_type).isNotNull()
        )
    return (
        F.when(missing_as_null(text).isNull(), missing)
        .when(field.isin(*DATE_FIELDS) & parse_date(text).isNotNull(), valid)
        .when(number.isNull(), unreadable)
        .when(fits_type, valid)
        .when(~field.isin(*DECIMAL_FIELD_TYPES) & is_fractional(number), fractional)
        .otherwise(overflowing)
    )


def audit_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unreadable, fractional, overflowing and valid values in the raw export, per file and field."""
    return count_validation_statuses(read_table(spark, data_dir, RAW_LINES))
