"""Names and declared types of the warehouse tables.

A field declared as not nullable is a required field. Parquet does not enforce that; the audits do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
FRACTION = DecimalType(6, 4)
TOTAL = DecimalType(22, 2)
MARGIN = DecimalType(18, 4)

RAW_LINES = "raw_order_lines"
RAW_FILES = "raw_order_files"
PROCESSED_FILES = "processed_order_files"
STAGING = "stg_orders"
FACTS = "fact_sales"


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension, defined by its natural key and descriptive attributes."""

    name: str
    natural_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def columns(self) -> tuple[str, ...]:
        return self.natural_key + self.attributes

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                _required_field(self.key, LongType()),
                *_string_fields(*self.columns),
                _required_field("created_at", TimestampType()),
            ]
        )


CUSTOMER = Dimension("customer", ("customer_id",), ("customer_name", "segment"))
PRODUCT = Dimension(
    "product", ("product_id",), ("category", "sub_category", "product_name")
)
GEO = Dimension("geo", ("country", "state", "city", "postal_code", "region"))
SHIP_MODE = Dimension("ship_mode", ("ship_mode",))
DIMENSIONS = (CUSTOMER, PRODUCT, GEO, SHIP_MODE)

_ORDER_STRUCT_FIELDS = [
    _required_field("row_id", LongType()),
    _required_field("order_id", StringType()),
    _required_field("order_date", DateType()),
    StructField("ship_date", DateType()),
]
_MEASURE_STRUCT_FIELDS = [
    StructField("sales", MONEY),
    StructField("quantity", IntegerType()),
    StructField("discount", FRACTION),
    StructField("profit", MONEY),
]
_LOADED_AT = _required_field("loaded_at", TimestampType())

# The 21 fields of an order line, in the column order of the processed files.
ORDER_LINE_SCHEMA = StructType(
    [
        *_ORDER_STRUCT_FIELDS,
        *_string_fields("ship_mode"),
        *_string_fields("customer_id", "customer_name", "segment"),
        *_string_fields("country", "city", "state", "postal_code", "region"),
        *_string_fields("product_id", "category", "sub_category", "product_name"),
        *_MEASURE_STRUCT_FIELDS,
    ]
)
FIELDS = tuple(ORDER_LINE_SCHEMA.names)
REQUIRED_FIELDS = tuple(field.name for field in ORDER_LINE_SCHEMA if not field.nullable)
TEXT_FIELDS = tuple(
    field.name for field in ORDER_LINE_SCHEMA if field.dataType == StringType()
)
ORDER_FIELDS = tuple(field.name for field in _ORDER_STRUCT_FIELDS)
MEASURES = tuple(field.name for field in _MEASURE_STRUCT_FIELDS)
DATE_FIELDS = ("order_date", "ship_date")
DECIMAL_FIELD_TYPES = {"sales": MONEY, "discount": FRACTION, "profit": MONEY}
DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACTS)

WAREHOUSE_SCHEMAS = {
    STAGING: StructType(
        [*ORDER_LINE_SCHEMA, *_string_fields("source_file"), _LOADED_AT]
    ),
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
    FACTS: StructType(
        [
            _required_field("sales_key", LongType()),
            *_ORDER_STRUCT_FIELDS,
            *(StructField(key, LongType()) for key in DIMENSION_KEYS),
            *_MEASURE_STRUCT_FIELDS,
            _LOADED_AT,
        ]
    ),
}

RAW_FIELDS_SCHEMA = StructType(_string_fields(*FIELDS))
_FILE_ARCHIVE_SCHEMA = StructType(
    [
        _required_field("file_name", StringType()),
        _required_field("received_at", TimestampType()),
        _required_field("content", StringType()),
    ]
)

INPUT_SCHEMAS = {
    RAW_LINES: StructType(
        [
            _required_field("line_no", LongType()),
            _required_field("source_file", StringType()),
            _required_field("received_at", TimestampType()),
            *RAW_FIELDS_SCHEMA,
        ]
    ),
    RAW_FILES: _FILE_ARCHIVE_SCHEMA,
    PROCESSED_FILES: _FILE_ARCHIVE_SCHEMA,
    **WAREHOUSE_SCHEMAS,
}
