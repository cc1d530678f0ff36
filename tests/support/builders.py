"""Builders for small test tables. All names, places and amounts are synthetic."""

import csv
import io
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType

from tillhouse.schemas import (
    DIMENSION_KEYS,
    DIMENSIONS,
    FACTS,
    FIELDS,
    INPUT_SCHEMAS,
    STAGING,
)

PAST_TIMESTAMP = datetime(2019, 6, 1, 12, tzinfo=UTC)

DEFAULT_ORDER_LINE = {
    "row_id": "1",
    "order_id": "O-1",
    "order_date": "2024-03-05",
    "ship_date": "2024-03-07",
    "ship_mode": "Post",
    "customer_id": "C-1",
    "customer_name": "Ada Birch",
    "segment": "Home",
    "country": "Norland",
    "city": "Ashford",
    "state": "Eastmark",
    "postal_code": "01234",
    "region": "East",
    "product_id": "P-1",
    "category": "Garden",
    "sub_category": "Tools",
    "product_name": "Spade",
    "sales": "10.00",
    "quantity": "1",
    "discount": "0",
    "profit": "2.00",
}
CSV_HEADERS = [field.replace("_", " ").title() for field in FIELDS]


def line(row_id, **overrides):
    """Build a staging order line. Dates and amounts may be passed as strings."""
    return {
        **DEFAULT_ORDER_LINE,
        "row_id": row_id,
        "quantity": 1,
        "source_file": "old.csv",
        "loaded_at": PAST_TIMESTAMP,
        **overrides,
    }


def fact(sales_key, **overrides):
    """Build a fact row whose four dimension keys default to 1."""
    return {
        **line(sales_key),
        "sales_key": sales_key,
        **dict.fromkeys(DIMENSION_KEYS, 1),
        **overrides,
    }


def dimension_row(key, **overrides):
    """Build a row that can be used in any dimension table."""
    return {
        **DEFAULT_ORDER_LINE,
        **dict.fromkeys(DIMENSION_KEYS, key),
        "created_at": PAST_TIMESTAMP,
        **overrides,
    }


def raw_record(line_no, **overrides):
    """Build a raw export record whose row ID defaults to its line number."""
    lineage = {
        "line_no": line_no,
        "source_file": "export.csv",
        "received_at": PAST_TIMESTAMP,
    }
    dates = {"order_date": "3/5/2024", "ship_date": "3/7/2024"}
    return {
        **DEFAULT_ORDER_LINE,
        **lineage,
        **dates,
        "row_id": str(line_no),
        **overrides,
    }


def csv_text(records, header=CSV_HEADERS, fields=FIELDS, newline="\n"):
    """Serialise the header and the given fields of each record as CSV text."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=newline)
    writer.writerows(
        [header, *([record.get(field) for field in fields] for record in records)]
    )
    return buffer.getvalue()


def archive(contents):
    """Build archive table rows from a mapping of file name to content."""
    return [
        {"file_name": name, "received_at": PAST_TIMESTAMP, "content": text}
        for name, text in contents.items()
    ]


def write_files(directory, contents, encoding="utf-8"):
    """Write files from a mapping of file name to content and return the directory path."""
    directory.mkdir(exist_ok=True)
    for name, text in contents.items():
        (directory / name).parent.mkdir(exist_ok=True)
        (directory / name).write_bytes(text.encode(encoding))
    return str(directory)


def arrow_table(schema, rows):
    parsers = {DateType: date.fromisoformat, DecimalType: Decimal}

    def cast_value(value, field):
        return (
            parsers.get(type(field.dataType), str)(value)
            if isinstance(value, str)
            else value
        )

    columns = {
        field.name: [cast_value(row[field.name], field) for row in rows]
        for field in schema
    }
    return pa.table(columns, to_arrow_schema(schema.toNullable()))


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(INPUT_SCHEMAS[name], rows))


def create_df(spark, schema_ddl, rows):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        arrow_table(schema, [dict(zip(schema.names, row)) for row in rows])
    )


def star(spark, facts, **tables):
    """Create star schema DataFrames keyed by table name. Omitted dimensions default to one row with key 1."""
    rows_by_table = {
        FACTS: facts,
        **{dimension.table: [dimension_row(1)] for dimension in DIMENSIONS},
        **tables,
    }
    return {name: table(spark, name, rows_by_table[name]) for name in rows_by_table}


def write_table(path, name, rows):
    """Write rows to one Parquet file with the schema of the named input table."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(arrow_table(INPUT_SCHEMAS[name], rows), path)
    return str(path)


def write_tables(directory, tables):
    """Write all input tables to a directory and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def stage(warehouse, rows):
    """Make the lines the warehouse's staging table."""
    with warehouse.transaction() as transaction:
        transaction.replace(STAGING, table(warehouse.spark, STAGING, rows))
