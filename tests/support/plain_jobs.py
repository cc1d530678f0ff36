"""Pure Python, row-by-row reference implementations of the CSV jobs, used to verify the Spark jobs."""

import csv
import io
import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tillhouse.schemas import (
    DECIMAL_FIELD_TYPES,
    DATE_FIELDS,
    FIELDS,
    MEASURES,
    REQUIRED_FIELDS,
)


def csv_rows(content):
    buffer = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [row for row in csv.reader(buffer) if row]


def number(text):
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text or "", re.ASCII)
        else None
    )


def to_integer(value, bits):
    in_range = value is not None and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    return int(value) if in_range and value == int(value) else None


def round_to_decimal(value, decimal_type):
    limit = 10 ** (decimal_type.precision - decimal_type.scale)
    if value is None or abs(value) >= limit:
        return None
    value = value.quantize(Decimal(1).scaleb(-decimal_type.scale), ROUND_HALF_UP)
    return value if abs(value) < limit else None


def day(text, pattern=r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})"):
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        return match and date(
            **{name: int(digits) for name, digits in match.groupdict().items()}
        )
    except ValueError:
        return None


def check_header(file):
    header = next(iter(csv_rows(file["content"])), [])
    columns = [
        "_".join(re.findall("[A-Za-z0-9]+", raw_name)).lower() for raw_name in header
    ]
    counts = Counter(columns)
    return {
        "file_name": file["file_name"],
        "found_columns": columns,
        "extra_columns": [name for name in columns if name not in FIELDS],
        "missing_columns": sorted(name for name in FIELDS if counts[name] == 0),
        "repeated_columns": sorted(name for name in FIELDS if counts[name] > 1),
        "accepted": all(counts[name] == 1 for name in FIELDS),
    }


def deduplicate_records(files):
    """Return the first cleaned record for each row ID across the files, with measures as exact decimals."""
    records_by_id = {}
    for file in sorted(files, key=lambda file: file["file_name"]):
        header_check = check_header(file)
        columns = header_check["found_columns"]
        for row in csv_rows(file["content"])[1:] if header_check["accepted"] else []:
            trimmed = {name: text.strip() for name, text in zip(columns, row)}
            record = {
                name: (
                    None
                    if trimmed.get(name) in ("", "nan", "None")
                    else trimmed.get(name)
                )
                for name in FIELDS
            }
            record.update({name: day(record[name]) for name in DATE_FIELDS})
            record.update(
                {
                    name: number((record[name] or "").replace(",", ""))
                    for name in DECIMAL_FIELD_TYPES
                }
            )
            record.update(
                row_id=to_integer(number(record["row_id"]), 64),
                quantity=number(record["quantity"]),
            )
            if len(row) <= len(columns) and record["row_id"] is not None:
                records_by_id.setdefault(record["row_id"], record)
    return records_by_id.values()


def extract_records(file):
    for record in deduplicate_records([file]):
        quantity = to_integer(record["quantity"], 64)
        if quantity == record["quantity"]:
            amounts = {
                name: float(record[name])
                for name in DECIMAL_FIELD_TYPES
                if record[name] is not None
            }
            yield {
                "file_name": file["file_name"],
                **record,
                **amounts,
                "quantity": quantity,
            }


def staged(files):
    for record in deduplicate_records(files):
        measures = {
            name: round_to_decimal(record[name], decimal_type)
            for name, decimal_type in DECIMAL_FIELD_TYPES.items()
        }
        measures["quantity"] = to_integer(record["quantity"], 32)
        cast_failed = any(
            measures[name] is None and record[name] is not None for name in MEASURES
        )
        if record["order_id"] and record["order_date"] and not cast_failed:
            yield {**record, **measures}


def parse_processed_records(file):
    """Yield (error code, parsed record) for each record in a processed file."""
    for row in csv_rows(file["content"])[1:]:
        if len(row) != len(FIELDS):
            yield "field_count", None
            continue
        raw_values = {name: text or None for name, text in zip(FIELDS, row)}
        trimmed = {name: text.strip(" ") for name, text in zip(FIELDS, row)}
        parsed = {
            name: day(trimmed[name], r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)")
            for name in DATE_FIELDS
        }
        parsed.update(
            {
                name: round_to_decimal(number(trimmed[name]), decimal_type)
                for name, decimal_type in DECIMAL_FIELD_TYPES.items()
            }
        )
        for name, bits in (("row_id", 64), ("quantity", 32)):
            parsed[name] = (
                to_integer(number(trimmed[name]), bits)
                if trimmed[name].lstrip("+-").isdigit()
                else None
            )
        if not all(raw_values[name] for name in REQUIRED_FIELDS):
            yield "missing_required", None
        elif any(value is None and raw_values[name] for name, value in parsed.items()):
            yield "bad_value", None
        else:
            yield None, {**raw_values, **parsed, "source_file": file["file_name"]}


def log_entry(file):
    results = list(parse_processed_records(file))
    errors = {error for error, _ in results}
    valid_records = [record for _, record in results if record]
    if len({record["row_id"] for record in valid_records}) < len(valid_records):
        errors.add("repeated_row_id")
    severity_order = ("field_count", "missing_required", "bad_value", "repeated_row_id")
    status = next((error for error in severity_order if error in errors), "loaded")
    sales = (
        total(record["sales"] for record in valid_records)
        if status == "loaded"
        else None
    )
    return {
        "file_name": file["file_name"],
        "records": len(results),
        "status": status,
        "total_sales": sales,
    }


def loaded(files):
    records_by_id = {}
    for file in sorted(files, key=lambda file: file["file_name"]):
        if log_entry(file)["status"] == "loaded":
            for _, record in parse_processed_records(file):
                records_by_id.setdefault(record["row_id"], record)
    return list(records_by_id.values())


def total(amounts):
    non_null_amounts = [amount for amount in amounts if amount is not None]
    return sum(non_null_amounts) if non_null_amounts else None
