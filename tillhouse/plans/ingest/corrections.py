"""Corrections that never reach the warehouse, because only the first record of a row id counts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.differences import find_differing_fields
from tillhouse.plans.ingest.cleaning import (
    DUPLICATE,
    find_repeated_ids,
    judge_for_extract,
    with_double_amounts,
    with_row_id,
)
from tillhouse.plans.ingest.raw_input import LINEAGE, RawInput, from_split_records
from tillhouse.schemas import FIELDS, RAW_LINES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_table


def find_discarded_corrections(raw: RawInput) -> DataFrame:
    """Return duplicates that differ from the first record with the same row id, along with the changed fields.

    Values are compared after cleaning, so duplicates that differ only in formatting are not reported.
    Only records with a duplicated row id are cleaned.
    """
    duplicate_ids = find_repeated_ids(raw)
    duplicate_input = replace(
        raw, records=with_row_id(raw.records).join(duplicate_ids, "id", "left_semi")
    )
    validated = with_double_amounts(
        judge_for_extract(duplicate_input, repeated_ids=duplicate_ids)
    )
    versions = materialize(
        validated.select(*LINEAGE, "row_id", "reason", F.struct(*FIELDS).alias("sent")),
        "versions",
    )

    is_duplicate = F.col("reason").eqNullSafe(DUPLICATE)
    originals = versions.filter(~is_duplicate).selectExpr(
        "row_id", "line_no AS first_line_no", "sent AS first_sent"
    )
    corrections = (
        versions.filter(is_duplicate)
        .join(originals, "row_id")
        .filter("sent != first_sent")
    )
    changed_fields = find_differing_fields("sent", "first_sent", FIELDS).alias(
        "changed_fields"
    )
    return corrections.select(
        "line_no", "source_file", "row_id", "first_line_no", changed_fields
    )


def audit_discarded_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw export records that are dropped as duplicates even though they contain changed values."""
    return find_discarded_corrections(
        from_split_records(read_table(spark, data_dir, RAW_LINES))
    )
