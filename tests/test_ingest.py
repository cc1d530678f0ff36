"""Tests for the output, reporting and input validation of the extract, staging and load jobs."""

from datetime import date

import pytest

from tests.support.builders import (
    archive,
    line,
    stage,
    table,
    write_table,
)
from tests.support.results import collect_tuples
from tillhouse.plans.ingest.staging import fill_missing_source_file
from tillhouse.schemas import RAW_FILES, STAGING


def write_archive(directory, contents):
    return write_table(directory / "files.parquet", RAW_FILES, archive(contents))


def test_null_source_file_is_backfilled_only_once(warehouse):
    stage(warehouse, [line(1, source_file=None), line(2, source_file=""), line(3)])
    for loaded_path in ("in/first.csv", "in/second.csv"):
        with warehouse.transaction() as transaction:
            fill_missing_source_file(transaction, loaded_path)
    assert collect_tuples(warehouse[STAGING], "row_id", "source_file") == [
        (1, "first.csv"),
        (2, ""),
        (3, "old.csv"),
    ]
    assert warehouse.snapshot().version == 2
