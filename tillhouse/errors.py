"""Exceptions raised by Tillhouse jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

MAX_ERROR_EXAMPLES = 5
BAD_HEADER = "bad_header"


class JobRefused(Exception):
    """Base class for errors caused by invalid data or incorrect job usage."""


class InvalidFileError(JobRefused):
    """A required file is malformed. ``fault`` identifies the type of error."""

    def __init__(self, source: str, fault: str, details: str | None = None) -> None:
        self.fault = fault
        super().__init__(f"{source}: {details or fault}")


class MissingColumnsError(InvalidFileError):
    """Required columns are missing or duplicated in an input."""

    def __init__(
        self,
        source: str,
        found: Sequence[str],
        missing: Sequence[str],
        repeated: Sequence[str],
    ) -> None:
        self.missing = sorted(missing)
        self.repeated = sorted(repeated)
        details = f"missing columns {self.missing}, repeated columns {self.repeated}; found {list(found)}"
        super().__init__(source, BAD_HEADER, details)


class RuleViolationError(JobRefused):
    """Rows violate an enforced data quality rule."""

    def __init__(self, message: str, examples: Sequence[Row]) -> None:
        self.examples = list(examples)
        super().__init__(
            f"{message}, for example {[example.asDict() for example in examples]}"
        )


class TableNotFoundError(JobRefused):
    """A job needs a table that the warehouse does not have yet."""


class ConcurrentCommitError(JobRefused):
    """Another writer changed the warehouse while this transaction was open."""


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``RuleViolationError`` with example rows if ``violations_df`` is not empty."""
    examples = violations_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise RuleViolationError(message, examples)
