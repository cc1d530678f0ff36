"""Reference SQL implementations of the named queries, in DuckDB's dialect.

They are stored in the ``sql`` folder of each query's package and are not tuned for scale, which makes them an
independent check of the Spark jobs. A ``{{name}}`` placeholder includes the statement with that name.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the statement in ``<name>.sql``, recursively expanding its includes."""
    return _INCLUDE.sub(
        lambda match: f"(\n{load_sql(match[1])})",
        SQL_FILES[name].read_text(encoding="utf-8"),
    )
