"""Registration of warehouse tables as views in the Spark SQL catalog."""

from __future__ import annotations

import posixpath

from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.stored_table import StoredTable

DEFAULT_NAMESPACE = "retail"


def publish_views(snapshot: Snapshot, namespace: str = DEFAULT_NAMESPACE) -> None:
    """Create or replace a view for each Parquet table, e.g. ``retail.fact_sales``, creating the database if needed.

    The views are pinned to this snapshot until they are republished. They persist if the catalog is backed
    by a metastore; otherwise they last until the session ends.
    """
    # Dropping a database deletes its directory, so keep that location separate from the table data.
    snapshot.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {{folder}}",
        folder=f"{snapshot.root}/_catalog",
    )
    for name, table in snapshot.tables.items():
        if table.file_format == "parquet":
            snapshot.spark.sql(
                f"CREATE OR REPLACE VIEW {_quote_identifier(namespace)}.{_quote_identifier(name)} AS {_build_select_sql(table)}"
            )


def _build_select_sql(table: StoredTable) -> str:
    if not table.paths:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
            for field in table.schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    parent_dir = posixpath.commonprefix(table.paths).rpartition("/")[0]
    relative_paths = ",".join(
        path.removeprefix(f"{parent_dir}/") for path in table.paths
    )
    path_glob = f"{parent_dir}/{{{relative_paths}}}"
    return f"SELECT {', '.join(map(_quote_identifier, table.schema.names))} FROM parquet.{_quote_identifier(path_glob)}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
