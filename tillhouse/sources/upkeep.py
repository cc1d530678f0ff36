"""Warehouse maintenance: small-file compaction and detection of unreferenced data folders."""

from __future__ import annotations

import re

from tillhouse.sources.snapshot import Snapshot
from tillhouse.sources.storage import StoragePath
from tillhouse.sources.warehouse import Transaction

_VERSION_FOLDER = re.compile(r"v(\d+)-[0-9a-f]+")


def compact(transaction: Transaction, name: str) -> int:
    """Compact a table's small files and return its row count.

    Rows are sorted by ``row_id``, or by the first column if it is absent, so later merges rewrite fewer files.
    """
    df = transaction[name]
    sort_key = "row_id" if "row_id" in df.columns else df.columns[0]
    return transaction.replace(
        name, df.orderBy(sort_key), file_format=transaction.tables[name].file_format
    )


def find_unreferenced_folders(snapshot: Snapshot) -> list[str]:
    """Return data folders referenced only by earlier snapshots or orphaned by failed jobs.

    The library never deletes them because they may still have active readers; cleanup is left to a retention
    policy. Folders belonging to an in-progress load are excluded.
    """
    relative_paths = (
        path.removeprefix(f"{snapshot.root}/")
        for table in snapshot.tables.values()
        for path in table.paths
    )
    referenced = {"/".join(path.split("/")[:2]) for path in relative_paths}
    unreferenced = []
    for folder in map(str, StoragePath(snapshot.spark, snapshot.root).matches("*/v*")):
        match = _VERSION_FOLDER.fullmatch(folder.rpartition("/")[2])
        if (
            match
            and int(match[1]) <= snapshot.version
            and folder.removeprefix(f"{snapshot.root}/") not in referenced
        ):
            unreferenced.append(folder)
    return unreferenced
