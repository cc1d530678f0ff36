"""Load a retail sales warehouse from order exports, check it and report on it."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import JobRefused, require_no_violations
from tillhouse.functions.dates import DATE_FORMAT_PATTERNS
from tillhouse.plans.ingest.deliveries import deliver
from tillhouse.plans.ingest.extract import extract_orders, extract_uploads
from tillhouse.plans.ingest.load import (
    LOAD_VIOLATIONS,
    load_batch,
    load_delivery,
    load_files,
)
from tillhouse.plans.ingest.raw_input import USUAL_FORMAT, ExportFormat
from tillhouse.plans.model.star import rebuild_star, update_star
from tillhouse.plans.quality.checks import QUALITY_REPORT
from tillhouse.plans.quality.constraints import validate_star
from tillhouse.plans.refresh import publish_reports, refresh
from tillhouse.plans.reports.kpis import KPIS
from tillhouse.queries import discover_named_queries
from tillhouse.session import build_session
from tillhouse.sources.catalog import DEFAULT_NAMESPACE, publish_views
from tillhouse.sources.upkeep import compact, find_unreferenced_folders
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.ingest import load_arriving_files
from tillhouse.streaming.sink import run_available_now

INFER = "infer"
MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 1 if its input is missing or was refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        args.run(args)
    except (JobRefused, FileNotFoundError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(args: Namespace) -> None:
    """Take raw data all the way to the star schema and its reports."""
    refresh(
        _spark(args),
        args.raw,
        args.warehouse,
        export_format=_build_export_format(args),
        incremental=args.incremental,
        strict=args.strict,
        namespace=args.namespace,
        run_id=args.run_id,
    )


def _extract(args: Namespace) -> None:
    """Clean raw data into processed CSV files."""
    extract = extract_uploads if args.per_file else extract_orders
    print(
        json.dumps(
            asdict(
                extract(_spark(args), args.raw, args.output, _build_export_format(args))
            )
        )
    )


def _load(args: Namespace) -> None:
    """Replace staging by processed CSV files, or by the output of an extract."""
    warehouse = _open_warehouse(args)
    if args.all_or_nothing:
        print(json.dumps(asdict(load_batch(warehouse, args.processed, args.encoding))))
        require_no_violations(warehouse[LOAD_VIOLATIONS], "the batch was not loaded")
    else:
        load = load_delivery if args.quarantine else load_files
        print(
            json.dumps({"loaded_rows": load(warehouse, args.processed, args.encoding)})
        )


def _deliver(args: Namespace) -> None:
    """Extract raw data and load the result, logging the run in the table delivery_runs."""
    print(
        json.dumps(
            {
                "loaded_rows": deliver(
                    _open_warehouse(args),
                    args.raw,
                    args.processed,
                    _build_export_format(args),
                )
            }
        )
    )


def _star(args: Namespace) -> None:
    """Bring the dimensions and the fact table in line with staging."""
    with _open_warehouse(args).transaction() as transaction:
        (update_star if args.incremental else rebuild_star)(
            transaction, strict=args.strict
        )


def _report(args: Namespace) -> None:
    """Store and show the seven KPI reports and the quality checks."""
    with _open_warehouse(args).transaction() as transaction:
        publish_reports(transaction)
    for kpi in KPIS:
        print(kpi.table)
        _show(transaction[kpi.table].orderBy(kpi.order))
    print(QUALITY_REPORT)
    _show(transaction[QUALITY_REPORT])


def _audit(args: Namespace) -> None:
    """Fail unless the star has its required fields, unique keys and foreign keys."""
    validate_star(_open_warehouse(args).snapshot())


def _watch(args: Namespace) -> None:
    """Load processed CSV files as they arrive in a folder, each exactly once."""
    writer = load_arriving_files(
        args.folder, _open_warehouse(args), encoding=args.encoding
    )
    if args.once:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=args.every).start().awaitTermination()


def _sql(args: Namespace) -> None:
    """Run a SQL query on the warehouse, whose tables go by names like retail.fact_sales."""
    snapshot = _open_warehouse(args).snapshot()
    publish_views(snapshot, args.namespace)
    _write_or_show(snapshot.spark.sql(args.statement), args.output)


def _query(args: Namespace) -> None:
    """Run a named query on a warehouse or on a folder of Parquet tables."""
    query = discover_named_queries().get(args.name)
    if query is None:
        raise JobRefused(
            f"there is no query {args.name}; 'tillhouse queries' lists them"
        )
    _write_or_show(query(_spark(args), args.data_dir), args.output)


def _queries(args: Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(discover_named_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _compact(args: Namespace) -> None:
    """Rewrite a table that many small loads have fragmented."""
    with _open_warehouse(args).transaction() as transaction:
        compact(transaction, args.table)


def _outdated(args: Namespace) -> None:
    """List the data folders that the current tables no longer use."""
    for folder in find_unreferenced_folders(_open_warehouse(args).snapshot()):
        print(folder)


def _spark(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_spark(args), args.warehouse)


def _build_export_format(args: Namespace) -> ExportFormat:
    layout = None if args.date_layout == INFER else args.date_layout
    return ExportFormat(layout, args.encoding, args.time_of_day, tuple(args.missing))


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _build_parser() -> ArgumentParser:
    files, raw, star, result = (ArgumentParser(add_help=False) for _ in range(4))
    files.add_argument(
        "--encoding", choices=["UTF-8", "ISO-8859-1"], default=USUAL_FORMAT.encoding
    )
    raw.add_argument(
        "--date-layout",
        choices=[*DATE_FORMAT_PATTERNS, INFER],
        default=USUAL_FORMAT.date_layout,
    )
    raw.add_argument(
        "--time-of-day",
        action="store_true",
        help="accept dates that are followed by a time",
    )
    raw.add_argument(
        "--missing",
        action="append",
        default=[],
        metavar="TEXT",
        help="one more spelling of no value",
    )
    star.add_argument(
        "--incremental",
        action="store_true",
        help="merge into the existing tables, keeping their keys",
    )
    star.add_argument(
        "--strict",
        action="store_true",
        help="fail instead of setting doubtful rows aside",
    )
    result.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing the first",
    )

    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], arguments: str, *options: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__, parents=options
        )
        for argument in arguments.split():
            added.add_argument(argument)
        added.set_defaults(run=run)
        return added

    whole_chain = command(_refresh, "raw warehouse", files, raw, star)
    whole_chain.add_argument(
        "--namespace", help="also publish the tables as views in this database"
    )
    whole_chain.add_argument(
        "--run-id", help="repeat the id of a stopped run to resume it"
    )
    extract = command(_extract, "raw output", files, raw)
    extract.add_argument(
        "--per-file",
        action="store_true",
        help="treat each file as an upload of its own",
    )
    load = command(_load, "processed warehouse", files).add_mutually_exclusive_group()
    load.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad lines aside, as for an extract's output",
    )
    load.add_argument(
        "--all-or-nothing",
        action="store_true",
        help="let one bad record refuse all files",
    )
    command(_deliver, "raw processed warehouse", files, raw)
    command(_star, "warehouse", star)
    command(_report, "warehouse")
    command(_audit, "warehouse")
    watch = command(_watch, "folder warehouse", files)
    watch.add_argument(
        "--every", default="1 minute", help="how often to look for new files"
    )
    watch.add_argument(
        "--once", action="store_true", help="load what has arrived, then stop"
    )
    command(_sql, "warehouse statement", result).add_argument(
        "--namespace", default=DEFAULT_NAMESPACE
    )
    command(_query, "name data_dir", result)
    command(_queries, "")
    command(_compact, "warehouse table")
    command(_outdated, "warehouse")
    return parser
