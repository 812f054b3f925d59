"""Command-line interface to load and refresh the warehouse, run queries and inspect stored tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelens.catalog import QUERIES
from hirelens.errors import InputError
from hirelens.files import Location
from hirelens.functions.rules import RISK_THRESHOLD_DAYS, SNAPSHOT_DATE
from hirelens.plans import incremental
from hirelens.plans.refresh import STATUS_REPORT, RefreshRun, new_run_id
from hirelens.reports.serving import REPORTS, serve_report
from hirelens.session import build_session
from hirelens.sources.extracts import ingest_extract
from hirelens.sources.schemas import COLUMNS
from hirelens.sources.tables import SourceTables, read_validated
from hirelens.streaming.jobs import JOBS_BY_TABLE
from hirelens.warehouse.store import Warehouse
from hirelens.warehouse.views import register_views

DEFAULT_SHOW_ROWS = 50

EXIT_REJECTED = 1
EXIT_BAD_INPUT = 2

_OPTION_TYPES = {int: int, date: date.fromisoformat}

log = logging.getLogger("hirelens")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(build_session(), options) or 0
    except (InputError, FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    sources = SourceTables(spark, options.source_dir)
    warehouse = Warehouse(spark, options.warehouse_dir)
    log.info("run %s; if it stops, resume it with --run-id", options.run_id)
    if options.database:
        register_views(warehouse, options.database)
    loads = RefreshRun(
        sources, warehouse, options.threshold_days, options.run_id, options.with_reports
    ).attempt()
    warehouse.report(STATUS_REPORT).read().show(truncate=False)
    return 0 if all(load.accepted for load in loads.values()) else EXIT_REJECTED


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    def run_query() -> DataFrame:
        SourceTables(spark, options.source_dir).verified()
        kwargs = {
            parameter.name: getattr(options, parameter.name)
            for parameter in _get_query_options(options.query)
        }
        return QUERIES[options.query](spark, options.source_dir, **kwargs)

    _output_result(spark, options, run_query)


def _serve(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(
        spark,
        options,
        lambda: serve_report(
            Warehouse(spark, options.warehouse_dir), options.report, options.month
        ),
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_views(Warehouse(spark, options.warehouse_dir))
    _output_result(spark, options, lambda: spark.sql(options.statement))


def _output_result(
    spark: SparkSession,
    options: argparse.Namespace,
    build_result: Callable[[], DataFrame],
) -> None:
    """Print or write a result, failing before computing it if the output path already exists."""
    if not options.output:
        build_result().show(options.rows, truncate=False)
    elif Location(spark, options.output).exists():
        raise FileExistsError(f"{options.output} exists already; name a new folder")
    else:
        build_result().write.parquet(options.output)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    records = ingest_extract(
        options.path, options.table, Warehouse(spark, options.warehouse_dir)
    )
    records.groupBy("is_rejected").count().show()


def _merge_events(spark: SparkSession, options: argparse.Namespace) -> None:
    events = read_validated(spark, options.path, "fact_stage_event")
    for apply_load in (
        incremental.merge_sla_load,
        incremental.upsert_application_status,
    ):
        table = apply_load(
            Warehouse(spark, options.warehouse_dir), events, options.load_number
        )
        log.info("%s holds load %d", table.location.uri, options.load_number)


def _backfill_spend(spark: SparkSession, options: argparse.Namespace) -> None:
    corrected = read_validated(spark, options.path, "fact_job_board_daily")
    incremental.backfill_spend(
        Warehouse(spark, options.warehouse_dir), corrected, options.first, options.last
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    sources = SourceTables(spark, options.source_dir)
    JOBS_BY_TABLE[options.table].catch_up(
        sources.folder, sources, Warehouse(spark, options.warehouse_dir)
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    Warehouse(spark, options.warehouse_dir).table(options.table).read().show(
        options.rows, truncate=False
    )


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in (
        Warehouse(spark, options.warehouse_dir).table(options.table).unused_folders()
    ):
        print(folder)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _get_query_options(query_name: str) -> list[inspect.Parameter]:
    parameters = inspect.signature(QUERIES[query_name]).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=DEFAULT_SHOW_ROWS,
        help="how many rows to print otherwise",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hirelens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    refresh = commands.add_parser(
        "refresh", help="audit the sources, then publish all dimensions and marts"
    )
    refresh.add_argument("source_dir")
    refresh.add_argument("warehouse_dir")
    refresh.add_argument("--threshold-days", type=int, default=RISK_THRESHOLD_DAYS)
    refresh.add_argument(
        "--run-id", default=new_run_id(), help="that of a stopped run, to resume it"
    )
    refresh.add_argument(
        "--with-reports", action="store_true", help="also save the checks of each table"
    )
    refresh.add_argument(
        "--database",
        help="keep a view of each table in this database of the session's catalog",
    )
    refresh.set_defaults(command=_refresh)

    run = commands.add_parser("run", help="run one query; `run --help` lists them")
    run.set_defaults(command=_run)
    queries = run.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, function in QUERIES.items():
        query = queries.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        query.add_argument("source_dir")
        _add_output_arguments(query)
        for option in _get_query_options(name):
            flag = "--" + option.name.replace("_", "-")
            query.add_argument(
                flag,
                type=_OPTION_TYPES.get(option.annotation, str),
                default=option.default,
            )

    serve = commands.add_parser(
        "serve",
        help="give the dashboard's figures, or a report, from the published marts",
    )
    serve.add_argument("warehouse_dir")
    serve.add_argument(
        "--report", choices=sorted(REPORTS), metavar="QUERY", help="one of: %(choices)s"
    )
    serve.add_argument(
        "--month",
        type=_parse_month,
        default=SNAPSHOT_DATE,
        help="the snapshot, like 2026-03",
    )
    _add_output_arguments(serve)
    serve.set_defaults(command=_serve)

    sql = commands.add_parser(
        "sql", help="run a SQL statement that names published dimensions and marts"
    )
    sql.add_argument("warehouse_dir")
    sql.add_argument("statement")
    _add_output_arguments(sql)
    sql.set_defaults(command=_sql)

    ingest = commands.add_parser(
        "ingest", help="store a CSV extract, setting unreadable records aside"
    )
    ingest.add_argument("table", choices=COLUMNS)
    ingest.add_argument("path")
    ingest.add_argument("warehouse_dir")
    ingest.set_defaults(command=_ingest)

    merge = commands.add_parser(
        "merge-events",
        help="fold one load of stage events into the tables kept from them",
    )
    merge.add_argument(
        "load_number", type=int, help="a load whose number is already there is skipped"
    )
    merge.add_argument("path")
    merge.add_argument("warehouse_dir")
    merge.set_defaults(command=_merge_events)

    backfill = commands.add_parser(
        "backfill-spend", help="rebuild months of the spend rollup from corrected rows"
    )
    backfill.add_argument("first", type=_parse_month, help="like 2025-01")
    backfill.add_argument("last", type=_parse_month)
    backfill.add_argument("path")
    backfill.add_argument("warehouse_dir")
    backfill.set_defaults(command=_backfill_spend)

    stream = commands.add_parser(
        "stream",
        help="bring a streamed table up to date with the files that have landed",
    )
    stream.add_argument("table", choices=JOBS_BY_TABLE)
    stream.add_argument("source_dir")
    stream.add_argument("warehouse_dir")
    stream.set_defaults(command=_stream)

    show = commands.add_parser(
        "show", help="print a stored table, or a report named like reports/row_counts"
    )
    show.add_argument("warehouse_dir")
    show.add_argument("table")
    show.add_argument("--rows", type=int, default=DEFAULT_SHOW_ROWS)
    show.set_defaults(command=_show)

    unused = commands.add_parser(
        "unused", help="list the data folders that a table no longer needs"
    )
    unused.add_argument("warehouse_dir")
    unused.add_argument("table")
    unused.set_defaults(command=_list_unused_folders)
    return parser
