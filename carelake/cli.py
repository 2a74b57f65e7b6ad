"""The command line: rebuild a warehouse, inspect a delivery, and run queries, SQL and streams."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from carelake.audits.inventory import register_tables, warehouse_catalog
from carelake.catalog import QUERIES, STREAMS
from carelake.domain import CALENDAR, REPORTING_PERIOD, Period
from carelake.operators.frames import create_local_dataframe
from carelake.plans.gold import open_star, register_views
from carelake.plans.layout import Layer, Warehouse
from carelake.plans.rebuild import LAYERS, rebuild_warehouse
from carelake.plans.replay import replay_quarantine
from carelake.plans.sync import sync_warehouse
from carelake.semantic.axes import AXES
from carelake.semantic.dashboard import compute_all_measures, dashboard_refresh
from carelake.semantic.security import (
    ROLES,
    ConflictingAccessError,
    read_users,
    apply_row_level_security,
)
from carelake.semantic.selection import Selection
from carelake.session import build_session, local_session
from carelake.sources.delivery import schema_drift_report, source_catalog

_ROLES_BY_NAME = {role.name: role for role in ROLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in (QUERIES | STREAMS).items():
            print(
                f"{'query' if name in QUERIES else 'stream':6} {name:32} {inspect.getdoc(job).splitlines()[0]}"
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("carelake").setLevel(logging.INFO)
    spark = local_session(args.cores) if args.cores else build_session()
    try:
        return args.run(spark, args)
    except (
        AnalysisException,
        ConflictingAccessError,
        FileNotFoundError,
        ValueError,
    ) as error:
        print(f"carelake: {error}", file=sys.stderr)
        return 1


def _cmd_rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    calendar = Period(*args.calendar)
    result = rebuild_warehouse(
        spark,
        args.delivery,
        args.warehouse,
        args.run_timestamp,
        args.last_layer,
        args.month_first,
        calendar,
    )
    _output_result(result.inventory().orderBy("layer", "table_name"), args)
    return 1 if args.last_layer == "Gold" and not result.gold else 0


def _cmd_sync(spark: SparkSession, args: argparse.Namespace) -> int:
    report_df = sync_warehouse(
        spark, args.delivery, args.warehouse, args.run_timestamp, Period(*args.calendar)
    )
    return _output_result(report_df.orderBy("layer", "table_name"), args)


def _cmd_replay(spark: SparkSession, args: argparse.Namespace) -> int:
    released_counts = replay_quarantine(
        spark, args.warehouse, dict(args.correct), args.run_timestamp
    )
    return _output_result(
        create_local_dataframe(
            spark, released_counts.items(), "source string, released_rows long"
        ),
        args,
    )


def _cmd_tables(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(warehouse_catalog(spark, args.warehouse, args.delivery), args)


def _cmd_catalog(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(source_catalog(spark, args.delivery), args)


def _cmd_drift(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(
        schema_drift_report(spark, args.delivery).orderBy("source", "version"), args
    )


def _cmd_dashboard(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(
        dashboard_refresh(
            spark, args.warehouse, args.warehouse, Period(args.start, args.end)
        ),
        args,
    )


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> int:
    return _output_result(QUERIES[args.name](spark, args.warehouse), args)


def _cmd_measures(spark: SparkSession, args: argparse.Namespace) -> int:
    period = Period(args.start, args.end)
    selection = Selection(
        regions=args.region,
        communities=args.community,
        care_levels=args.care_level,
        period=period,
    )
    measures_df = compute_all_measures(
        _load_star_for_user(spark, args), args.by, selection
    )
    return _output_result(
        measures_df.orderBy(*args.by) if args.by else measures_df, args
    )


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.user is None:
        register_tables(Warehouse(spark, args.warehouse))
    else:
        # Bronze and Silver have no row-level security, so use a session without their views and disable SQL on files.
        spark = spark.newSession()
        spark.conf.set("spark.sql.runSQLOnFiles", "false")
    if args.user is not None or not any(
        folder.names() for folder in Warehouse(spark, args.warehouse).layers.values()
    ):
        register_views(_load_star_for_user(spark, args))
    return _output_result(spark.sql(args.statement), args)


def _cmd_stream(spark: SparkSession, args: argparse.Namespace) -> int:
    job = STREAMS[args.name](spark, args.inbox, args.root)
    if args.every:
        job.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
    return _output_result(job.result(), args)


def _load_star_for_user(spark: SparkSession, args: argparse.Namespace) -> Layer:
    star = open_star(spark, args.warehouse)
    if args.user is None:
        return star
    role = _ROLES_BY_NAME[args.role]
    return apply_row_level_security(
        star, read_users(spark, args.warehouse, role), role, args.user
    )


def _output_result(df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    common_parser.add_argument(
        "--output", help="store the whole result as Parquet in this new folder"
    )
    common_parser.add_argument(
        "--rows", type=int, default=40, help="rows to print without --output"
    )
    user_parser = argparse.ArgumentParser(add_help=False)
    user_parser.add_argument(
        "--user", help="see the star as the director with this email"
    )
    user_parser.add_argument(
        "--role",
        choices=_ROLES_BY_NAME,
        default="region",
        help="the access list to find the user in",
    )
    timestamp_parser = argparse.ArgumentParser(add_help=False)
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S")
    timestamp_parser.add_argument(
        "--run-timestamp", default=now, help="ISO time of the run; now by default"
    )
    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument("delivery")
    load_parser.add_argument("warehouse")
    load_parser.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=[CALENDAR.start, CALENDAR.end],
        metavar=("FIRST", "LAST"),
        help="the days of the date dimension",
    )
    period_parser = argparse.ArgumentParser(add_help=False)
    period_parser.add_argument(
        "--start", type=date.fromisoformat, default=REPORTING_PERIOD.start
    )
    period_parser.add_argument(
        "--end", type=date.fromisoformat, default=REPORTING_PERIOD.end
    )

    parser = argparse.ArgumentParser(prog="carelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and streams")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[common_parser, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    rebuild_parser = add_command(
        "rebuild",
        _cmd_rebuild,
        "replace a warehouse with the content of a delivery",
        load_parser,
        timestamp_parser,
    )
    rebuild_parser.add_argument("--last-layer", choices=LAYERS, default="Gold")
    rebuild_parser.add_argument(
        "--month-first", action="store_true", help="also read dates such as 3/7/2025"
    )
    add_command(
        "sync",
        _cmd_sync,
        "update a warehouse with a delivery's new, changed and withdrawn files",
        load_parser,
        timestamp_parser,
    )

    replay_parser = add_command(
        "replay",
        _cmd_replay,
        "release quarantined rows under corrected community ids",
        timestamp_parser,
    )
    replay_parser.add_argument("warehouse")
    replay_parser.add_argument(
        "--correct", nargs=2, action="append", required=True, metavar=("WRONG", "RIGHT")
    )

    tables_parser = add_command(
        "tables",
        _cmd_tables,
        "list a warehouse's tables and columns, and the absent tables",
    )
    tables_parser.add_argument("warehouse")
    tables_parser.add_argument(
        "--delivery", help="also expect a table for every source in this folder"
    )

    add_command(
        "catalog", _cmd_catalog, "list a delivery's files and their problems"
    ).add_argument("delivery")
    add_command(
        "drift", _cmd_drift, "list the header versions in a delivery"
    ).add_argument("delivery")
    add_command(
        "dashboard",
        _cmd_dashboard,
        "refresh a warehouse's dashboard tables",
        period_parser,
    ).add_argument("warehouse")

    query_parser = add_command("query", _cmd_query, "run a report, audit or model")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("warehouse")

    measures_parser = add_command(
        "measures",
        _cmd_measures,
        "evaluate all measures under filters",
        user_parser,
        period_parser,
    )
    measures_parser.add_argument("warehouse")
    measures_parser.add_argument("--by", nargs="+", choices=AXES, default=[])
    for option in ("--region", "--community", "--care-level"):
        measures_parser.add_argument(option, nargs="+")

    sql_parser = add_command(
        "sql",
        _cmd_sql,
        "run Spark SQL over the stored tables, or over a user's star",
        user_parser,
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")

    stream_parser = add_command(
        "stream", _cmd_stream, "let a streaming job catch up, or keep it running"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument(
        "root", help="where the job keeps its tables and checkpoints"
    )
    stream_parser.add_argument(
        "--every", help='keep polling at this interval, such as "5 minutes"'
    )
    return parser
