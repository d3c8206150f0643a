"""The command line: one subcommand per job, for any scheduler to call."""

import json
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotgrid.catalog import QUERIES
from slotgrid.errors import ConfigurationError, SlotgridError
from slotgrid.functions.clock import REFRESH_INTERVAL
from slotgrid.plans.enrollment.report import publish_enrollment
from slotgrid.plans.occupancy.report import publish_occupancy
from slotgrid.plans.reminders.campaigns import run_campaign, send_reminders
from slotgrid.plans.reminders.outbox import deduplicate_users, render_outbox
from slotgrid.plans.schedule.load import SCHEDULE_HEADERS, refresh_schedule
from slotgrid.plans.worksheets.remote import (
    Service,
    mirror_worksheet,
    rewrite_worksheet,
)
from slotgrid.session import build_session
from slotgrid.sinks.database import BATCH_SIZE, DatabaseTable
from slotgrid.sinks.delivery import Quota, contact_nobody
from slotgrid.sources.database import (
    Database,
    DatabaseSources,
    extract_live_snapshot,
    extract_snapshot,
)
from slotgrid.sources.exports import ExportFolder
from slotgrid.sources.schemas import SIGNUPS
from slotgrid.sources.tables import ParquetSources, Sources
from slotgrid.storage.table import Table
from slotgrid.streaming import enrollment, occupancy, reminders
from slotgrid.streaming.runner import STATE_PARTITIONS, Runner, read_parquet_stream

STREAMS = (
    "enrollment",
    "rates",
    "changes",
    "occupancy",
    "slots",
    "outbox",
    "status",
    "responses",
)

_TABLES_HELP = "folder that holds <table name>.parquet"
_PROPERTIES_HELP = "JSON file with the connection's user, password and other properties"
_PAIR_ARG_KWARGS = {"nargs": 2, "action": "append", "default": []}
_SENDER_ARG_KWARGS = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}

_log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit status is 1 if a job refuses its input or its setup."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("slotgrid").setLevel(logging.INFO)
    try:
        options.run(
            build_session(f"slotgrid {options.command}", dict(options.conf)), options
        )
    except SlotgridError as error:
        _log.error("%s", error)
        return 1
    return 0


def _enrollment(spark: SparkSession, options: Namespace) -> None:
    """Replace OUTPUT/worksheet with sign-ups per start time and seminar."""
    cells = _publish_report(publish_enrollment, spark, options)
    if options.client:
        rewrite_worksheet(
            cells, options.worksheet_id, options.client, Quota(options.per_minute, 60)
        )


def _occupancy(spark: SparkSession, options: Namespace) -> None:
    """Write booked and free counseling slots over OUTPUT/worksheet."""
    _publish_report(publish_occupancy, spark, options)


def _publish_report(
    publish: Callable, spark: SparkSession, options: Namespace
) -> DataFrame:
    worksheet, set_aside, mirrored = _get_output_tables(
        spark, options, "worksheet", "set_aside", "mirrored"
    )
    cells = publish(
        _build_sources(spark, options), worksheet, set_aside, strict=options.strict
    )
    if options.sender:
        mirror_worksheet(
            cells, Service(options.sender, Quota(options.per_minute, 60)), mirrored
        )
    return cells


def _schedule(spark: SparkSession, options: Namespace) -> None:
    """Replace OUTPUT/schedule, or a database table, with the programme worksheets."""
    if options.exports:
        exports = ExportFolder(spark, options.exports)
        exports.require_well_formed()
        sheets = exports.worksheets()
    else:
        sheets = ParquetSources(spark, options.tables).schedule_sheets
    target, quarantine = _get_output_tables(spark, options, "schedule", "quarantine")
    if options.jdbc_url:
        target = DatabaseTable(
            spark, _build_database(options), options.db_table, options.batch_size
        )
    headers = dict(options.header or SCHEDULE_HEADERS)
    refresh_schedule(sheets, target, quarantine, headers, strict=options.strict)


def _remind(spark: SparkSession, options: Namespace) -> None:
    """Send reminders through a sender of your own; without one, rehearse in OUTPUT/dry_run."""
    users = _build_sources(spark, options).users
    quota = Quota(options.per_second, 1, options.lanes) if options.per_second else None
    # A rehearsal has tables of its own, so the real run does not take its users for reached.
    folder, sender = (
        ("", options.sender) if options.sender else ("dry_run/", contact_nobody)
    )
    names = [folder + name for name in ("outbox", "receipts", "send_log")]
    outbox, receipts, log = _get_output_tables(spark, options, *names)
    if options.campaign:
        messages = render_outbox(deduplicate_users(users))
        run_campaign(messages, options.campaign, outbox, log, sender, quota)
    else:
        send_reminders(users, outbox, receipts, sender=sender, quota=quota)


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Store the result of a SQL query as OUTPUT/snapshot."""
    (snapshot,) = _get_output_tables(spark, options, "snapshot")
    extract = extract_live_snapshot if options.live else extract_snapshot
    extract(_build_database(options), options.sql, snapshot, options.split_by)


def _follow(spark: SparkSession, options: Namespace) -> None:
    """Keep OUTPUT/STREAM current from Parquet files that arrive in INBOX/<table name>."""
    _start_stream(spark, options).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query, and show its first rows or store it as OUTPUT/NAME."""
    rows = QUERIES[options.name](spark, options.tables)
    if options.output:
        _get_output_tables(spark, options, options.name)[0].replace(rows)
    else:
        rows.show()


def _start_stream(spark: SparkSession, options: Namespace) -> StreamingQuery:
    def inbox(table: str) -> DataFrame:
        return read_parquet_stream(spark, f"{options.inbox}/{table}", table)

    sources = ParquetSources(spark, options.tables)
    (table,) = _get_output_tables(spark, options, options.stream)
    interval = None if options.until_drained else options.interval
    checkpoint = f"{options.output}/{options.stream}_checkpoint"
    runner = Runner(checkpoint, interval, options.state_partitions)
    match options.stream:
        case "enrollment":
            return enrollment.refresh_enrollment_worksheet(
                inbox(SIGNUPS), sources, table, runner
            )
        case "rates":
            return enrollment.follow_signup_rates(
                inbox(SIGNUPS), sources.slots, table, runner
            )
        case "changes":
            changes = inbox("enrollment_changes")
            return enrollment.follow_signup_changes(changes, sources, table, runner)
        case "occupancy":
            changes = inbox("counseling_changes")
            return occupancy.refresh_occupancy_worksheet(
                changes, sources, table, runner
            )
        case "slots":
            return occupancy.follow_occupancy(
                inbox("counseling_changes"), sources, table, runner
            )
        case "outbox":
            return reminders.queue_reminders(inbox("bot_users"), table, runner)
        case "status":
            return reminders.follow_delivery_status(inbox("send_log"), table, runner)
        case "responses":
            return reminders.match_responses(
                inbox("send_log"), inbox(SIGNUPS), table, runner
            )
    raise ConfigurationError(f"there is no stream named {options.stream!r}")


def _build_sources(spark: SparkSession, options: Namespace) -> Sources:
    if options.tables:
        return ParquetSources(spark, options.tables)
    return DatabaseSources(spark, _build_database(options), options.db_schema)


def _build_database(options: Namespace) -> Database:
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return Database(options.jdbc_url, properties)


def _get_output_tables(
    spark: SparkSession, options: Namespace, *names: str
) -> list[Table]:
    return [Table(spark, f"{options.output}/{name}") for name in names]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="slotgrid", description="Reports, schedule loads and reminders."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        job = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        job.add_argument(
            "--output", required=run is not _query, help="folder for the job's tables"
        )
        job.add_argument(
            "--conf",
            **_PAIR_ARG_KWARGS,
            metavar=("KEY", "VALUE"),
            help="a Spark setting",
        )
        job.set_defaults(run=run)
        return job

    _add_report_options(report := command(_enrollment))
    report.add_argument(
        "--client",
        **_SENDER_ARG_KWARGS,
        help="also clear and rewrite a remote worksheet",
    )
    report.add_argument(
        "--worksheet-id", type=int, default=0, help="the worksheet of --client"
    )
    _add_report_options(command(_occupancy))
    _add_schedule_options(command(_schedule))
    _add_remind_options(command(_remind))
    _add_extract_options(command(_extract))
    _add_follow_options(command(_follow))
    query = command(_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--tables", required=True, help=_TABLES_HELP)
    return parser


def _add_source_options(job: ArgumentParser) -> None:
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help=_TABLES_HELP)
    source.add_argument("--jdbc-url", help="read the bot's database instead")
    job.add_argument("--jdbc-properties", type=Path, help=_PROPERTIES_HELP)
    job.add_argument("--db-schema", default="public", help="schema of the bot's tables")


def _add_report_options(job: ArgumentParser) -> None:
    _add_source_options(job)
    job.add_argument(
        "--strict", action="store_true", help="fail if two rows claim a cell"
    )
    job.add_argument(
        "--sender",
        **_SENDER_ARG_KWARGS,
        help="also send changed cells to a remote worksheet",
    )
    job.add_argument(
        "--per-minute", type=int, default=60, help="the spreadsheet service's quota"
    )


def _add_schedule_options(job: ArgumentParser) -> None:
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help=_TABLES_HELP)
    source.add_argument(
        "--exports", help="folder of CSV exports named <worksheet id>.csv"
    )
    job.add_argument("--jdbc-url", help="load this database instead of OUTPUT/schedule")
    job.add_argument("--jdbc-properties", type=Path, help=_PROPERTIES_HELP)
    job.add_argument("--db-table", default="schedule", help="the table to replace")
    job.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="rows per insert"
    )
    job.add_argument(
        "--header",
        **_PAIR_ARG_KWARGS,
        metavar=("HEADER", "COLUMN"),
        help="a column to load",
    )
    job.add_argument(
        "--strict", action="store_true", help="fail if a worksheet is invalid"
    )


def _add_remind_options(job: ArgumentParser) -> None:
    _add_source_options(job)
    job.add_argument("--sender", **_SENDER_ARG_KWARGS, help="sends one message")
    job.add_argument(
        "--campaign", help="write to each user once, however often this is rerun"
    )
    job.add_argument("--per-second", type=int, help="the chat service's quota")
    job.add_argument("--lanes", type=int, default=1, help="tasks that share the quota")


def _add_extract_options(job: ArgumentParser) -> None:
    job.add_argument("--jdbc-url", required=True, help="the database to read")
    job.add_argument("--jdbc-properties", type=Path, help=_PROPERTIES_HELP)
    job.add_argument("--sql", required=True, help="a SELECT statement")
    job.add_argument("--split-by", nargs="*", help="columns that divide the read")
    job.add_argument(
        "--live", action="store_true", help="read as of one instant while others write"
    )


def _add_follow_options(job: ArgumentParser) -> None:
    job.add_argument("stream", choices=STREAMS)
    job.add_argument("--tables", required=True, help=_TABLES_HELP)
    job.add_argument(
        "--inbox", required=True, help="folder with a subfolder per streamed table"
    )
    job.add_argument(
        "--state-partitions",
        type=int,
        default=STATE_PARTITIONS,
        help="fixed at the first start",
    )
    pace = job.add_mutually_exclusive_group()
    pace.add_argument(
        "--interval", default=REFRESH_INTERVAL, help="default: %(default)s"
    )
    pace.add_argument(
        "--until-drained", action="store_true", help="catch up, then stop"
    )
