"""Publish, ingest, aggregate and analyse user events with Spark.

Every command exits with 0 on success and 1 on failure, so any scheduler can run it.
"""

import inspect
import signal
import sys
import threading
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any, NoReturn

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.catalog import LIVE_TABLES, REPORTS
from eventlake.functions.folders import (
    CHECKPOINT_ROOT,
    LAKE_ROOT,
    MESSAGES_ROOT,
    METRICS_ROOT,
    RAW_ROOT,
)
from eventlake.operators.new_members import NewMember
from eventlake.plans.chain import run_chain
from eventlake.plans.compaction import TARGET_FILE_BYTES, compact
from eventlake.plans.daily import run_days
from eventlake.plans.deduplication import deduplicate
from eventlake.plans.merge import merge_messages
from eventlake.plans.publish import publish_events
from eventlake.plans.quarantine import QUARANTINE_SCHEMA, quarantine
from eventlake.plans.recovery import recover
from eventlake.plans.refresh import refresh_count_mismatch_days, refresh_stale_days
from eventlake.plans.replay import replay
from eventlake.plans.validation import ValidationError, validate_days
from eventlake.schemas import APP_EVENTS
from eventlake.session import start_session
from eventlake.sources.calendar import ONE_DAY, days_between, today
from eventlake.sources.datasets import table_path
from eventlake.sources.messages import (
    MESSAGES_PER_TASK,
    TOPIC_NAME,
    MessageFolder,
    MessageLog,
    Topic,
)
from eventlake.sources.tables import MetricsTable, RawTable, TableError
from eventlake.streaming.landing import (
    LANDING_INTERVAL,
    adopt,
    count_landed_rows,
    last_batches,
    start_landing,
)
from eventlake.streaming.running import LIVE_TRIGGER_INTERVAL
from eventlake.streaming.user_tables import LiveNewcomers

PREVIEW_ROWS = 20

Handler = Callable[[SparkSession, Namespace], None]
Options = Callable[[ArgumentParser], object]

_HANDLED_ERRORS = (
    TableError,
    ValidationError,
    ValueError,
    OSError,
    PySparkException,
    Py4JJavaError,
)

_COMMANDS: list[tuple[str, Handler, Sequence[Options]]] = []


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code. Start a session if ``spark`` is not given."""
    args = _build_parser().parse_args(argv)
    try:
        args.handler(spark or start_session(f"eventlake {args.command}"), args)
    except _HANDLED_ERRORS as error:
        print(f"eventlake {args.command} failed: {error}", file=sys.stderr)
        return 1
    return 0


class _Parser(ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.exit(1, f"{self.format_usage()}{self.prog}: {message}\n")


def _build_parser() -> ArgumentParser:
    parser = _Parser(prog="eventlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_options in options:
            add_options(subparser)
    return parser


def _command(name: str, *options: Options) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS.append((name, handler, options))
        return handler

    return register


def _option(flag: str, help_text: str, **kwargs: Any) -> Options:
    if "default" in kwargs:
        help_text += " (default: %(default)s)"
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def _day(text: str) -> date:
    try:
        return datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        raise ArgumentTypeError(
            f"{text!r} is not a date of the form YYYY-MM-DD"
        ) from None


def _day_unless_empty(text: str) -> date | None:
    """Parse a date, or return None for the empty string schedulers pass for an unset variable."""
    return _day(text) if text else None


def _instant(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        raise ArgumentTypeError(f"{text!r} is not an ISO 8601 time") from None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _new_member(text: str) -> NewMember:
    path, colon, sql_type = text.partition(":")
    if not colon:
        raise ArgumentTypeError(
            f"{text!r} is not of the form PATH:TYPE, such as device.width:int"
        )
    return NewMember(path.replace(".", "_"), sql_type, path)


def _channel_options(parser: ArgumentParser) -> None:
    channel = parser.add_mutually_exclusive_group()
    _option("--messages", "a message folder", default=MESSAGES_ROOT)(channel)
    channel.add_argument("--bootstrap-servers", help="the Kafka brokers")
    parser.add_argument(
        "--topic", default=TOPIC_NAME, help="the topic (default: %(default)s)"
    )


def _source_options(parser: ArgumentParser) -> None:
    _channel_options(parser)
    kafka = parser.add_argument_group("reading from Kafka")
    kafka.add_argument(
        "--skip-lost-offsets", action="store_true", help="go on across lost offsets"
    )
    kafka.add_argument(
        "--max-messages-per-batch", type=int, help="bound each micro-batch"
    )
    kafka.add_argument(
        "--messages-per-task",
        type=int,
        default=MESSAGES_PER_TASK,
        help="split busy partitions",
    )


def _report_options(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", default=LAKE_ROOT, help="a dataset, or the root of a lake"
        )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        params = list(inspect.signature(report).parameters.values())[2:]
        for param in params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type={date: _day, datetime: _instant}[param.annotation],
                default=param.default,
                help="default: %(default)s",
            )
        subparser.set_defaults(
            report=report, parameters=[param.name for param in params]
        )


def _build_source(args: Namespace) -> MessageFolder | Topic:
    if not args.bootstrap_servers:
        return MessageFolder(args.messages)
    return Topic(
        args.bootstrap_servers,
        args.topic,
        args.skip_lost_offsets,
        args.max_messages_per_batch,
        args.messages_per_task,
    )


def _run_until_stopped(query: StreamingQuery) -> None:
    """Await termination. SIGINT or SIGTERM stops the query; it can resume from its checkpoint."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                query.stop()
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _show_preview(df: DataFrame, *order: str) -> None:
    (df.orderBy(*order) if order else df).show(PREVIEW_ROWS, truncate=60)


_RAW_OPTION = _option("--raw", "the raw table", default=RAW_ROOT)
_METRICS_OPTION = _option("--metrics", "the metrics table", default=METRICS_ROOT)
_TARGET_OPTION = _option("--target", "the table to write", required=True)
_DATES_OPTION = _option(
    "--dates", "the days to work on (default: all)", type=_day, nargs="+"
)
_DRAIN_OPTION = _option(
    "--drain", "process what is waiting, then end", action="store_true"
)
_DATE_OPTION = _option(
    "--date", "the day, YYYY-MM-DD (default: yesterday in UTC)", type=_day_unless_empty
)
_NEW_FIELDS_OPTION = _option(
    "--new-members",
    "more columns to land, each PATH:TYPE",
    type=_new_member,
    nargs="+",
    default=(),
)


@_command(
    "publish",
    _option("--events", "Parquet app events", required=True),
    _channel_options,
    _option(
        "--unnumbered",
        "save a sort by writing no offsets to a folder",
        action="store_true",
    ),
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish typed app events as keyed JSON messages."""
    topic = Topic(args.bootstrap_servers, args.topic)
    folder = (MessageFolder if args.unnumbered else MessageLog)(args.messages)
    sink = topic if args.bootstrap_servers else folder
    publish_events(spark.read.schema(APP_EVENTS).parquet(args.events), sink)


@_command(
    "land",
    _source_options,
    _DRAIN_OPTION,
    _RAW_OPTION,
    _option("--checkpoint", "the stream's checkpoint folder", default=CHECKPOINT_ROOT),
    _option("--interval", "the time between micro-batches", default=LANDING_INTERVAL),
    _option(
        "--adopt", "take over a table that another job has written", action="store_true"
    ),
    _NEW_FIELDS_OPTION,
)
def _land(spark: SparkSession, args: Namespace) -> None:
    """Append every message to the raw table, exactly once."""
    messages = _build_source(args).stream(spark)
    raw = RawTable(spark, args.raw)
    interval = None if args.drain else args.interval
    if args.adopt:
        adopt(raw)
    _run_until_stopped(
        start_landing(messages, raw, args.checkpoint, interval, args.new_members)
    )


@_command("landed", _RAW_OPTION)
def _landed(spark: SparkSession, args: Namespace) -> None:
    """Show committed row and user counts for the latest dates in the raw table."""
    _show_preview(
        count_landed_rows(RawTable(spark, args.raw)).orderBy(
            "event_date", ascending=False
        )
    )


@_command(
    "daily",
    _RAW_OPTION,
    _METRICS_OPTION,
    _DATE_OPTION,
    _option("--append", "keep the day's earlier runs as history", action="store_true"),
    _option(
        "--run-time", "the time to stamp the rows with (default: now)", type=_instant
    ),
)
def _daily(spark: SparkSession, args: Namespace) -> None:
    """Aggregate one day of raw events and publish its metrics."""
    raw = RawTable(spark, args.raw)
    metrics = MetricsTable(spark, args.metrics)
    days = [args.date or today() - ONE_DAY]
    _show_preview(
        run_days(raw, metrics, days, run_time=args.run_time, append=args.append),
        "event_type",
    )


@_command(
    "backfill",
    _RAW_OPTION,
    _METRICS_OPTION,
    _option("--first-day", "the first day to count", type=_day, required=True),
    _option("--last-day", "the last day to count", type=_day, required=True),
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Compute and publish daily metrics for a date range in one run."""
    raw = RawTable(spark, args.raw)
    metrics = MetricsTable(spark, args.metrics)
    days = days_between(args.first_day, args.last_day)
    _show_preview(run_days(raw, metrics, days), "process_date", "event_type")


@_command("validate", _METRICS_OPTION, _DATE_OPTION)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the files and rows of one daily metrics partition."""
    day = args.date or today() - ONE_DAY
    result = validate_days(MetricsTable(spark, args.metrics), [day]).first()
    print(result.asDict())
    if not result.passed:
        raise ValidationError(f"The metrics of {day} are not valid.")


@_command(
    "chain",
    _RAW_OPTION,
    _METRICS_OPTION,
    _option(
        "--logical-date",
        "the day after the one to count (default: today in UTC)",
        type=_day,
    ),
    _option(
        "--wait-seconds", "how long to wait for the day's data", type=float, default=0
    ),
)
def _chain(spark: SparkSession, args: Namespace) -> None:
    """Check that the previous day's data is available, then publish and validate its metrics."""
    raw = RawTable(spark, args.raw)
    metrics = MetricsTable(spark, args.metrics)
    result = run_chain(
        raw, metrics, [args.logical_date or today()], args.wait_seconds
    ).first()
    print(result.asDict())
    if result.status != "passed":
        raise ValidationError(
            f"The run for {result.process_date} ended as {result.status}."
        )


@_command(
    "refresh",
    _RAW_OPTION,
    _METRICS_OPTION,
    _option(
        "--since-batch",
        "go by the batches from this one on, not by row counts",
        type=int,
    ),
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute metrics for days with late-arriving rows."""
    raw = RawTable(spark, args.raw)
    metrics = MetricsTable(spark, args.metrics)
    if args.since_batch is not None:
        latest_batch_id = max(last_batches(raw).values(), default=0)
        days = refresh_stale_days(raw, metrics, since_batch=args.since_batch)
        print(f"Next time, give --since-batch {latest_batch_id}")
    else:
        days = refresh_count_mismatch_days(raw, metrics)
    print("Recounted days:", *days or ["none"])


@_command(
    "compact",
    _RAW_OPTION,
    _TARGET_OPTION,
    _DATES_OPTION,
    _option(
        "--file-bytes", "the file size to aim at", type=int, default=TARGET_FILE_BYTES
    ),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of the raw table with a few large files per date partition."""
    compact(
        RawTable(spark, args.raw),
        RawTable(spark, args.target),
        args.dates,
        args.file_bytes,
    )


@_command(
    "deduplicate",
    _RAW_OPTION,
    _TARGET_OPTION,
    _DATES_OPTION,
    _option("--aside", "a table for untimed rows", required=True),
)
def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the raw table."""
    events = RawTable(spark, args.raw).read(args.dates)
    deduplicate(events, args.target, RawTable(spark, args.aside))


@_command(
    "merge",
    _source_options,
    _TARGET_OPTION,
    _option("--aside", "a table for undated messages", required=True),
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge messages into a compacted raw table, inserting only the missing events."""
    messages = _build_source(args).read(spark)
    report = merge_messages(
        messages, RawTable(spark, args.target), RawTable(spark, args.aside)
    )
    _show_preview(report.filter("incoming > 0"), "event_date")


@_command("recover", _RAW_OPTION, _TARGET_OPTION)
def _recover(spark: SparkSession, args: Namespace) -> None:
    """Write undated rows with recoverable timestamps to a repair table."""
    report = recover(
        RawTable(spark, args.raw).read_undated(), RawTable(spark, args.target)
    )
    _show_preview(report.groupBy("time_form").count(), "time_form")


@_command("quarantine", _source_options, _TARGET_OPTION)
def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine messages that can't be fully decoded, preserving their original bytes."""
    quarantined = quarantine(_build_source(args).read(spark), args.target)
    _show_preview(quarantined.groupBy("reason").count(), "reason")


@_command(
    "replay",
    _RAW_OPTION,
    _option("--quarantine", "the table of faulty messages", required=True),
    _option("--outcomes", "the table that records what became of each", required=True),
    _NEW_FIELDS_OPTION,
)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined messages and replace their malformed rows in the raw table."""
    quarantined = spark.read.schema(QUARANTINE_SCHEMA).parquet(args.quarantine)
    outcomes = replay(
        quarantined, RawTable(spark, args.raw), args.outcomes, args.new_members
    )
    _show_preview(outcomes.groupBy("reason", "outcome").count(), "reason", "outcome")


@_command(
    "export", _source_options, _option("--data", "the dataset to add to", required=True)
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the topic's messages to a dataset for topic audits."""
    _build_source(args).read(spark).write.parquet(
        table_path(args.data, "topic_messages")
    )


@_command(
    "live",
    _option("table", "what to keep current", choices=LIVE_TABLES),
    _source_options,
    _DRAIN_OPTION,
    _option("--target", "the folder for the table and its checkpoint", required=True),
    _option("--raw", "the lake in which newcomers are looked up", default=RAW_ROOT),
    _option(
        "--interval", "the time between micro-batches", default=LIVE_TRIGGER_INTERVAL
    ),
)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a live table directly from the message stream."""
    table_cls = LIVE_TABLES[args.table]
    lookups = [RawTable(spark, args.raw).read()] if table_cls is LiveNewcomers else []
    table = table_cls(spark, args.target, *lookups)
    interval = None if args.drain else args.interval
    _run_until_stopped(table.start(_build_source(args).stream(spark), interval))
    _show_preview(table.read())


@_command("report", _report_options)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run an audit, a report or a model on a dataset."""
    result = args.report(
        spark, args.data, *(getattr(args, name) for name in args.parameters)
    )
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    _show_preview(result)
