"""Run theft report and sensor event jobs from the command line."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from atalaya.plans.catalogue import named_queries
from atalaya.plans.incidents import analysis, deliveries, preparation, reports
from atalaya.plans.monitoring import (
    alerts,
    backfill,
    events,
    fleet,
    monitor,
    publisher,
    statistics,
)
from atalaya.schemas import SENSOR_READING_SCHEMA, THEFT_REPORT_SCHEMA
from atalaya.session import build_session
from atalaya.sources.console import print_table
from atalaya.sources.csv_files import list_files, read_lines, stream_csv
from atalaya.sources.stored import StoredTable, overwrite_table
from atalaya.sources.tables import read_table
from atalaya.sources.topics import FolderTopic, Topic, open_topic
from atalaya.streaming.feeds import run_feeds

# Builders for the feeds that consume a topic, keyed by name. Most write a table of the same name.
FEEDS = {
    "events": events.events_feed,
    "validation": events.validation_feed,
    "window_by_type": statistics.by_type_feed,
    "window_by_department": statistics.by_department_feed,
    "window_by_sensor": statistics.by_sensor_feed,
    "window_finalized": statistics.finalized_feed,
    "alerts_by_type": statistics.alerts_by_type_feed,
    "alert_rate": statistics.alert_rate_feed,
    "active_sensors": statistics.active_sensors_feed,
    "alertas_riesgo": monitor.alerts_feed,
    "distinct_alerts": alerts.distinct_alerts_feed,
    "episodes": alerts.episodes_feed,
    "corroborated": alerts.corroboration_feed,
    "prioritised_alerts": alerts.prioritised_alerts_feed,
    "top_municipalities": alerts.top_municipalities_feed,
    "latest_state": fleet.latest_state_feed,
    "silences": fleet.silences_feed,
    "escalations": fleet.escalations_feed,
}

_TOPIC_HELP = "kafka://host:port/name, or a folder that stands in for a topic"
_DATA_DIR_HELP = "folder with one <table>.parquet per input table"
_INTERRUPTED = 130


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session, which is always stopped on exit."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("atalaya").setLevel(logging.INFO)
    with build_session(
        f"atalaya {args.command}", args.master, dict(args.conf)
    ) as spark:
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, signal.default_int_handler)
        try:
            args.run(spark, args)
        except KeyboardInterrupt:
            return _INTERRUPTED
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the command handler as ``run(spark, args)``."""
    parser = argparse.ArgumentParser(prog="atalaya", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **positional: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for argument, help_text in positional.items():
            sub.add_argument(argument, help=help_text)
        return sub

    for name, handler in (("analyze", _run_analyze), ("load", _run_load)):
        sub = add_command(
            name,
            handler,
            source="file or folder of theft reports",
            output="output folder",
        )
        sub.add_argument("--layout", choices=deliveries.LAYOUTS, default="csv")
        if name == "analyze":
            sub.add_argument(
                "--by-header", action="store_true", help="go by each file's header"
            )
    _add_delivery_args(add_command("validate", _run_validate), output="output folder")
    sub = _add_delivery_args(
        add_command("merge", _run_merge), output="the table; analyze it as 'merged'"
    )
    sub.add_argument(
        "--compact", action="store_true", help="then drop superseded deliveries"
    )
    _add_streaming_args(
        add_command(
            "count", _run_count, source="folder of CSV files", output="output folder"
        )
    )

    sub = add_command(
        "publish", _run_publish, readings="Parquet table of readings", topic=_TOPIC_HELP
    )
    sub.add_argument(
        "--replay", action="store_true", help="use event times as record times"
    )
    sub.add_argument(
        "--follow", metavar="PROGRESS", help="keep publishing files as they arrive"
    )
    _add_key_value_option(sub, "--option", "an option of the Kafka sink")

    sub = _add_subscription_args(add_command("monitor", _run_monitor))
    sub.add_argument("--output", help="store the feeds here instead of printing them")
    sub.add_argument(
        "--bounded", action="store_true", help="forget windows after two minutes"
    )

    sub = _add_subscription_args(add_command("feed", _run_feed))
    sub.add_argument("output", help="output folder")
    sub.add_argument(
        "names", nargs="+", choices=FEEDS, metavar="name", help=", ".join(FEEDS)
    )
    sub.add_argument(
        "--lateness", help="how long windows and digests are kept, e.g. '6 hours'"
    )
    sub.add_argument(
        "--history", metavar="DATA_DIR", help="tables for prioritised_alerts"
    )

    sub = _add_subscription_args(add_command("backfill", _run_backfill))
    sub.add_argument("table", help="the stored table of statistics")
    sub.add_argument(
        "start", type=datetime.fromisoformat, help="UTC time of the first start"
    )
    sub.add_argument("--archive", help="Parquet table of the messages before that time")

    queries = named_queries()
    sub = add_command("query", _run_query)
    sub.add_argument(
        "name", choices=queries, metavar="name", help="one of those listed below"
    )
    sub.add_argument("data_dir", help=_DATA_DIR_HELP)
    sub.add_argument("--output", help="store the result here instead of printing it")
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )

    add_command("show", _run_show, table="the output of a job or feed")
    add_command(
        "silences", _run_silences, output="the output folder of the silences feed"
    )
    return parser


def _run_analyze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean theft reports; print and store the ten reports, the chart series and the summary."""
    job_args = (spark, args.source, args.output, args.layout)
    if args.by_header:
        result = analysis.run_batch_by_header(*job_args).analysis
    else:
        result = analysis.run_batch_analysis(*job_args)
    tables = {name: result.report(name) for name in reports.REPORTS}
    tables["summary"] = result.summary.orderBy("topic", "ordinal", "label")
    for name, df in tables.items():
        print(f"\n# {name}")
        print_table(df)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files of theft reports into a typed stored table."""
    deliveries.load_reports(spark, args.source, args.output, args.layout)


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate delivered CSV files, quarantine bad records, and print a per-file summary."""
    files_df, load_lines = _read_deliveries(spark, args)
    print_table(
        deliveries.validate_deliveries(
            files_df, load_lines(files_df), args.output
        ).report
    )


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge delivered CSV files into a stored table; a re-sent file replaces its older version."""
    table = deliveries.DeliveredReportsTable(spark, args.output)
    table.merge(*_read_deliveries(spark, args))
    if args.compact:
        table.compact()


def _run_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update monthly theft counts per department as CSV files arrive."""
    feed = deliveries.monthly_counts_feed(
        stream_csv(spark, args.source, THEFT_REPORT_SCHEMA), args.output
    )
    run_feeds([feed], args.progress, args.live)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish stored sensor readings to a topic as keyed JSON messages."""
    topic = open_topic(args.topic, options=dict(args.option))
    if args.follow:
        readings_df = spark.readStream.schema(SENSOR_READING_SCHEMA).parquet(
            args.readings
        )
        run_feeds(
            [publisher.publishing_feed(readings_df, topic, args.replay)],
            args.follow,
            live=True,
        )
    else:
        readings_df = spark.read.schema(SENSOR_READING_SCHEMA).parquet(args.readings)
        publisher.publish_readings(readings_df, topic, args.replay)


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume a topic, emitting alerts along with statistics by event type and department."""
    monitor.run_monitor(
        spark,
        _open_topic_from_args(args),
        args.progress,
        args.output,
        args.live,
        args.bounded,
    )


def _run_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected streaming feeds on a topic."""
    feed_kwargs = {"lateness": args.lateness} if args.lateness else {}
    if "prioritised_alerts" in args.names:
        if not args.history:
            raise SystemExit("prioritised_alerts needs --history")
        thefts_df = preparation.kept(read_table(spark, args.history, "theft_reports"))
        municipalities_df = read_table(spark, args.history, "municipalities")
        feed_kwargs["history"] = alerts.summarize_theft_history(
            thefts_df, municipalities_df
        )
    messages = _open_topic_from_args(args).subscribe(spark, args.progress)
    feeds = []
    for build_feed in map(FEEDS.get, args.names):
        supported_params = feed_kwargs.keys() & inspect.signature(build_feed).parameters
        feeds.append(
            build_feed(
                messages,
                args.output,
                **{name: feed_kwargs[name] for name in supported_params},
            )
        )
    run_feeds(feeds, args.progress, args.live)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill department statistics from an optional archive, then stream from the start time."""
    table = backfill.DepartmentStatisticsTable(spark, args.table, args.start)
    if args.archive:
        table.backfill(FolderTopic(args.archive).read(spark))
    feed = table.live_feed(_open_topic_from_args(args).subscribe(spark, args.progress))
    run_feeds([feed], args.progress, args.live)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on the tables in a data directory."""
    result_df = named_queries()[args.name](spark, args.data_dir)
    if args.output:
        overwrite_table(result_df, args.output)
    else:
        print_table(result_df)


def _run_show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the current rows of a stored table or a plain Parquet directory."""
    try:
        df = StoredTable.open(spark, args.table).read()
    except FileNotFoundError:
        df = spark.read.parquet(args.table)
    print_table(df)


def _run_silences(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print sensor inactivity gaps as of the last message processed by the silences feed."""
    print_table(
        fleet.find_inactivity_gaps(
            StoredTable.open(spark, f"{args.output}/activity").read()
        )
    )


def _read_deliveries(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, Callable]:
    """Return the delivered files and a line loader, which may read more files than requested."""
    if not args.tables:
        return list_files(spark, args.source), partial(read_lines, spark, args.source)
    lines_df = read_table(spark, args.source, "theft_csv_lines")
    return read_table(spark, args.source, "theft_csv_files"), lambda _: lines_df


def _open_topic_from_args(args: argparse.Namespace) -> Topic:
    offset_kwargs = (
        {"starting_offsets": args.starting_offsets} if args.starting_offsets else {}
    )
    return open_topic(args.topic, options=dict(args.option), **offset_kwargs)


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_delivery_args(
    parser: argparse.ArgumentParser, output: str
) -> argparse.ArgumentParser:
    parser.add_argument("source", help="folder of CSV files")
    parser.add_argument("output", help=output)
    parser.add_argument(
        "--tables", action="store_true", help="the source is a data folder instead"
    )
    return parser


def _add_streaming_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="folder from which a later run resumes"
    )
    parser.add_argument(
        "--live", action="store_true", help="keep running after catching up"
    )


def _add_subscription_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("topic", help=_TOPIC_HELP)
    parser.add_argument(
        "--starting-offsets",
        choices=("earliest", "latest"),
        help="by default latest for a broker and earliest for a folder",
    )
    _add_key_value_option(parser, "--option", "an option of the Kafka or file source")
    _add_streaming_args(parser)
    return parser
