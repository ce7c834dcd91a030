"""Run the authsift jobs from a shell or through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from authsift.analytics.alerts import IP_RULE, USER_RULE, Rule, AlertRules
from authsift.analytics.anomalies import REPORT_FOREST, REPORT_ANOMALY_WINDOW
from authsift.analytics.geo import demo_prefixes
from authsift.analytics.intake import audit_files
from authsift.jobs import detect, extract, report
from authsift.operators.isolation_forest import ForestSettings
from authsift.plans import alerts, anomalies, hunting, ingest, places, reports, upkeep
from authsift.session import build_session
from authsift.sources.files import read_files
from authsift.sources.publishing import Publication
from authsift.sources.storage import overwrite_table
from authsift.sources.tables import SCHEMAS
from authsift.streaming import dashboard, detection
from authsift.streaming import ingest as live_ingest
from authsift.streaming.feed import read_feed, watch_files
from authsift.streaming.runner import StreamRun

logger = logging.getLogger(__name__)

QUERIES = {
    name: function
    for module in (ingest, alerts, reports, places, anomalies, hunting, upkeep)
    for name, function in vars(module).items()
    if getattr(function, "__module__", None) == module.__name__
    and not name.startswith("_")
}
EVENT_STREAMS = {
    "dedupe": live_ingest.dedupe_events,
    "sessions": detection.attack_sessions,
    "warnings": detection.success_after_failures,
    "minutes": dashboard.failures_per_minute,
    "totals": dashboard.live_totals,
    "anomalies": dashboard.anomaly_scores,
}
PATH_ARG_HELP = {
    "logs": "folder of XML exports",
    "extract": "folder of the CSV extract; to read one, also a single file",
    "file": "one CSV extract of any size",
    "published": "folder that a report or a dashboard was written to",
    "output": "folder to write to",
    "data_dir": "folder of the input tables",
    "feed": "folder that new files arrive in",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options.run(SparkSession.getActiveSession() or build_session(), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="authsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str, choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=PATH_ARG_HELP[path_arg])
        return subparser

    add_command("parse", _parse, "logs", "output")
    add_command("extract", _extract, "logs", "extract")
    add_command("salvage", _salvage, "logs", "output")
    add_command("audit", _audit, "logs", "output")
    add_command("review", _review, "file", "output")
    alerts_parser = add_command("alerts", _alerts, "logs", "extract", "output")
    anomalies_parser = add_command("anomalies", _anomalies, "logs", "extract", "output")
    report_parser = add_command("report", _report, "extract", "output")
    dashboard_parser = add_command("dashboard", _dashboard, "extract", "output")
    editions_parser = add_command("editions", _editions, "published")
    add_command("query", _query, "data_dir", "output", choices=sorted(QUERIES))
    stream_parser = add_command(
        "stream",
        _stream,
        "feed",
        "output",
        choices=["extract", "alerts", "messages", "map", *EVENT_STREAMS],
    )

    for subparser in (alerts_parser, stream_parser):
        for name, rule in (("ip", IP_RULE), ("user", USER_RULE)):
            subparser.add_argument(
                f"--{name}-threshold",
                type=int,
                default=rule.threshold,
                metavar="FAILURES",
            )
            subparser.add_argument(
                f"--{name}-window",
                type=_minutes,
                default=rule.window,
                metavar="MINUTES",
            )
    for subparser in (report_parser, dashboard_parser, stream_parser):
        subparser.add_argument(
            "--prefixes",
            help="Parquet table that locates addresses; by default a three-row demo list",
        )
    for subparser in (report_parser, dashboard_parser):
        subparser.add_argument(
            "--logs", help="folder of XML exports to build a missing extract from"
        )
    anomalies_parser.add_argument(
        "--window",
        type=_minutes,
        default=REPORT_ANOMALY_WINDOW,
        metavar="MINUTES",
        help="0 for all history",
    )
    anomalies_parser.add_argument(
        "--contamination", type=float, default=REPORT_FOREST.contamination
    )
    anomalies_parser.add_argument("--seed", type=int, default=REPORT_FOREST.seed)
    report_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="extract the logs again even if an extract exists",
    )
    dashboard_parser.add_argument(
        "--refresh",
        action="store_true",
        help="replace only the alerts and the anomalies",
    )
    editions_parser.add_argument(
        "--restore",
        type=int,
        metavar="NUMBER",
        help="put an earlier edition in force first",
    )
    stream_parser.add_argument(
        "--every",
        type=_minutes,
        metavar="MINUTES",
        help="keep watching instead of ending",
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="most files to take in one batch"
    )
    return parser


def _parse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the six canonical columns of a log folder as CSV."""
    extract.parse_logs_to_csv(spark, options.logs, options.output)


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the labelled events of a log folder as the CSV extract."""
    extract.extract_events(spark, options.logs, options.extract)


def _salvage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recover the intact events of malformed log files."""
    extract.salvage_files(spark, options.logs, options.output)


def _audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write what becomes of each file below a log folder: skipped, malformed, without events or read."""
    overwrite_table(audit_files(read_files(spark, options.logs)), options.output)


def _review(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the numbered records of one CSV extract as Parquet, and its bad records beside them."""
    records = extract.validate_extract_file(
        spark, options.file, extract.default_rejects_path(options.output)
    )
    overwrite_table(records, options.output)


def _alerts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract a log folder and write its brute-force alerts as CSV."""
    detect.logs_to_alerts(
        spark, options.logs, options.extract, options.output, _rules(options)
    )


def _anomalies(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract a log folder and write its most unusual addresses as CSV."""
    forest_settings = ForestSettings(options.contamination, options.seed)
    detect.logs_to_anomalies(
        spark,
        options.logs,
        options.extract,
        options.output,
        options.window,
        forest_settings,
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the tables of the security report and print its key figures."""
    prefixes = _load_prefixes(spark, options)
    metrics = report.write_report(
        spark, options.extract, prefixes, options.output, options.logs, options.rebuild
    )
    metrics.show(vertical=True)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the tables of the dashboard."""
    if options.refresh:
        report.refresh_dashboard(spark, options.extract, options.output, options.logs)
    else:
        report.publish_dashboard(
            spark,
            options.extract,
            _load_prefixes(spark, options),
            options.output,
            options.logs,
        )


def _editions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the edition in force and the folders of its tables."""
    store = Publication(spark, options.published)
    if options.restore is not None:
        store.restore(options.restore)
    snapshot = store.edition()
    print(f"edition {snapshot.number}")
    for name, folder in snapshot.folders.items():
        print(f"{name}\t{snapshot.path}/{folder}")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query and write its result as Parquet."""
    overwrite_table(QUERIES[options.name](spark, options.data_dir), options.output)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job, resuming from where it last stopped."""
    run = StreamRun(spark, options.output, options.every)

    def read_stream(table: str = "auth_events") -> DataFrame:
        return read_feed(spark, options.feed, table, options.max_files)

    match options.name:
        case "extract":
            live_ingest.extract_events(
                run, watch_files(run, options.feed, options.max_files)
            )
        case "alerts":
            detection.bruteforce_alerts(run, read_stream(), _rules(options))
        case "messages":
            detection.messages_to_alerts(
                run, read_stream("event_messages"), _rules(options)
            )
        case "map":
            dashboard.attacker_map(run, read_stream(), _load_prefixes(spark, options))
        case name:
            EVENT_STREAMS[name](run, read_stream())
    run.wait()


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _rules(options: argparse.Namespace) -> AlertRules:
    return (
        Rule("ip", options.ip_threshold, options.ip_window),
        Rule("username", options.user_threshold, options.user_window),
    )


def _load_prefixes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.prefixes:
        return spark.read.schema(SCHEMAS["geo_prefixes"]).parquet(options.prefixes)
    logger.warning(
        "Without --prefixes, only three demo networks are located; real addresses will be 'Unknown'."
    )
    return demo_prefixes(spark)
