"""Jobs that build the security report and dashboard tables.

Each job parses the extract once, builds its tables concurrently, and publishes them under ``output`` as one snapshot,
which ``Publication`` reads. An interrupted job leaves the previous snapshot intact. If ``logs`` is given, a missing
extract is built first.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.analytics.anomalies import (
    REPORT_FOREST,
    REPORT_ANOMALY_WINDOW,
    detect_anomalous_ips,
)
from authsift.analytics.geo import map_points
from authsift.analytics.report_rows import alert_rows, anomaly_rows
from authsift.analytics.summaries import (
    event_totals,
    failures_by_ip,
    failures_per_minute,
)
from authsift.events import LOGIN_COLUMNS
from authsift.jobs.detect import store_alerts
from authsift.jobs.extract import load_or_extract
from authsift.operators.stacking import sum_into_single_row
from authsift.session import cached, run_together
from authsift.sources.files import Files
from authsift.sources.publishing import SnapshotDraft, Publication
from authsift.sources.storage import scratch_scope


def write_report(
    spark: SparkSession,
    extract: Files,
    prefixes: DataFrame,
    output: str,
    logs: Files | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Write all report tables and return a single row of summary metrics computed from them."""
    with Publication(spark, output).draft() as draft, _cached_logins(
        spark, logs, extract, draft, refresh
    ) as events:

        def write_alerts_and_metrics() -> DataFrame:
            alerts = store_alerts(events, draft.path("alerts"))
            return run_together(
                spark,
                lambda: draft.write("key_figures", _summary_metrics(events, alerts)),
                lambda: draft.write("alert_rows", alert_rows(alerts)),
            )[0]

        # Warm the cache with a short job first. Concurrent jobs on a cold cache would each parse the extract.
        time_series = draft.write("failures_per_minute", failures_per_minute(events))
        metrics, ip_failures, points, anomalies = run_together(
            spark,
            write_alerts_and_metrics,
            lambda: draft.write("failures_by_ip", failures_by_ip(events)),
            lambda: draft.write(
                "map_points", map_points(events, prefixes).drop("failures")
            ),
            lambda: draft.write(
                "anomaly_rows", anomaly_rows(_report_anomalies(events))
            ),
        )
    return sum_into_single_row(
        metrics,
        _count(ip_failures, "failing_ips"),
        _count(points.filter("geo_known"), "located_ips"),
        _count(time_series, "series_minutes"),
        _count(anomalies, "scored_ips"),
    )


def publish_dashboard(
    spark: SparkSession,
    extract: Files,
    prefixes: DataFrame,
    output: str,
    logs: Files | None = None,
) -> DataFrame:
    """Write all dashboard tables and return the per-IP table used by the histogram and map."""
    with Publication(spark, output).draft() as draft, _cached_logins(
        spark, logs, extract, draft
    ) as events:

        def write_alerts_and_addresses() -> DataFrame:
            alerts = store_alerts(events, draft.path("alerts"))
            return run_together(
                spark,
                lambda: draft.write(
                    "addresses", _with_ip_alerts(map_points(events, prefixes), alerts)
                ),
                lambda: draft.write(
                    "cards", _summary_metrics(events, alerts).drop("unique_users")
                ),
            )[0]

        return run_together(
            spark,
            write_alerts_and_addresses,
            lambda: draft.write("failures_per_minute", failures_per_minute(events)),
            lambda: draft.write("anomalies", _report_anomalies(events)),
        )[0]


def refresh_dashboard(
    spark: SparkSession, extract: Files, output: str, logs: Files | None = None
) -> DataFrame:
    """Atomically replace the dashboard's alerts and anomalies, using the anomaly model's default settings.

    Returns the scored IPs with their alert counts.
    """
    with Publication(spark, output).draft(keep_others=True) as draft, _cached_logins(
        spark, logs, extract, draft
    ) as events:
        anomalies, alerts = run_together(
            spark,
            lambda: draft.write("anomalies", detect_anomalous_ips(events)),
            lambda: store_alerts(events, draft.path("alerts")),
        )
    return _with_ip_alerts(anomalies, alerts)


@contextmanager
def _cached_logins(
    spark: SparkSession,
    logs: Files | None,
    extract: Files,
    draft: SnapshotDraft,
    refresh: bool = False,
) -> Iterator[DataFrame]:
    with scratch_scope(spark):
        result = load_or_extract(
            spark, logs, extract, refresh, draft.path("rejected"), LOGIN_COLUMNS
        )
        with cached(result.events) as events:
            yield events


def _report_anomalies(events: DataFrame) -> DataFrame:
    return detect_anomalous_ips(events, REPORT_ANOMALY_WINDOW, REPORT_FOREST)


def _summary_metrics(events: DataFrame, alerts: DataFrame) -> DataFrame:
    return sum_into_single_row(event_totals(events), _count(alerts, "alert_count"))


def _count(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(F.lit(1).alias(name))


def _with_ip_alerts(per_ip: DataFrame, alerts: DataFrame) -> DataFrame:
    alert_counts = (
        alerts.filter(F.col("flag_type") == "ip")
        .groupBy("flag_value")
        .count()
        .toDF("ip", "ip_alerts")
    )
    return per_ip.join(alert_counts, "ip", "left").fillna(0, "ip_alerts")
