"""Queries for the security report, the dashboard, and their individual metrics and time series."""

from pyspark.sql import DataFrame, SparkSession

from authsift.analytics import sketches, summaries
from authsift.jobs import report
from authsift.session import new_work_dir
from authsift.sources.files import load_packed_files
from authsift.sources.storage import overwrite_table
from authsift.sources.tables import load_events, load_prefixes


def security_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report tables from the stored CSV extracts and return one row of summary metrics."""
    extract = load_packed_files(spark, data_dir, "extract_files")
    return report.write_report(
        spark, extract, load_prefixes(spark, data_dir), new_work_dir(spark, "report")
    )


def security_report_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extract from the log directory, then write the report as in ``security_report``."""
    logs = load_packed_files(spark, data_dir, "log_files")
    work_dir = new_work_dir(spark, "report")
    return report.write_report(
        spark,
        f"{work_dir}/extract",
        load_prefixes(spark, data_dir),
        f"{work_dir}/tables",
        logs,
    )


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables from the stored CSV extracts and return the table used by the histogram and map."""
    extract = load_packed_files(spark, data_dir, "extract_files")
    return report.publish_dashboard(
        spark, extract, load_prefixes(spark, data_dir), new_work_dir(spark, "dashboard")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the dashboard's alerts and anomalies and return the scored IPs with their alert counts."""
    extract = load_packed_files(spark, data_dir, "extract_files")
    return report.refresh_dashboard(spark, extract, new_work_dir(spark, "dashboard"))


def security_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with counts of events, failed logins, distinct IPs, distinct accounts and alerts."""
    return summaries.key_figures(load_events(spark, data_dir))


def failures_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed logins per IP, ranked by descending count."""
    return summaries.failures_by_ip(load_events(spark, data_dir))


def failures_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed logins per minute, filling gaps with zero."""
    return summaries.failures_per_minute(load_events(spark, data_dir))


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes in which failed logins spike above the previous hour's baseline."""
    return summaries.detect_failure_spikes(load_events(spark, data_dir))


def event_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by event ID, type and status."""
    return summaries.status_counts(load_events(spark, data_dir))


def daily_top_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten IPs and top ten accounts by failed login count."""
    return summaries.daily_top_keys(load_events(spark, data_dir))


def failures_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins by target host and logon type."""
    return summaries.logins_by_host(load_events(spark, data_dir))


def approx_rolling_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IPs and accounts per day and trailing week from stored daily sketches."""
    daily_sketches = sketches.daily_sketches(load_events(spark, data_dir))
    return sketches.rolling_distinct_counts(
        overwrite_table(daily_sketches, new_work_dir(spark, "daily-sketches"))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs and accounts with at least 0.1% of all failed logins."""
    return sketches.heavy_hitters(load_events(spark, data_dir))
