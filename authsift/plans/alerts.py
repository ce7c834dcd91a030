"""Queries for brute-force detection and alert triage."""

from pyspark.sql import DataFrame, SparkSession

from authsift.analytics import alert_review, alerts
from authsift.analytics.report_rows import alert_rows
from authsift.jobs import detect
from authsift.session import materialize, new_work_dir
from authsift.sources.files import load_packed_files
from authsift.sources.tables import load_events


def bruteforce_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back alerts for five failures from one IP within two minutes, or on one account within ten."""
    return detect.store_alerts(
        load_events(spark, data_dir), new_work_dir(spark, "alerts")
    )


def logs_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: extract events from the log files, then detect and persist alerts."""
    logs = load_packed_files(spark, data_dir, "log_files")
    work_dir = new_work_dir(spark, "detection")
    return detect.logs_to_alerts(
        spark, logs, f"{work_dir}/extract", f"{work_dir}/alerts"
    )


def subnet_bruteforce_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the IP rule at the subnet level."""
    return alerts.subnet_alerts(load_events(spark, data_dir))


def normalized_account_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the account rule to normalized usernames."""
    return alerts.account_alerts(load_events(spark, data_dir))


def sliding_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures in the rule's trailing window for each key and failure timestamp."""
    return alert_review.sliding_counts(load_events(spark, data_dir))


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed logins that triggered the alerts, with their raw XML."""
    return alert_review.evidence(load_events(spark, data_dir))


def alert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate all alerts in dashboard order, ten per page."""
    return alert_review.paginate(alerts.detect_bruteforce(load_events(spark, data_dir)))


def alert_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the alerts as text rows for the printed report."""
    return alert_rows(
        materialize(alerts.detect_bruteforce(load_events(spark, data_dir)))
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each key's alerts into incidents for review."""
    return alert_review.incidents(load_events(spark, data_dir))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert volume of both rules over a grid of thresholds and windows."""
    return alert_review.threshold_sweep(load_events(spark, data_dir))


def success_after_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins within ten minutes after an alert on the same IP or account."""
    return alert_review.successes_after_alerts(load_events(spark, data_dir))


def returning_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerted IPs with further failed logins on later days, to help choose a block duration."""
    return alert_review.attacker_retention_cohorts(load_events(spark, data_dir))
