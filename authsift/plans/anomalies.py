"""Queries for failed-login features and the anomaly model built on them."""

from pyspark.sql import DataFrame, SparkSession

from authsift.analytics import anomalies, features
from authsift.analytics.report_rows import anomaly_rows
from authsift.analytics.sketches import feature_quantiles
from authsift.jobs import detect
from authsift.session import new_work_dir
from authsift.sources.files import load_packed_files
from authsift.sources.storage import overwrite_table
from authsift.sources.tables import load_events


def ip_failure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the failure count, distinct account count and failure rate per IP over the full history."""
    return features.ip_features(load_events(spark, data_dir))


def recent_ip_failure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure features per IP over the hour ending at the latest failure."""
    return features.ip_features(load_events(spark, data_dir), anomalies.DEFAULT_WINDOW)


def hourly_ip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure features per IP and hour, write them and read them back."""
    hourly_features = features.hourly_ip_features(load_events(spark, data_dir))
    return overwrite_table(hourly_features, new_work_dir(spark, "hourly-features"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the hourly features for threshold tuning."""
    return feature_quantiles(features.hourly_ip_features(load_events(spark, data_dir)))


def anomalous_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the IPs from the last hour and flag the most anomalous five percent."""
    return anomalies.detect_anomalous_ips(load_events(spark, data_dir))


def logs_to_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: extract events from the log files, then score the IPs from the last two hours."""
    logs = load_packed_files(spark, data_dir, "log_files")
    work_dir = new_work_dir(spark, "anomalies")
    return detect.logs_to_anomalies(
        spark, logs, f"{work_dir}/extract", f"{work_dir}/flagged"
    )


def flag_failure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each failed login with the ``anomalous_ips`` result for its IP."""
    return anomalies.flag_failures(
        load_events(spark, data_dir), anomalous_ips(spark, data_dir)
    )


def top_anomalous_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most anomalous flagged IPs over the full history."""
    return anomalies.rank_top_anomalies(
        anomalies.detect_anomalous_ips(load_events(spark, data_dir), window=None)
    )


def anomaly_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the report's anomaly table as text rows."""
    events = load_events(spark, data_dir)
    return anomaly_rows(
        anomalies.detect_anomalous_ips(
            events, anomalies.REPORT_ANOMALY_WINDOW, anomalies.REPORT_FOREST
        )
    )


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the score of each IP flagged by ``anomalous_ips``."""
    return anomalies.explain_anomalies(load_events(spark, data_dir))


def anomalous_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score targeted accounts by failure count, distinct source IPs and failure rate."""
    return anomalies.detect_anomalous_accounts(load_events(spark, data_dir))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the hourly features using a saved model trained with the latest day held out."""
    hourly_features = features.hourly_ip_features(load_events(spark, data_dir))
    return detect.train_and_score_hourly(hourly_features, new_work_dir(spark, "model"))


def daily_anomaly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every IP per day, using a separate model for each day."""
    return anomalies.detect_daily_anomalies(load_events(spark, data_dir))


def rules_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule-based and model detections for each IP from the last two hours."""
    return anomalies.compare_rules_to_model(load_events(spark, data_dir))
