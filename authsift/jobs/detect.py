"""Detection jobs that persist their results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.analytics.alerts import (
    ALERT_ORDER,
    DEFAULT_RULES,
    AlertRules,
    detect_bruteforce,
)
from authsift.analytics.anomalies import (
    DEFAULT_FOREST,
    REPORT_FOREST,
    REPORT_ANOMALY_WINDOW,
    detect_anomalous_ips,
)
from authsift.analytics.features import IP_FEATURES
from authsift.events import LOGIN_COLUMNS, timestamped_failures
from authsift.functions.times import utc_day
from authsift.jobs.extract import extract_events
from authsift.operators.isolation_forest import (
    MODEL_SCHEMA,
    ForestModel,
    ForestSettings,
    fit_and_score,
)
from authsift.session import materialize
from authsift.sources.csv_extract import write_csv
from authsift.sources.files import Files
from authsift.sources.storage import overwrite_table


def store_alerts(
    events: DataFrame, output: str, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Detect brute-force attacks and overwrite the Parquet alerts table, even if there are no alerts."""
    return overwrite_table(detect_bruteforce(events, rules), output)


def logs_to_alerts(
    spark: SparkSession,
    logs: Files,
    extract: str,
    output: str,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """Extract events from a log directory and write their alerts as CSV, ordered by key and time."""
    alerts = materialize(
        detect_bruteforce(_extract_failures(spark, logs, extract), rules)
    )
    write_csv(alerts.orderBy(*ALERT_ORDER), output)
    return alerts


def logs_to_anomalies(
    spark: SparkSession,
    logs: Files,
    extract: str,
    output: str,
    window: timedelta | None = REPORT_ANOMALY_WINDOW,
    forest_settings: ForestSettings = REPORT_FOREST,
) -> DataFrame:
    """Extract events from a log directory, score each IP, and write the flagged IPs as CSV, most anomalous first."""
    scored = detect_anomalous_ips(
        _extract_failures(spark, logs, extract), window, forest_settings
    )
    write_csv(scored.filter("anomaly_flag").orderBy("anomaly_score", "ip"), output)
    return scored


def train_model(
    hourly_features: DataFrame,
    model_path: str,
    forest_settings: ForestSettings = DEFAULT_FOREST,
) -> None:
    """Fit the anomaly model on hourly features and save it with its threshold."""
    model, _ = fit_and_score(
        hourly_features, ["hour_start", "ip"], IP_FEATURES, forest_settings
    )
    overwrite_table(model.to_table(hourly_features.sparkSession), model_path)


def load_model(spark: SparkSession, model_path: str) -> ForestModel:
    return ForestModel.from_table(spark.read.schema(MODEL_SCHEMA).parquet(model_path))


def train_and_score_hourly(
    hourly_features: DataFrame,
    model_path: str,
    forest_settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train and save a model on all but the latest day, then score every row with the saved model."""
    features = materialize(hourly_features)
    latest_day = F.lit(features.agg(utc_day(F.max("hour_start"))).first()[0]).cast(
        "date"
    )
    features = features.withColumn("in_training", utc_day("hour_start") < latest_day)
    train_model(features.filter("in_training"), model_path, forest_settings)
    return load_model(features.sparkSession, model_path).score(features)


def _extract_failures(spark: SparkSession, logs: Files, extract: str) -> DataFrame:
    return materialize(
        timestamped_failures(extract_events(spark, logs, extract)).select(LOGIN_COLUMNS)
    )
