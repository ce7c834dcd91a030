"""Incremental maintenance of stored tables as their input changes."""

from pyspark.sql import DataFrame, SparkSession

from authsift.analytics.intake import is_late
from authsift.jobs.alert_store import AlertStore
from authsift.jobs.event_store import (
    IncrementalEventStore,
    describe_daily_partitions,
    write_daily_partitions,
)
from authsift.jobs.feature_store import FeatureStore
from authsift.session import new_work_dir
from authsift.sources.files import load_packed_files
from authsift.sources.tables import load_events


def store_events_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV extracts into a table partitioned by day and return one summary row per partition."""
    extract = load_packed_files(spark, data_dir, "extract_files")
    return describe_daily_partitions(
        write_daily_partitions(spark, extract, new_work_dir(spark, "events-by-day"))
    )


def merge_changed_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log directory into an event store, merge the file changes and return the stored events."""
    store = IncrementalEventStore(spark, new_work_dir(spark, "mirror"))
    store.load(load_packed_files(spark, data_dir, "log_files"))
    store.merge(load_packed_files(spark, data_dir, "log_file_changes"))
    return store.events()


def upsert_ip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all daily loads into the feature store and return the per-IP features."""
    store = FeatureStore(spark, new_work_dir(spark, "features"))
    store.apply(load_events(spark, data_dir))
    return store.features()


def repair_alerts_after_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts added or retracted after processing events that arrived more than an hour late."""
    events = load_events(spark, data_dir)
    store = AlertStore(spark, new_work_dir(spark, "alerts"))
    store.build(events.filter(~is_late()))
    return store.repair(events, late=events.filter(is_late()))
