"""Ingestion data quality checks: duplicates, missing values, late events, unmapped fields and per-file status."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.events import EVENT_COLUMNS, fill_null_strings, is_failure
from authsift.functions.addresses import is_valid_ip
from authsift.functions.event_fields import canonical_field_name
from authsift.functions.free_form_times import parse_free_form_time
from authsift.functions.times import SECOND, elapsed_micros, to_micros, utc_day
from authsift.operators.ranking import exact_quantile
from authsift.operators.stacking import union
from authsift.sources.files import is_log_file
from authsift.sources.logs import parse_documents
from authsift.sources.storage import write_scratch_table

LATE_AFTER = timedelta(hours=1)


def is_late(late_after: timedelta = LATE_AFTER) -> Column:
    return F.coalesce(
        elapsed_micros("event_time", "received_at") > to_micros(late_after),
        F.lit(False),
    )


def dedupe(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the first record received and the occurrence count in ``copies``."""

    def pack_sort_key(record_id_sql: str) -> Column:
        """Pack ``received_at`` and the record ID into one fixed-width value, so ``min`` avoids a sort aggregate."""
        return F.expr(
            f"CAST(unix_micros(received_at) AS decimal(18)) * {2**64} + {record_id_sql}"
        )

    earliest_aggs = F.min(pack_sort_key("record_id")).alias("first"), F.min(
        "received_at"
    ).alias("received_at")
    deduplicated = (
        fill_null_strings(events)
        .groupBy(EVENT_COLUMNS)
        .agg(*earliest_aggs, F.count("*").alias("copies"))
    )
    record_id = (F.col("first") - pack_sort_key("0")).cast("bigint").alias("record_id")
    return deduplicated.select(record_id, *EVENT_COLUMNS, "received_at", "copies")


def quality_by_day(events: DataFrame) -> DataFrame:
    """Count rows with quality issues that affect detection and compute the p95 ingestion delay, per day received."""
    ip = F.col("ip")
    checks = {
        "no_time": F.col("event_time").isNull(),
        "no_id": F.col("event_id") == 0,
        "no_user": F.col("username") == "",
        "no_ip": ip == "",
        "bad_ip": (ip != "") & ~is_valid_ip(ip),
        "late_rows": is_late(),
    }
    arrival_columns = {
        "received_day": utc_day("received_at"),
        "delay": elapsed_micros("event_time", "received_at") / SECOND,
    }
    checked = (
        fill_null_strings(events)
        .withColumns(arrival_columns | checks)
        .select("record_id", *arrival_columns, *checks)
    )
    checked = write_scratch_table(checked, "intake")
    check_aggs = [F.count_if(name).alias(name) for name in checks]
    issue_counts = checked.groupBy("received_day").agg(
        F.count("*").alias("event_count"), *check_aggs
    )
    # Run the distinct count separately so its shuffle includes the record ID but not the other counters.
    record_counts = checked.groupBy("received_day").agg(
        F.count_distinct("record_id").alias("records")
    )
    delays = exact_quantile(checked, ["received_day"], "delay", 0.95)
    return (
        issue_counts.join(record_counts, "received_day")
        .join(delays, "received_day", "left")
        .select(
            "received_day",
            "event_count",
            (F.col("event_count") - F.col("records")).alias("repeated_rows"),
            *issue_counts.columns[2:],
            F.col("quantile").alias("p95_delay"),
        )
    )


def profile_fields(parsed: DataFrame) -> DataFrame:
    """Profile parsed messages by event ID and Data name, reporting value counts and the canonical field mapping."""
    fields = parsed.select(
        "event_id",
        F.inline(F.arrays_zip("data_names", "data_values")).alias(
            "field_name", "value"
        ),
    )
    value_counts = fields.groupBy(fields.columns).count()
    is_empty = F.col("value") == ""
    return value_counts.groupBy(
        "event_id",
        "field_name",
        canonical_field_name(F.col("field_name")).alias("maps_to"),
    ).agg(
        F.sum("count").alias("occurrences"),
        F.sum(F.when(is_empty, F.col("count")).otherwise(0)).alias("empty_values"),
        F.count_if(~is_empty).alias("distinct_values"),
    )


def recover_timestamps(parsed: DataFrame) -> DataFrame:
    """Fall back to free-form parsing of ``event_time`` where the fixed formats fail, and record the ``time_source``."""
    is_fixed_format = F.col("event_time").isNotNull()
    time_source = (
        F.when(is_fixed_format, "fixed_format")
        .when(F.col("recovered").isNotNull(), "free_form")
        .when(F.col("time_text") == "", "missing")
        .otherwise("unreadable")
    )
    return (
        parsed.withColumn(
            "recovered",
            F.when(~is_fixed_format, parse_free_form_time(F.col("time_text"))),
        )
        .withColumns(
            {
                "time_source": time_source,
                "event_time": F.coalesce("event_time", "recovered"),
            }
        )
        .drop("recovered")
    )


def audit_files(
    files: DataFrame, id_columns: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Report each file's status (skipped, malformed, no_events or ok), event counts and time range."""
    skipped = files.filter(~is_log_file()).select(
        *id_columns, F.lit(True).alias("skipped")
    )
    is_event = F.col("is_event")
    status = (
        F.when(F.col("skipped"), "skipped")
        .when(F.col("problem").isNotNull(), "malformed")
        .when(is_event, "ok")
        .otherwise("no_events")
    )
    return (
        union([parse_documents(files.filter(is_log_file()), id_columns), skipped])
        .groupBy(*id_columns, status.alias("verdict"))
        .agg(
            F.count_if(is_event).alias("event_count"),
            F.count_if(is_failure()).alias("failure_count"),
            F.count_if(is_event & F.col("event_time").isNull()).alias("untimed_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
