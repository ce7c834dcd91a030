"""Format alerts and anomalies as string rows for the printed report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.functions.text import quoted_list
from authsift.functions.times import format_time

NO_ALERTS_ROW = ("-", "-", "-", "-", "-", "No alerts detected")


def alert_rows(alerts: DataFrame) -> DataFrame:
    """Return one formatted row per alert, or a placeholder row if there are none.

    ``alerts`` is evaluated twice, so it should be materialized.
    """
    ips = quoted_list(F.col("sample_ips"))
    users = quoted_list(F.col("sample_users"))
    rows = alerts.select(
        "flag_type",
        "flag_value",
        format_time("first_seen").alias("first_seen"),
        format_time("last_seen").alias("last_seen"),
        F.col("count").cast("string"),
        F.concat(F.lit("IPs:"), ips, F.lit(" Users:"), users).alias("samples"),
    )
    if alerts.isEmpty():
        return alerts.sparkSession.createDataFrame([NO_ALERTS_ROW], rows.schema)
    return rows


def anomaly_rows(anomalies: DataFrame) -> DataFrame:
    """Return one formatted row per scored IP. Flagged scores keep their sign even when rounded to -0.0000."""
    return anomalies.select(
        "ip",
        F.col("total_failures").cast("string"),
        F.col("distinct_user_count").cast("string"),
        F.format_string("%.2f", "failures_per_min").alias("failures_per_min"),
        F.format_string("%.4f", "anomaly_score").alias("anomaly_score"),
        F.when(F.col("anomaly_flag"), "True").otherwise("False").alias("anomaly_flag"),
    )
