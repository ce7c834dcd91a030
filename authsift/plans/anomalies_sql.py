"""The feature queries of ``authsift.plans.anomalies`` in DuckDB SQL."""

from authsift.plans.common_sql import build_query

FEATURES = """
    count(*) AS total_failures, count(DISTINCT username) AS distinct_user_count,
    count(*) / greatest((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 6e7, 1) AS failures_per_min"""

IP_FAILURE_FEATURES = build_query(
    f"SELECT ip, {FEATURES} FROM timed_failed GROUP BY ip"
)

RECENT_IP_FAILURE_FEATURES = build_query(f"""
    SELECT ip, {FEATURES} FROM timed_failed
    WHERE event_time >= (SELECT max(event_time) - INTERVAL 60 MINUTES FROM timed_failed)
    GROUP BY ip""")

HOURLY_IP_FEATURES = build_query(f"""
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start, ip, {FEATURES}
    FROM timed_failed GROUP BY ALL""")
