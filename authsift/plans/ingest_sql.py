"""The queries of ``authsift.plans.ingest`` that parse no XML or CSV, in DuckDB SQL."""

from authsift.plans.common_sql import PLACES, build_query

DEDUPE_EVENTS = build_query("""
    SELECT first(record_id ORDER BY received_at, record_id) AS record_id,
           event_time, event_id, event_type, username, ip, status, coalesce(raw_event, '') AS raw_event,
           min(received_at) AS received_at, count(*) AS copies
    FROM ev GROUP BY ALL""")

EVENT_QUALITY_BY_DAY = build_query(
    PLACES,
    """
    SELECT CAST(timezone('UTC', received_at) AS DATE) AS received_day, count(*) AS event_count,
           count(*) - count(DISTINCT record_id) AS repeated_rows,
           count(*) FILTER (event_time IS NULL) AS no_time, count(*) FILTER (event_id = 0) AS no_id,
           count(*) FILTER (username = '') AS no_user, count(*) FILTER (ip = '') AS no_ip,
           count(*) FILTER (ip <> '' AND NOT is_valid) AS bad_ip,
           count(*) FILTER (delay > 3600) AS late_rows, quantile_cont(delay, 0.95) AS p95_delay
    FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay FROM ev) JOIN addresses USING (ip)
    GROUP BY ALL""",
)
