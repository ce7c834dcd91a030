"""The queries of ``authsift.plans.reports`` in DuckDB SQL, as far as SQL can state them."""

from authsift.plans.common_sql import ALERTS, build_query

_SERIES = """
minute_ips AS (
    SELECT date_trunc('minute', event_time) AS minute_start, ip, count(*) AS n FROM timed_failed GROUP BY ALL),
series AS (
    SELECT minute_start, CAST(coalesce(sum(n), 0) AS BIGINT) AS failures,
           first(ip ORDER BY n DESC, ip) AS top_ip, max(n) AS top_ip_failures
    FROM (SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
          FROM minute_ips)
    LEFT JOIN minute_ips USING (minute_start)
    GROUP BY minute_start)"""

SECURITY_KPIS = build_query(
    ALERTS,
    """
    SELECT count(*) AS total_events, count(*) FILTER (event_type = 'failed_login') AS total_failures,
           count(DISTINCT ip) AS unique_ips, count(DISTINCT username) AS unique_users,
           (SELECT count(*) FROM spans) AS alert_count
    FROM ev""",
)

FAILURES_BY_IP = build_query(
    "SELECT ip, count(*) AS failures, row_number() OVER (ORDER BY count(*) DESC, ip) AS row_no FROM failed GROUP BY ip"
)

FAILURES_PER_MINUTE = build_query(_SERIES, "SELECT minute_start, failures FROM series")

FAILURE_SPIKES = build_query(
    _SERIES,
    """
    SELECT minute_start, failures, sum(failures) OVER earlier / 60 AS baseline, top_ip, top_ip_failures
    FROM series
    WINDOW earlier AS (ORDER BY minute_start ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 60 AND failures >= 10 AND failures * 20 >= sum(failures) OVER earlier""",
)

EVENT_STATUS_COUNTS = """
    SELECT event_id, event_type, status, count(*) AS event_count,
           count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS type_share,
           (event_type, lower(status)) IN (('failed_login', 'success'), ('successful_login', 'failure')) AS contradicts
    FROM auth_events
    GROUP BY event_id, event_type, status"""

DAILY_TOP_ATTACKERS = build_query("""
    SELECT event_day, flag_type,
           CAST(row_number() OVER (PARTITION BY event_day, flag_type ORDER BY failures DESC, flag_value) AS INTEGER)
               AS rank_no,
           flag_value, failures, failures / of_day AS day_share
    FROM (SELECT event_day, flag_type, flag_value, count(*) AS failures FROM keyed GROUP BY ALL)
    JOIN (SELECT event_day, count(*) AS of_day FROM timed_failed GROUP BY ALL) USING (event_day)
    QUALIFY rank_no <= 10""")
