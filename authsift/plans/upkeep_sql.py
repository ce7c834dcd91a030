"""The queries of ``authsift.plans.upkeep`` that parse no XML or CSV, in DuckDB SQL."""

from authsift.plans.anomalies_sql import FEATURES
from authsift.plans.common_sql import build_alerts_ctes, build_query

UPSERT_IP_FEATURES = build_query(f"""
    SELECT ip, {FEATURES}, min(event_time) AS first_seen, max(event_time) AS last_seen,
           CAST(timezone('UTC', max(received_at)) AS DATE) AS last_load
    FROM timed_failed GROUP BY ip""")

REPAIR_ALERTS_AFTER_LATE_EVENTS = build_query(
    """
    stages AS (
        SELECT * REPLACE ('before ' || flag_type AS flag_type) FROM keyed
        WHERE received_at <= event_time + INTERVAL 1 HOUR
        UNION ALL
        SELECT * REPLACE ('after ' || flag_type AS flag_type) FROM keyed)""",
    build_alerts_ctes("stages"),
    """
    SELECT flag_type, flag_value, first_seen, last_seen,
           count(*) FILTER (stage = 'before') AS alerts_before, count(*) FILTER (stage = 'after') AS alerts_after
    FROM (SELECT split_part(flag_type, ' ', 1) AS stage, * REPLACE (split_part(flag_type, ' ', 2) AS flag_type)
          FROM spans)
    GROUP BY flag_type, flag_value, first_seen, last_seen
    HAVING alerts_before <> alerts_after""",
)
