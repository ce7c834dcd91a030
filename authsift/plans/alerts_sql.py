"""The queries of ``authsift.plans.alerts`` in DuckDB SQL."""

from authsift.plans.common_sql import ALERTS, IPV4, build_alerts_ctes, build_query

BRUTEFORCE_ALERTS = build_query(ALERTS, "SELECT * FROM alerts")

SUBNET_BRUTEFORCE_ALERTS = build_query(
    rf"""
    subnets AS (
        SELECT * REPLACE (CASE
            WHEN regexp_full_match(ip, '{IPV4}') THEN regexp_replace(ip, '\d+$', '0/24')
            WHEN regexp_full_match(ip, '[0-9a-f]{{4}}(:[0-9a-f]{{4}}){{7}}') THEN ip[:19] || '::/64'
        END AS flag_value)
        FROM keyed WHERE flag_type = 'ip')""",
    build_alerts_ctes("subnets"),
    "SELECT flag_value AS subnet, first_seen, last_seen, sample_ips, sample_users FROM alerts",
)

NORMALIZED_ACCOUNT_ALERTS = build_query(
    r"""
    accounts AS (
        SELECT * REPLACE (lower(string_split(string_split(username, '\')[-1], '@')[1]) AS flag_value)
        FROM keyed WHERE flag_type = 'username')""",
    build_alerts_ctes("accounts"),
    """
    SELECT flag_value AS account, first_seen, last_seen, sample_users AS spellings, sample_ips
    FROM alerts WHERE flag_value <> ''""",
)

SLIDING_FAILURE_COUNTS = build_query("""
    SELECT DISTINCT flag_type, flag_value, event_time,
           count(*) OVER recent AS window_failures, min(event_time) OVER recent AS window_first
    FROM keyed
    WINDOW recent AS (PARTITION BY flag_type, flag_value ORDER BY epoch_us(event_time)
                      RANGE BETWEEN minutes * 60000000 PRECEDING AND CURRENT ROW)""")

ALERT_EVIDENCE = build_query(
    ALERTS,
    """
    SELECT flag_type, record_id, flag_value, min(alert_no) AS alert_no, event_time, username, ip, raw_event
    FROM keyed JOIN spans USING (flag_type, flag_value)
    WHERE event_time BETWEEN first_seen AND last_seen
    GROUP BY ALL""",
)

ALERT_PAGES = build_query(
    ALERTS,
    """
    SELECT row_no, (row_no + 9) // 10 AS page_no, * EXCLUDE (row_no)
    FROM (SELECT *, row_number() OVER (ORDER BY flag_type, flag_value, first_seen, last_seen) AS row_no FROM alerts)""",
)

ALERT_REPORT_ROWS = build_query(
    ALERTS,
    """
    SELECT flag_type, flag_value,
           replace(strftime(timezone('UTC', first_seen), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS first_seen,
           replace(strftime(timezone('UTC', last_seen), '%Y-%m-%d %H:%M:%S.%f+00:00'), '.000000', '') AS last_seen,
           '5' AS count,
           'IPs:[''' || array_to_string(sample_ips, ''', ''')
           || '''] Users:[''' || array_to_string(sample_users, ''', ''') || ''']' AS samples
    FROM alerts
    UNION ALL
    SELECT '-', '-', '-', '-', '-', 'No alerts detected' WHERE NOT EXISTS (FROM alerts)""",
)

ALERT_INCIDENTS = build_query(
    ALERTS,
    """
    marked AS (
        SELECT *, first_seen > to_minutes(minutes) + lag(last_seen) OVER (
            PARTITION BY flag_type, flag_value ORDER BY alert_no) AS opens
        FROM spans),
    incidents AS (
        SELECT flag_type, flag_value, min(first_seen) AS started_at, max(last_seen) AS ended_at, count(*) AS alerts
        FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY flag_type, flag_value ORDER BY alert_no) AS incident
              FROM marked)
        GROUP BY flag_type, flag_value, incident)""",
    """
    SELECT flag_type, flag_value, started_at, ended_at, alerts,
           count(*) AS failures, count(DISTINCT ip) AS distinct_ips, count(DISTINCT username) AS distinct_users
    FROM incidents JOIN keyed USING (flag_type, flag_value)
    WHERE event_time BETWEEN started_at AND ended_at
    GROUP BY ALL""",
)

RULE_THRESHOLD_SWEEP = build_query(
    """
    grid AS (
        SELECT unnest(['ip', 'username']) AS flag_type, *
        FROM (SELECT unnest([3, 5, 10, 20]) AS threshold, * FROM (SELECT unnest([1, 2, 10, 60]) AS minutes))),
    settings AS (SELECT grid.*, flag_value, event_time, ip, username FROM keyed JOIN grid USING (flag_type))""",
    build_alerts_ctes("settings"),
    """
    SELECT flag_type, threshold, minutes AS window_minutes,
           count(flag_value) AS alerts, count(DISTINCT flag_value) AS flagged_keys
    FROM grid LEFT JOIN spans USING (flag_type, threshold, minutes)
    GROUP BY ALL""",
)

SUCCESS_AFTER_ALERT = build_query(
    ALERTS,
    """
    successes AS (
        SELECT 'ip' AS flag_type, ip AS flag_value, record_id, event_time, username, ip FROM timed_success
        UNION
        SELECT 'username', username, record_id, event_time, username, ip FROM timed_success)""",
    """
    SELECT flag_type, record_id, event_time, username, ip, max(last_seen) AS alert_last_seen, count(*) AS alerts
    FROM successes JOIN spans USING (flag_type, flag_value)
    WHERE event_time BETWEEN last_seen AND last_seen + INTERVAL 10 MINUTES
    GROUP BY ALL""",
)

RETURNING_ATTACKERS = build_query(
    ALERTS,
    """
    cohorts AS (
        SELECT *, count(*) OVER (PARTITION BY cohort_day) AS cohort_ips
        FROM (SELECT flag_value AS ip, CAST(timezone('UTC', min(last_seen)) AS DATE) AS cohort_day
              FROM spans WHERE flag_type = 'ip' GROUP BY flag_value))""",
    """
    SELECT cohort_day, CAST(event_day - cohort_day AS INTEGER) AS days_later, cohort_ips,
           count(DISTINCT ip) AS active_ips, count(*) AS failures
    FROM cohorts JOIN timed_failed USING (ip)
    WHERE event_day >= cohort_day
    GROUP BY ALL""",
)
