"""Common table expressions (CTEs) shared by the DuckDB SQL queries."""

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"

EVENTS = """
ev AS (
    SELECT * REPLACE (coalesce(username, '') AS username, coalesce(ip, '') AS ip),
           CAST(timezone('UTC', event_time) AS DATE) AS event_day
    FROM auth_events),
failed AS (SELECT * FROM ev WHERE event_type = 'failed_login'),
timed_failed AS (SELECT * FROM failed WHERE event_time IS NOT NULL),
timed_success AS (SELECT * FROM ev WHERE event_type = 'successful_login' AND event_time IS NOT NULL),
keyed AS (
    SELECT 'ip' AS flag_type, ip AS flag_value, 5 AS threshold, 2 AS minutes, * FROM timed_failed WHERE ip <> ''
    UNION ALL
    SELECT 'username', username, 5, 10, * FROM timed_failed WHERE username <> '')"""

PLACES = f"""
addresses AS (
    SELECT ip, count(*) AS events, regexp_replace(ip, ':{IPV4}$', ':0:0') AS hex,
           regexp_full_match(ip, '{IPV4}')
           OR regexp_full_match(hex, '(?i)[0-9a-f]{{1,4}}(:[0-9a-f]{{1,4}}){{7}}')
           OR regexp_full_match(hex, '(?i)(([0-9a-f]{{1,4}}:)+|:)((:[0-9a-f]{{1,4}})+|:)')
              AND len(regexp_extract_all(hex, '[^:]+')) < 8 AS is_valid
    FROM ev GROUP BY ip),
prefix_matches AS (
    SELECT ip, events, g.*, list_pos = min(list_pos) OVER (PARTITION BY ip) AS wins
    FROM (SELECT ip, events, left(ip, unnest(range(length(ip) + 1))) AS ip_prefix FROM addresses WHERE is_valid)
    JOIN geo_prefixes g USING (ip_prefix)),
places AS (
    SELECT ip, country, region, city, lat, lon, true AS geo_known FROM prefix_matches WHERE wins
    UNION ALL
    SELECT ip, 'Unknown', 'Unknown', 'Unknown', 0.0, 0.0, false FROM addresses ANTI JOIN prefix_matches USING (ip))"""


def build_alerts_ctes(source: str) -> str:
    """Build the ``spans`` and ``alerts`` CTEs for a table with the same schema as ``keyed``.

    A recursive CTE advances from each alert to the next.
    """
    return f"""
numbered AS (
    SELECT flag_type, flag_value, threshold, minutes, event_time, row_number() OVER (
        PARTITION BY flag_type, flag_value, threshold, minutes ORDER BY event_time) AS n
    FROM {source}),
dense AS MATERIALIZED (
    SELECT flag_type, flag_value, threshold, minutes, a.n, a.event_time AS first_seen, b.event_time AS last_seen,
           min(a.n) FILTER (b.event_time <= a.event_time + to_minutes(minutes)) OVER (
               PARTITION BY flag_type, flag_value, threshold, minutes ORDER BY a.n DESC) AS next_start
    FROM numbered a JOIN (SELECT * REPLACE (n - threshold + 1 AS n) FROM numbered) b
    USING (flag_type, flag_value, threshold, minutes, n)),
hops AS (
    SELECT flag_type, flag_value, threshold, minutes, next_start AS n, CAST(1 AS BIGINT) AS alert_no
    FROM dense WHERE n = 1
    UNION ALL
    SELECT flag_type, flag_value, threshold, minutes, next_start, alert_no + 1
    FROM (SELECT * REPLACE (n + threshold AS n) FROM hops)
    JOIN dense USING (flag_type, flag_value, threshold, minutes, n)),
spans AS (SELECT * FROM hops JOIN dense USING (flag_type, flag_value, threshold, minutes, n)),
alerts AS (
    SELECT flag_type, flag_value, first_seen, last_seen, CAST(s.threshold AS BIGINT) AS count,
           list_sort(list(DISTINCT ip)) AS sample_ips, list_sort(list(DISTINCT username)) AS sample_users
    FROM spans s JOIN {source} f USING (flag_type, flag_value)
    WHERE event_time BETWEEN first_seen AND last_seen
    GROUP BY flag_type, flag_value, first_seen, last_seen, s.threshold, alert_no)"""


ALERTS = build_alerts_ctes("keyed")


def build_query(*parts: str) -> str:
    """Build a query from ``EVENTS`` and ``parts``: any additional CTEs followed by the final SELECT."""
    *ctes, select = parts
    return f"WITH RECURSIVE {', '.join([EVENTS, *ctes])}\n{select}"
