"""The queries of ``authsift.plans.hunting`` in DuckDB SQL, as far as SQL can state them."""

from authsift.plans.common_sql import ALERTS, PLACES, build_query

_NAMED = "named AS (SELECT * FROM failed WHERE ip <> '' AND username <> '')"

PASSWORD_SPRAY_SOURCES = build_query(
    _NAMED,
    """
    SELECT event_day, ip, count(*) AS failures, count(DISTINCT username) AS users_tried, max(tries) AS max_per_user,
           min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM (SELECT *, count(*) OVER (PARTITION BY event_day, ip, username) AS tries FROM named)
    WHERE event_time IS NOT NULL
    GROUP BY event_day, ip
    HAVING users_tried >= 10 AND failures <= 2 * users_tried""",
)

DISTRIBUTED_ACCOUNT_ATTACKS = build_query(
    _NAMED,
    """
    SELECT username, min(event_time) FILTER (ips >= 5) AS first_reached, max(ips) AS peak_ips,
           first(event_time ORDER BY ips DESC, event_time) AS peak_at, count(DISTINCT ip) AS total_ips
    FROM (SELECT *, count(DISTINCT ip) OVER (PARTITION BY username ORDER BY epoch_us(event_time)
                                             RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS ips
          FROM named WHERE event_time IS NOT NULL)
    GROUP BY username
    HAVING peak_ips >= 5""",
)

SLOW_BRUTEFORCE_SOURCES = build_query("""
    SELECT ip, count(*) AS failures, count(DISTINCT event_day) AS active_days, count(DISTINCT username) AS users_tried,
           min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM (SELECT *, lag(event_time, 4) OVER (PARTITION BY ip ORDER BY event_time) AS four_before FROM timed_failed)
    WHERE ip <> ''
    GROUP BY ip
    HAVING failures >= 20 AND active_days >= 3
       AND count(*) FILTER (event_time <= four_before + INTERVAL 2 MINUTES) = 0""")

FAILURE_STREAKS_BEFORE_SUCCESS = build_query(
    """
    successes AS (
        SELECT username, event_time AS success_time, list(ip) AS ips
        FROM timed_success WHERE username <> '' GROUP BY ALL)""",
    """
    SELECT f.username, success_time, count(*) AS failures, min(event_time) AS streak_start,
           count(DISTINCT nullif(ip, '')) AS distinct_ips, bool_or(ip <> '' AND list_contains(ips, ip)) AS same_source
    FROM timed_failed f ASOF JOIN successes s ON f.username = s.username AND event_time <= success_time
    GROUP BY f.username, success_time
    HAVING failures >= 5""",
)

ATTACK_SESSIONS = build_query(
    """
    marked AS (
        SELECT *, event_time > lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) + INTERVAL 10 MINUTES AS opens
        FROM timed_failed WHERE ip <> '')""",
    """
    SELECT ip, min(event_time) AS started_at, max(event_time) AS ended_at,
           count(*) AS failures, count(DISTINCT username) AS distinct_user_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY event_time) AS session_no FROM marked)
    GROUP BY ip, session_no""",
)

LOCKOUT_CAUSES = build_query(
    """
    SELECT l.username, l.event_time AS locked_at, f.event_time AS last_failure, f.ip AS last_failure_ip
    FROM (FROM ev WHERE event_id = 4740 AND username <> '' AND event_time IS NOT NULL) l
    LEFT JOIN timed_failed f ON f.username = l.username AND f.event_time <= l.event_time
    QUALIFY row_number() OVER (PARTITION BY l.username, l.event_time ORDER BY f.event_time DESC, f.ip DESC) = 1"""
)

IP_RISK_PROFILE = build_query(
    ALERTS,
    PLACES,
    """
    tries AS (
        SELECT *, EXISTS (FROM timed_success s
                          WHERE s.ip = f.ip AND s.username = f.username AND s.event_time >= f.event_time) AS entered
        FROM timed_failed f WHERE ip <> ''),
    successes AS (SELECT ip, count(*) AS n FROM timed_success GROUP BY ip)""",
    """
    SELECT ip, country, count(*) AS failures, coalesce(n, 0) AS successes,
           count(*) / (count(*) + coalesce(n, 0)) AS failure_share,
           count(DISTINCT nullif(username, '')) AS users_tried,
           count(DISTINCT nullif(username, '')) FILTER (entered) AS users_entered,
           (SELECT count(*) FROM spans WHERE flag_type = 'ip' AND flag_value = ip) AS ip_alerts,
           max(event_time) AS last_failure
    FROM tries JOIN places USING (ip) LEFT JOIN successes USING (ip)
    GROUP BY ip, country, n""",
)

SIMILAR_ATTACKERS = build_query(
    _NAMED,
    """
    members AS (
        SELECT *, count(*) OVER (PARTITION BY ip) AS size
        FROM (SELECT DISTINCT ip, username FROM named) QUALIFY size >= 10)""",
    """
    SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_users, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b ON a.username = b.username AND a.ip < b.ip
    GROUP BY a.ip, b.ip, a.size, b.size
    HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))""",
)

ATTACK_CAMPAIGNS = build_query(
    _NAMED,
    """
    links AS (SELECT ip, username, count(*) AS failures FROM named GROUP BY ALL HAVING count(*) >= 5),
    reach AS (
        SELECT ip, ip AS other FROM links
        UNION
        SELECT b.ip, other FROM reach JOIN links a USING (ip) JOIN links b USING (username) WHERE other < b.ip),
    labelled AS (SELECT * FROM links JOIN (SELECT ip, min(other) AS campaign FROM reach GROUP BY ip) USING (ip))""",
    """
    SELECT *
    FROM (SELECT 'ip' AS node_type, ip AS node_value, campaign FROM labelled
          UNION SELECT 'username', username, campaign FROM labelled)
    JOIN (SELECT campaign, count(DISTINCT ip) AS campaign_ips, count(DISTINCT username) AS campaign_users,
                 CAST(sum(failures) AS BIGINT) AS campaign_failures
          FROM labelled GROUP BY campaign) USING (campaign)""",
)

COMPROMISE_SPREAD = build_query(
    ALERTS,
    """
    seeds AS (
        SELECT flag_type AS node_type, flag_value AS node_value, min(last_seen) AS since
        FROM spans WHERE flag_type = 'ip' GROUP BY ALL),
    contacts AS (
        SELECT 'ip' AS node_type, ip AS node_value, 'username' AS next_type, username AS next_value, event_time
        FROM timed_success
        UNION
        SELECT 'username', username, 'ip', ip, event_time FROM timed_success),
    exposed AS (
        SELECT *, true AS is_seed FROM seeds
        UNION
        SELECT next_type, next_value, min(event_time), false
        FROM exposed JOIN contacts USING (node_type, node_value)
        WHERE event_time >= since AND next_value <> ''
        GROUP BY next_type, next_value)""",
    "SELECT node_type, node_value, min(since) AS exposed_at, bool_or(is_seed) AS alerted FROM exposed GROUP BY ALL",
)
