"""The queries of ``authsift.plans.places`` in DuckDB SQL."""

from authsift.plans.common_sql import PLACES, build_query

_LOCATED_LOGINS = "located AS (SELECT * FROM timed_success JOIN places USING (ip) WHERE geo_known AND username <> '')"

GEO_LOOKUP = build_query(PLACES, "SELECT * FROM places")

GEO_ENRICH_FAILURES = build_query(
    PLACES,
    "SELECT record_id, event_time, username, places.* FROM failed JOIN places USING (ip)",
)

ATTACKER_MAP_POINTS = build_query(
    PLACES,
    """
    SELECT ip, username, event_time, places.* EXCLUDE (ip)
    FROM failed JOIN places USING (ip)
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY event_time NULLS LAST, username) = 1""",
)

FAILURES_BY_PLACE = build_query(
    PLACES,
    """
    SELECT ['city', 'region', 'country', 'world'][bit_count(grouping(a, b, c)) + 1] AS place_level,
           coalesce(a, '') AS country, coalesce(b, '') AS region, coalesce(c, '') AS city,
           count(*) AS failures, count(DISTINCT ip) AS distinct_ips, count(DISTINCT username) AS distinct_users
    FROM (SELECT ip, username, country AS a, coalesce(region, 'Unknown') AS b, coalesce(city, 'Unknown') AS c
          FROM failed JOIN places USING (ip))
    GROUP BY ROLLUP (a, b, c)
    HAVING count(*) > 0""",
)

GEO_PREFIX_AUDIT = build_query(
    PLACES,
    """
    SELECT g.list_pos, g.ip_prefix,
           (SELECT min(list_pos) FROM geo_prefixes earlier
            WHERE earlier.list_pos < g.list_pos AND starts_with(g.ip_prefix, earlier.ip_prefix)) AS shadowed_by,
           count(ip) AS matching_ips, count(ip) FILTER (wins) AS won_ips,
           CAST(coalesce(sum(events) FILTER (wins), 0) AS BIGINT) AS won_events
    FROM geo_prefixes g LEFT JOIN prefix_matches m ON g.list_pos = m.list_pos
    GROUP BY g.list_pos, g.ip_prefix""",
)

IMPOSSIBLE_TRAVEL = build_query(
    PLACES,
    _LOCATED_LOGINS,
    """
    pairs AS (
        SELECT *, lag(login) OVER (PARTITION BY username ORDER BY event_time, record_id) AS previous
        FROM (SELECT DISTINCT record_id, username, event_time, ip, country,
                     [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)), sin(radians(lat))]
                         AS point
              FROM located) login)""",
    """
    SELECT record_id, username, event_time, ip, country,
           previous.ip AS previous_ip, previous.country AS previous_country,
           2 * 6371 * atan2(list_distance(point, previous.point), list_distance([-x FOR x IN point], previous.point))
               AS distance_km,
           (epoch_us(event_time) - epoch_us(previous.event_time)) / 1e6 AS gap_seconds
    FROM pairs
    WHERE distance_km > 500 AND distance_km > gap_seconds * 1000 / 3600""",
)

NEW_COUNTRY_LOGINS = build_query(
    PLACES,
    _LOCATED_LOGINS,
    """
    firsts AS (
        SELECT username, country, min(event_time) AS first_seen, first(ip ORDER BY event_time, ip) AS ip,
               count(*) AS logins
        FROM located GROUP BY ALL)""",
    """
    SELECT a.username, a.country, a.first_seen, a.ip, count(*) AS known_countries, a.logins
    FROM firsts a JOIN firsts b ON a.username = b.username AND b.first_seen < a.first_seen
    GROUP BY a.username, a.country, a.first_seen, a.ip, a.logins
    HAVING a.first_seen >= min(b.first_seen) + INTERVAL 24 HOURS""",
)
