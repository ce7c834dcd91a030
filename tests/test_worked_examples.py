"""Boundary tests for the queries, using small synthetic login datasets and hand-computed expected results.

Times are offsets in seconds from 22:00 UTC on 7 March, so the next day begins at 7200.
"""

from datetime import date, datetime

import pytest

from authsift.plans import alerts, hunting, places, reports
from tests.helpers import records
from tests.made_up import START_TIME, at, login, numbered, write_tables

A, B, C = "10.0.0.1", "20.0.0.1", "30.0.0.1"
DAY, MIDNIGHT = 86_400, 7200
MARCH_7 = date(2026, 3, 7)
MARCH_8 = date(2026, 3, 8)
# At the equator, 9 degrees of longitude span 1000.75 km and 4.49 degrees span 499.27 km.
PREFIXES = [
    (1, "10.", "Aland", "North", "Ayr", 0.0, 0.0),
    (2, "10.0.", "Hidden", None, None, 50.0, 50.0),
    (3, "20.0.", "Bland", None, None, 0.0, 9.0),
    (4, "2", "Aland", "North", "Bude", 0.0, 1.0),
    (5, "30.", "Cland", "West", "Cork", 0.0, 4.49),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a query runner that returns the selected columns as sorted tuples, with timestamps in seconds."""

    def run_query(
        query, logins: list[dict], columns: str, duplicate_count: int = 0
    ) -> list[tuple]:
        prefix_columns = "list_pos ip_prefix country region city lat lon".split()
        events = numbered(logins)
        prefixes = [dict(zip(prefix_columns, entry)) for entry in PREFIXES]
        data_dir = write_tables(
            tmp_path,
            auth_events=events + events[:duplicate_count],
            geo_prefixes=prefixes,
        )
        rows = (
            [row[column] for column in columns.split()]
            for row in records(query(spark, data_dir))
        )
        return sorted(tuple(map(in_seconds, row)) for row in rows)

    return run_query


def in_seconds(value):
    return (
        (value - START_TIME).total_seconds() if isinstance(value, datetime) else value
    )


def make_failed_logins(offsets, ip="", username="") -> list[dict]:
    return [login(offset, ip, username) for offset in offsets]


def success(offset, ip="", username="") -> dict:
    return login(offset, ip, username, 4624)


def test_subnet_alert_window_includes_two_minute_boundary(run):
    logins = [login(30 * n, f"10.0.0.{n}", "") for n in range(5)] + make_failed_logins(
        [0, 1, 2, 3, 120.001], B
    )
    logins += make_failed_logins([1] * 5, "10.0.0.01") + make_failed_logins([1] * 5)
    actual = run(
        alerts.subnet_bruteforce_alerts,
        logins,
        "subnet first_seen last_seen sample_ips sample_users",
    )
    assert actual == [("10.0.0.0/24", 0, 120, [f"10.0.0.{n}" for n in range(5)], [""])]


def test_normalized_account_alert_window_includes_ten_minute_boundary(run):
    usernames = ["ANN", "Ann", "CORP\\ann", "ann", "ann@corp.example"]
    logins = [
        login(150 * n, "", username) for n, username in enumerate(usernames)
    ] + make_failed_logins([1] * 5, A, "CORP\\")
    actual = run(
        alerts.normalized_account_alerts,
        logins + make_failed_logins([1], A, "ann "),
        "account last_seen spellings",
    )
    assert actual == [("ann", 600, usernames)]


def test_sliding_window_includes_both_bounds_and_tied_timestamps(run):
    logins = make_failed_logins([0, 120, 120, 121], A)
    actual = run(
        alerts.sliding_failure_counts,
        logins,
        "flag_value event_time window_failures window_first",
    )
    assert actual == [(A, 0, 1, 0), (A, 120, 3, 0), (A, 121, 3, 120)]


def test_evidence_with_tied_timestamps_is_assigned_to_first_alert(run):
    actual = run(
        alerts.alert_evidence,
        make_failed_logins([0, 1, 2, 3, 3, 4, 5, 6, 7, 8], A),
        "record_id alert_no",
        duplicate_count=1,
    )
    assert actual == list(enumerate([1, 1, 1, 1, 1, 2, 2, 2, 2]))


def test_alerts_exactly_one_window_apart_merge_into_one_incident(run):
    logins = make_failed_logins(
        [0] * 5 + [120] * 5 + [241] * 5, A
    ) + make_failed_logins([120], A, "bob")
    actual = run(
        alerts.alert_incidents,
        logins,
        "started_at ended_at alerts failures distinct_ips distinct_users",
    )
    assert actual == [(0, 120, 2, 11, 1, 2), (241, 241, 1, 5, 1, 1)]


def test_sweep_covers_every_threshold_and_window_combination(run):
    actual = run(
        alerts.rule_threshold_sweep,
        make_failed_logins([0, 30, 60, 90, 120, 151], A),
        "alerts threshold window_minutes",
    )
    assert len(actual) == 32
    assert actual[-8:] == [
        (0, 20, 60),
        (1, 3, 1),
        (1, 5, 2),
        (1, 5, 10),
        (1, 5, 60),
        (2, 3, 2),
        (2, 3, 10),
        (2, 3, 60),
    ]


def test_success_after_alert_includes_ten_minute_boundary(run):
    logins = [
        success(offset, A) for offset in (10, 9, 610, 620, 621)
    ] + make_failed_logins([10] * 10 + [20] * 5, A)
    actual = run(
        alerts.success_after_alert,
        logins,
        "event_time alert_last_seen alerts",
        duplicate_count=1,
    )
    assert actual == [(10, 10, 2), (610, 20, 3), (620, 20, 1)]


def test_cohort_day_is_end_date_of_first_alert(run):
    logins = (
        make_failed_logins([MIDNIGHT - 1] * 4 + [MIDNIGHT, MIDNIGHT + 2 * DAY], A)
        + make_failed_logins([DAY] * 5, B)
        + make_failed_logins([DAY], C)
    )
    actual = run(
        alerts.returning_attackers,
        logins,
        "cohort_day days_later cohort_ips active_ips failures",
    )
    assert actual == [(MARCH_8, 0, 2, 2, 6), (MARCH_8, 2, 2, 1, 1)]


def test_spike_requires_ten_failures_and_three_times_baseline(run):
    logins = (
        make_failed_logins([0] * 228 + [3599] * 12)
        + make_failed_logins([3600] * 6, B)
        + make_failed_logins([3659] * 6, A)
    )
    logins += make_failed_logins([9000] * 9) + make_failed_logins([18_000] * 10, None)
    actual = run(
        reports.failure_spikes,
        logins,
        "minute_start failures baseline top_ip top_ip_failures",
    )
    assert actual == [(3600, 12, 4.0, A, 6), (18_000, 10, 0.0, "", 10)]


def test_status_and_event_code_mismatch_check_is_case_insensitive(run):
    logins = [
        login(0),
        login(None),
        login(1, status="FAILURE"),
        login(2, status="sUCCESS"),
        success(3),
    ]
    actual = run(
        reports.event_status_counts, logins, "status event_count type_share contradicts"
    )
    assert actual == [
        ("FAILURE", 1, 0.25, False),
        ("Failure", 2, 0.5, False),
        ("Success", 1, 1.0, False),
        ("sUCCESS", 1, 0.25, True),
    ]


def test_daily_top_attackers_break_ties_lexicographically_and_include_blanks_in_total(
    run,
):
    logins = (
        [login(0, "", username) for username in "kjihgfedcbakZ"]
        + make_failed_logins([1] * 7)
        + make_failed_logins([MIDNIGHT], A)
    )
    actual = run(
        reports.daily_top_attackers, logins, "event_day rank_no flag_value day_share"
    )
    tied_rows = [
        (MARCH_7, rank, username, 0.05) for rank, username in enumerate("Zabcdefgh", 2)
    ]
    assert actual == [(MARCH_7, 1, "k", 0.1), *tied_rows, (MARCH_8, 1, A, 1.0)]


def test_location_rollup_aggregates_failures_at_every_level(run):
    logins = (
        make_failed_logins([0, None], A, "ann")
        + make_failed_logins([0], "21.0.0.1", "ann")
        + make_failed_logins([0], B)
    )
    assert run(
        places.failures_by_place,
        logins,
        "country region city failures distinct_ips distinct_users",
    ) == [
        ("", "", "", 4, 3, 2),
        ("Aland", "", "", 3, 2, 1),
        ("Aland", "North", "", 3, 2, 1),
        ("Aland", "North", "Ayr", 2, 1, 1),
        ("Aland", "North", "Bude", 1, 1, 1),
        ("Bland", "", "", 1, 1, 1),
        ("Bland", "Unknown", "", 1, 1, 1),
        ("Bland", "Unknown", "Unknown", 1, 1, 1),
    ]


def test_prefix_is_shadowed_only_by_earlier_prefix(run):
    logins = (
        make_failed_logins([0, 1], A)
        + [success(0, B)]
        + make_failed_logins([0], "21.0.0.1")
        + make_failed_logins([0], "30.0.0.1:80")
    )
    actual = run(
        places.geo_prefix_audit,
        logins,
        "list_pos shadowed_by matching_ips won_ips won_events",
    )
    assert actual == [
        (1, None, 1, 1, 2),
        (2, 1, 1, 0, 0),
        (3, None, 1, 1, 1),
        (4, None, 2, 1, 1),
        (5, None, 0, 0, 0),
    ]


def test_impossible_travel_requires_over_500_km_and_1000_km_per_hour(run):
    trips = {
        "fast": (B, 3600),
        "slow": (B, 3603),
        "near": (C, 0),
        "tied": (B, 0),
        "": (B, 1),
    }
    logins = [
        row
        for username, (ip, gap) in trips.items()
        for row in (success(0, A, username), success(gap, ip, username))
    ]
    actual = run(
        places.impossible_travel,
        logins,
        "username previous_country country gap_seconds distance_km",
    )
    distance = pytest.approx(1000.754, abs=1e-3)
    assert actual == [
        ("fast", "Aland", "Bland", 3600, distance),
        ("tied", "Aland", "Bland", 0, distance),
    ]


def test_new_country_login_requires_at_least_24_hours_of_history(run):
    login_history = [
        (0, A),
        (DAY - 1, C),
        (DAY, "20.0.0.2"),
        (DAY, B),
        (DAY, "99.0.0.1"),
        (2 * DAY, C),
    ]
    logins = [success(offset, ip, "ann") for offset, ip in login_history]
    actual = run(
        places.new_country_logins,
        logins,
        "country first_seen ip known_countries logins",
    )
    assert actual == [("Bland", DAY, B, 2, 2)]


def test_password_spray_requires_ten_accounts_averaging_at_most_two_attempts(run):
    usernames_by_ip = {
        A: "abcdefghij" + "a" * 10,
        B: "abcdefghij" + "a" * 11,
        C: [*"abcdefghi", ""],
    }
    logins = [
        login(offset, ip, username)
        for ip, usernames in usernames_by_ip.items()
        for offset, username in enumerate(usernames)
    ]
    actual = run(
        hunting.password_spray_sources,
        logins,
        "ip failures users_tried max_per_user first_seen last_seen",
    )
    assert actual == [(A, 20, 10, 11, 0, 19)]


def test_distributed_attack_requires_five_ips_within_ten_minutes_inclusive(run):
    offsets_by_user = {
        "ann": [0, 1, 2, 3, 600, 601, 601, 5000],
        "bob": [0, 1, 2, 3, 601],
    }
    logins = [
        login(offset, f"10.0.0.{n}", username)
        for username in offsets_by_user
        for n, offset in enumerate(offsets_by_user[username])
    ]
    columns = "username first_reached peak_ips peak_at total_ips"
    actual = run(
        hunting.distributed_account_attacks,
        logins + make_failed_logins([4], "", "bob"),
        columns,
    )
    assert actual == [("ann", 600, 6, 601, 8)]


def test_slow_bruteforce_requires_twenty_failures_on_three_days_without_alerts(run):
    spaced_offsets = [31 * n for n in range(18)]
    logins = make_failed_logins(
        [*spaced_offsets, MIDNIGHT, MIDNIGHT + DAY], A
    ) + make_failed_logins([*spaced_offsets, MIDNIGHT - 1, MIDNIGHT], B)
    logins += make_failed_logins(
        [4, *spaced_offsets[1:], DAY, 2 * DAY], C
    ) + make_failed_logins([*spaced_offsets[1:], DAY, 2 * DAY], "40.0.0.1")
    actual = run(
        hunting.slow_bruteforce_sources,
        logins,
        "ip failures active_days users_tried first_seen last_seen",
    )
    assert actual == [(A, 20, 3, 1, 0, MIDNIGHT + DAY)]


def test_streak_includes_failure_with_same_timestamp_as_success(run):
    logins = make_failed_logins([0, 1, 2, 3], "", "ann") + make_failed_logins(
        [4, 5, 6, 7, 8, *range(10, 15)], A, "ann"
    )
    logins += [success(4, A, "ann"), success(9, A, "ann"), success(20, "", "ann")]
    columns = "success_time failures streak_start distinct_ips same_source"
    assert run(hunting.failure_streaks_before_success, logins, columns) == [
        (4, 5, 0, 1, True),
        (20, 5, 10, 1, False),
    ]


def test_risk_profile_counts_accounts_with_success_at_or_after_first_failure(run):
    logins = (
        make_failed_logins([5], A, "ann")
        + make_failed_logins([5], A, "bob")
        + make_failed_logins([6, 7, 8, 9, None], A)
    )
    logins += [success(5, A, "ann"), success(4, A, "bob"), success(0, B, "ann")]
    columns = "ip country failures successes failure_share users_tried users_entered ip_alerts last_failure"
    assert run(hunting.ip_risk_profile, logins, columns) == [
        (A, "Aland", 6, 2, 0.75, 2, 1, 1, 9)
    ]


def test_lockout_is_attributed_to_latest_failure_at_or_before_lockout_time(run):
    logins = [login(offset, "", "ann", 4740) for offset in (0, 5, 9)] + [
        login(5, A),
        login(5, B),
        login(10, C),
    ]
    actual = run(
        hunting.lockout_causes, logins, "locked_at last_failure last_failure_ip"
    )
    assert actual == [(0, None, None), (5, 5, B), (9, 5, B)]
