"""Expected output of each streaming job after all input is consumed, computed in plain Python."""

from datetime import timedelta

from tests import brute_force
from tests.brute_force import (
    FIELDS,
    fill_null_strings,
    group,
    filter_on_time,
    timestamped_failures,
)
from tests.helpers import select_columns

TEN_MINUTES = timedelta(minutes=10)


def alerts(events):
    return brute_force.alerts(filter_on_time(events))


def expected_message_alerts(messages):
    return alerts(
        brute_force.parse_message_events(
            [duplicates[0] for duplicates in group(messages, "message_id").values()]
        )
    )


def distinct_events(events):
    columns = [*FIELDS, "raw_event"]
    return [
        dict(zip(columns, values))
        for values in group(
            fill_null_strings(filter_on_time(events, hours=72)), *columns
        )
    ]


def minutes(events):
    rows = [
        row | {"minute": row["event_time"].replace(second=0, microsecond=0)}
        for row in timestamped_failures(filter_on_time(events))
    ]
    return [
        {
            "minute_start": minute,
            "failures": len(minute_rows),
            "distinct_ips": len(group(minute_rows, "ip")),
        }
        for (minute,), minute_rows in group(rows, "minute").items()
    ]


def totals(events):
    latest_failure = max(
        (row["event_time"] for row in timestamped_failures(events)), default=None
    )
    return [brute_force.totals(events) | {"latest_failure": latest_failure}]


def sessions(events):
    all_sessions, open_sessions = [], {}
    for row in timestamped_failures(filter_on_time(events)):
        if (
            row["ip"] not in open_sessions
            or row["event_time"] - open_sessions[row["ip"]][-1]["event_time"]
            > TEN_MINUTES
        ):
            open_sessions[row["ip"]] = []
            all_sessions.append(open_sessions[row["ip"]])
        open_sessions[row["ip"]].append(row)
    return [
        {
            "ip": session_rows[0]["ip"],
            "started_at": session_rows[0]["event_time"],
            "ended_at": session_rows[-1]["event_time"],
            "failures": len(session_rows),
            "distinct_user_count": len(group(session_rows, "username")),
        }
        for session_rows in all_sessions
        if session_rows[0]["ip"]
    ]


def warnings(events):
    rows = fill_null_strings(filter_on_time(events))
    warnings_by_id = {}
    failures = group(timestamped_failures(rows), "username")
    for row in rows:
        if row["event_type"] == "successful_login" and row["username"]:
            login_time = row["event_time"]
            ips = [
                failure["ip"]
                for failure in failures[row["username"],]
                if login_time - TEN_MINUTES <= failure["event_time"] <= login_time
            ]
            if len(ips) >= 5:
                warnings_by_id[row["record_id"]] = row | {
                    "recent_failures": len(ips),
                    "same_ip_failures": ips.count(row["ip"]),
                }
    return select_columns(
        warnings_by_id.values(),
        "record_id",
        "event_time",
        "username",
        "ip",
        "recent_failures",
        "same_ip_failures",
    )
