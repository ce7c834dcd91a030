"""Naive pure-Python reference implementations of the library's logic, built on independent parsers."""

import codecs
import csv
import io
import ipaddress
import math
import random
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

FIELDS = ["event_time", "event_id", "event_type", "username", "ip", "status"]
WINDOWS = {"ip": timedelta(minutes=2), "username": timedelta(minutes=10)}


def group(rows, *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def parse_time(text: str) -> datetime | None:
    time_pattern = r"\d\d:\d\d:\d\d"
    try:
        if re.fullmatch(
            rf"\d{{4}}-\d\d-\d\d[T ]{time_pattern}(\.\d{{1,9}})?(Z|[+-]\d\d:[0-5]\d)?",
            text,
            re.ASCII,
        ):
            timestamp = datetime.fromisoformat(text)
        elif re.fullmatch(
            rf"[A-Z][a-z]{{2}}, \d\d [A-Z][a-z]{{2}} \d{{4}} {time_pattern} GMT",
            text,
            re.ASCII,
        ):
            timestamp = datetime.strptime(text, "%a, %d %b %Y %H:%M:%S GMT")
        elif re.fullmatch(rf"\d\d/\d\d/\d{{4}} {time_pattern}", text, re.ASCII):
            timestamp = datetime.strptime(text, "%m/%d/%Y %H:%M:%S")
        else:
            return None
        return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)
    except (ValueError, OverflowError):
        return None


def parse_int(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def address(text: str):
    try:
        return None if "%" in text else ipaddress.ip_address(text)
    except ValueError:
        return None


def normalize_ip(text: str) -> str:
    ip = address(text.strip())
    if ip is None or text.strip() in ("127.0.0.1", "::1"):
        return ""
    return (
        normalize_ip(str(ip.ipv4_mapped))
        if ip.version == 6 and ip.ipv4_mapped
        else ip.exploded
    )


def parse_dom(text: str | None):
    try:
        return minidom.parseString(text or "")
    except ExpatError:
        return None


def parse_message_root(text: str | None):
    document = parse_dom(text)
    return (
        document.documentElement
        if document and document.documentElement.localName == "Event"
        else None
    )


def children(element, *path: str) -> list:
    matches = [element]
    for name in path:
        matches = [
            child
            for parent in matches[:1]
            for child in parent.childNodes
            if child.localName == name
        ]
    return matches


def extract_text(elements: list) -> str:
    nodes = elements[0].childNodes if elements else []
    return "".join(
        node.data for node in nodes if isinstance(node, minidom.Text)
    ).strip()


def parse_event(element) -> dict:
    data = [
        (item.getAttribute("Name").lower(), extract_text([item]))
        for item in children(element, "EventData", "Data")
    ]

    def get_last_value(*names: str) -> str:
        return ["", *(value for name, value in data if name in names)][-1]

    time_created = children(element, "System", "TimeCreated")
    time_text = (
        (time_created[0].getAttribute("SystemTime") if time_created else "")
        or extract_text(time_created)
    ).strip()
    event_id = parse_int(extract_text(children(element, "System", "EventID"))) or 0
    return {
        "event_time": parse_time(time_text),
        "event_id": event_id,
        "event_type": {4625: "failed_login", 4624: "successful_login"}.get(
            event_id, "other"
        ),
        "username": get_last_value("targetusername", "username", "accountname")
        or extract_text(children(element, "EventData", "TargetUserName")),
        "ip": normalize_ip(get_last_value("ipaddress", "ip"))
        or normalize_ip(extract_text(children(element, "EventData", "IpAddress"))),
        "status": get_last_value("status", "result")
        or {4625: "Failure", 4624: "Success"}.get(event_id, "Unknown"),
        "time_text": time_text,
        "ip_text": get_last_value("ipaddress", "ip"),
        "computer": extract_text(children(element, "System", "Computer")),
        "logon_type": get_last_value("logontype"),
        "data": data,
    }


def parse_document_events(text: str | None) -> list[dict]:
    document = parse_dom(text)
    return (
        [
            parse_event(element)
            for element in document.getElementsByTagNameNS("*", "Event")
        ]
        if document
        else []
    )


def split_fragments(text: str | None) -> list[str]:
    fragments = re.split(r"(?=<Event[>/ \t\r\n])", text or "")[1:]
    return ["".join(fragment.partition("</Event>")[:2]) for fragment in fragments]


def parse_message_events(messages: list[dict]) -> list[dict]:
    return [
        row | parse_event(root)
        for row in messages
        if (root := parse_message_root(row["xml_text"]))
    ]


def is_log_file(path: str) -> bool:
    return path.endswith(".xml") and "/" not in path and not path.startswith(".")


def folder_events(files: list[dict]) -> list[dict]:
    return [
        file | event
        for file in files
        if is_log_file(file["file_path"])
        for event in parse_document_events(file["file_text"])
    ]


def apply_file_changes(files: list[dict], changes: list[dict]) -> list[dict]:
    versions = [((file["modified_at"], -math.inf), file) for file in files]
    versions += [
        ((change["changed_at"], change["change_id"]), change) for change in changes
    ]
    latest_by_path = {
        file["file_path"]: file
        for _, file in sorted(versions, key=lambda version: version[0])
    }
    return [file for file in latest_by_path.values() if not file.get("removed")]


def decode(content: bytes | None) -> str | None:
    content = content or b""
    declaration = (
        content.split(b"?>")[0].upper() if content.startswith(b"<?xml") else b""
    )
    encoding = "latin-1" if b"ISO-8859-1" in declaration else "utf-8-sig"
    try:
        return content.decode(
            "utf-16"
            if content[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
            else encoding
        )
    except UnicodeError:
        return None


def parse_csv_records(text: str | None) -> list[list[str]]:
    """Parse the records after the header. An unclosed quote consumes the sentinel line and yields an empty record."""
    records = [
        record
        for record in csv.reader(io.StringIO((text or "") + "\nend", newline=""))
        if record
    ]
    return records[1:-1] + ([] if records[-1] == ["end"] else [[]])


def csv_event(record: list[str]) -> dict | None:
    if len(record) != 7 or parse_int(record[1]) is None:
        return None
    return dict(
        zip(
            [*FIELDS, "raw_event"],
            [parse_time(record[0].strip()), parse_int(record[1]), *record[2:]],
        )
    )


def extract_events(files: list[dict]) -> list[dict]:
    return [
        event
        for file in files
        for event in map(csv_event, parse_csv_records(file["csv_text"]))
        if event
    ]


def validate_csv_records(text: str) -> list[dict]:
    return [
        {"record_no": record_no, "accepted": event is not None}
        | (event or dict.fromkeys([*FIELDS, "raw_event"]))
        for record_no, event in enumerate(
            map(csv_event, parse_csv_records(text)), start=1
        )
    ]


def fill_null_strings(events) -> list[dict]:
    return [
        row | {name: row.get(name) or "" for name in ("username", "ip", "raw_event")}
        for row in events
    ]


def failures(events) -> list[dict]:
    return [
        row for row in fill_null_strings(events) if row["event_type"] == "failed_login"
    ]


def timestamped_failures(events) -> list[dict]:
    return sorted(
        (row for row in failures(events) if row["event_time"]),
        key=lambda row: row["event_time"],
    )


def filter_on_time(events, hours: int = 1) -> list[dict]:
    tolerance = timedelta(hours=hours)
    return [
        row
        for row in events
        if row["event_time"]
        and abs(row["event_time"] - row["received_at"]) <= tolerance
    ]


def bursts(timestamps: list, threshold: int, window) -> list[tuple]:
    intervals, pending = [], []
    for timestamp in sorted(timestamps):
        pending.append(timestamp)
        if len(pending) >= threshold and timestamp - pending[-threshold] <= window:
            intervals.append((pending[-threshold], timestamp))
            pending = []
    return intervals


def alerts(events, thresholds=(5, 5), windows=WINDOWS) -> list[dict]:
    alert_rows = []
    for threshold, (flag_type, window) in zip(thresholds, windows.items()):
        for (key,), rows in group(timestamped_failures(events), flag_type).items():
            for first_seen, last_seen in (
                bursts([row["event_time"] for row in rows], threshold, window)
                if key
                else []
            ):
                burst_rows = [
                    row for row in rows if first_seen <= row["event_time"] <= last_seen
                ]
                alert_rows.append(
                    {
                        "flag_type": flag_type,
                        "flag_value": key,
                        "first_seen": first_seen,
                        "last_seen": last_seen,
                        "count": threshold,
                        "sample_ips": sorted({row["ip"] for row in burst_rows}),
                        "sample_users": sorted({row["username"] for row in burst_rows}),
                    }
                )
    return alert_rows


def features(
    rows: list[dict], *keys: str, variety=("distinct_user_count", "username")
) -> list[dict]:
    """Compute failure features grouped by ``keys``. ``rows`` must be failures sorted by event time."""
    return [
        {
            **dict(zip(keys, key_values)),
            "total_failures": len(group_rows),
            variety[0]: len({row[variety[1]] for row in group_rows}),
            "failures_per_min": len(group_rows)
            / max(
                1,
                (group_rows[-1]["event_time"] - group_rows[0]["event_time"])
                / timedelta(minutes=1),
            ),
        }
        for key_values, group_rows in group(rows, *keys).items()
    ]


def recent_features(events, minutes: int) -> list[dict]:
    rows = timestamped_failures(events)
    return features(
        [
            row
            for row in rows
            if rows[-1]["event_time"] - row["event_time"] <= timedelta(minutes=minutes)
        ],
        "ip",
    )


def totals(events) -> dict:
    return {
        "total_events": len(events),
        "total_failures": len(failures(events)),
        "unique_ips": len(group(fill_null_strings(events), "ip")),
        "unique_users": len(group(fill_null_strings(events), "username")),
    }


def isolation_scores(points: list[tuple], trees: int) -> dict[tuple, float]:
    """Score each distinct point using the recursive algorithm from the Isolation Forest paper."""
    rng = random.Random(0)
    sample_size = min(256, len(points))
    path_lengths = dict.fromkeys(points, 0.0)

    def average_path_length(count: int) -> float:
        return (
            2 * (math.log(count - 1) + 0.5772156649) - 2 * (count - 1) / count
            if count > 2
            else count - 1
        )

    def accumulate_path_lengths(
        sample: list[tuple], query_points: list[tuple], depth: int
    ) -> None:
        axes = [
            (axis, min(values), max(values))
            for axis, values in enumerate(zip(*sample))
            if len(set(values)) > 1
        ]
        if not axes or depth >= math.ceil(math.log2(sample_size)):
            for point in query_points:
                path_lengths[point] += depth + average_path_length(len(sample))
            return
        axis, low, high = rng.choice(axes)
        split_value = rng.uniform(low, high)
        for is_right in (False, True):
            accumulate_path_lengths(
                *(
                    [
                        point
                        for point in subset
                        if (point[axis] > split_value) == is_right
                    ]
                    for subset in (sample, query_points)
                ),
                depth + 1,
            )

    for _ in range(trees):
        accumulate_path_lengths(rng.sample(points, sample_size), list(path_lengths), 0)
    return {
        point: 2 ** (-length / trees / average_path_length(sample_size))
        for point, length in path_lengths.items()
    }
