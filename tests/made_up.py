"""Test data generators. All accounts, IP addresses, log contents and corrupted files are synthetic."""

import codecs
import csv
import io
import random
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from authsift.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2026, 3, 7, 22, tzinfo=UTC)
EVENT_TYPES = {4625: "failed_login", 4624: "successful_login"}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "double": pa.float64(),
}

GATEWAY_IP = "10.1.1.1"
EXPANDED_IPV6_PREFIX = "2001:0db8:0001:0000:0000:0000:0000:000"
EDGE_CASE_IPS = [
    "",
    None,
    "10.1.1.2 ",
    "10.1.1.2:80",
    "010.1.1.3",
    "unknown",
    "2001:db8::1",
    "10.1.1.4\n",
    "ann",
]
EDGE_CASE_USERS = [
    "",
    None,
    "Ann",
    "CORP\\ann",
    "ann@corp.example",
    "CORP\\",
    'a "b", c',
    "NULL",
    "\uff41",
    "\U0001f600",
]

EDGE_CASE_EVENTS = [
    "<Event/>",
    "<Event><System/><System><EventID>4625</EventID></System></Event>",
    "<Event><System><EventID> +04624\u00a0</EventID><EventID>1</EventID></System></Event>",
    "<Event><System><EventID>4625.0</EventID>"
    "<TimeCreated SystemTime=''> 03/02/2026 07:05:09 </TimeCreated></System></Event>",
    "<Event><System><EventID>2147483648</EventID>"
    "<TimeCreated SystemTime=' '>2026-03-02 07:05:09</TimeCreated></System></Event>",
    "<Event><System><EventID>\uff14625</EventID><Computer> a&amp;b </Computer></System></Event>",
    "<Event note='a > b'><EventData><Data Name='USERNAME'>a</Data><Data Name='AccountName'/>"
    "<TargetUserName> b </TargetUserName><TargetUserName>c</TargetUserName></EventData></Event>",
    "<Event><EventData><Data Name='ip'>-</Data><IpAddress>::FFFF:A01:203</IpAddress><Data>x</Data></EventData></Event>",
    "<Event><EventData><Data Name='Result'>a<!-- </Event> --> <![CDATA[<Event>]]>&#13;b&#13;&#10;\"c\",\\</Data>"
    "<Data Name='logontype'>3</Data><Data Name='LogonType'>10</Data></EventData></Event >",
    "<Event xmlns='urn:a'><System xmlns='urn:b'><EventID>4625</EventID></System>"
    "<EventData><Data Name='Status'>Success</Data><Data Name='IpAddress'>FD00::A</Data></EventData></Event>",
    "<Event><Event><System><EventID>4624</EventID></System></Event><Event /></Event>",
]
MALFORMED_EVENTS = [
    "<Event><System><EventID>4625</EventID></System>",
    "<Event><EventData><Data Name='UserName'>r&d</Data></EventData></Event>",
    "<Event></Event>junk<",
    "<Event><a:b/></Event>",
]


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def login(seconds, ip="10.0.0.1", username="ann", code=4625, **overrides) -> dict:
    """Build an ``auth_events`` row. Use ``numbered`` to assign its ``record_id``."""
    return {
        "record_id": 0,
        "event_time": None if seconds is None else at(seconds),
        "event_id": code,
        "event_type": EVENT_TYPES.get(code, "other"),
        "username": username,
        "ip": ip,
        "status": "Failure" if code == 4625 else "Success",
        "raw_event": "",
        "received_at": at(seconds or 0),
        **overrides,
    }


def numbered(logins) -> list[dict]:
    return [row | {"record_id": record_id} for record_id, row in enumerate(logins)]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: ARROW_TYPES[data_type] for column, data_type in columns}),
    )


def make_events_df(spark, logins):
    return spark.createDataFrame(make_arrow_table("auth_events", numbered(logins)))


def write_tables(data_dir, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def event_xml(row: dict) -> str:
    timestamp = row["event_time"].isoformat() if row["event_time"] else "not recorded"
    return (
        f'<Event>\n <System><EventID>{row["event_id"]}</EventID><TimeCreated SystemTime="{timestamp}"/></System>\n'
        f' <EventData><Data Name="TargetUserName">{escape(row["username"] or "")}</Data>'
        f'<Data Name="IpAddress">{row["ip"] or "-"}</Data></EventData>\n</Event>'
    )


def make_xml_document(logins) -> str:
    return f"<Events>{''.join(map(event_xml, logins))}</Events>"


def make_csv_extract(logins, line_terminator="\n") -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    fields = ["event_id", "event_type", "username", "ip", "status", "raw_event"]
    writer.writerow(["timestamp", *fields])
    writer.writerows(
        [row["event_time"] or "NaT", *(row[name] for name in fields)] for row in logins
    )
    return buffer.getvalue()


def make_edge_case_logins(seed: int = 1, episodes: int = 70) -> list[dict]:
    """Generate five days of logins with coarse timestamps, so ties and events on window boundaries are common.

    The data is skewed: one IP has about a third of the rows, including many duplicates at a single timestamp.
    """
    rng = random.Random(seed)
    ips = [
        f"{subnet}.{host}"
        for subnet in ("10.1.1", "10.17.0", "20.0.0", "30.0.0")
        for host in range(2, 8)
    ]
    ips += [f"{EXPANDED_IPV6_PREFIX}{host}" for host in range(3)] + EDGE_CASE_IPS
    users = ["ann", *(f"user{i}" for i in range(20)), *EDGE_CASE_USERS]
    rows = []
    for _ in range(episodes):
        offset_seconds = rng.randrange(0, 5 * 86_400, 1800)
        source_ips = rng.choice([[GATEWAY_IP], [rng.choice(ips)], rng.sample(ips, 9)])
        target_users = rng.choice([[rng.choice(users)], users[:13], users])
        for _ in range(rng.choice([3, 12, 45])):
            offset_seconds += rng.choice([0, 0, 30, 30, 30, 60, 120, 600])
            seconds = offset_seconds + rng.choice([0, 0, 0, 0, 0.000001])
            code = rng.choice([4625] * 8 + [4624, 4624, 0])
            rows.append(
                login(seconds, rng.choice(source_ips), rng.choice(target_users), code)
            )
    rows += [login(i * 14_400, "40.0.0.1", users[i % 3]) for i in range(25)]
    rows += [login(7200, GATEWAY_IP, users[i % 7]) for i in range(67)]
    rows += [
        login(9000 + host, f"50.0.0.{host}", user)
        for host in range(6)
        for user in users[host // 2 : 12]
    ]
    for row in rows:
        row["received_at"] += timedelta(
            seconds=rng.choice([1] * 12 + [-3601, -3600, 900, 3600, 3601, 270_000])
        )
        row["event_time"] = row["event_time"] if rng.random() > 0.02 else None
        row["status"] = rng.choice([row["status"]] * 8 + ["SUCCESS", "failure"])
        row["raw_event"] = rng.choice(
            [event_xml(row)] * 30 + ["", None, *EDGE_CASE_EVENTS, *MALFORMED_EVENTS]
        )
    rows = numbered(
        rows + [row | {"event_id": 4740, "event_type": "other"} for row in rows[::40]]
    )
    rows += rng.choices(rows, k=40) + [rows[5]] * 30
    rng.shuffle(rows)
    return rows


def make_edge_case_prefixes() -> list[dict]:
    entries = [
        (5, "10.1", "Wideland", None, None, 10.0, 10.0),
        (7, "10.1.1.", "Hidden", "North", "Town", 0.0, 0.0),
        (2, "10.17.0.3", "Narrowland", "North", "Town", -10.0, -170.0),
        (9, "20.", "Firstland", "North", None, 12.0, 11.0),
        (11, "20.", "Secondland", "South", "Town", 50.0, 50.0),
        (12, "2001:0db8:0001:", "Sixland", "Unknown", "Port", 60.0, -100.0),
        (13, "2001:db8", "Shortland", "East", "Port", -60.0, 100.0),
        (14, "unk", "Noland", "East", "Port", 1.0, 1.0),
    ]
    columns = ["list_pos", "ip_prefix", "country", "region", "city", "lat", "lon"]
    return [dict(zip(columns, entry)) for entry in entries]


def make_edge_case_log_texts() -> dict[str, str | None]:
    logins = make_edge_case_logins(seed=2, episodes=20)
    sample_xml = make_xml_document(logins[:3])
    return {
        **{f"part {i}+%41.xml": make_xml_document(logins[i::4]) for i in range(4)},
        "odd.xml": "<?xml version='1.0' encoding='UTF-16'?>\r\n"
        f"<Export><Events>{''.join(EDGE_CASE_EVENTS)}</Events></Export>",
        "comment.xml": f"<Events><!-- {event_xml(logins[0])} --><?note <Event>?></Events>",
        "lone.xml": event_xml(logins[1]),
        "entity.xml": "<!DOCTYPE a [<!ENTITY code '4625'>]>"
        "<a><Event><System><EventID>&code;</EventID></System></Event>></a>",
        "broken.xml": f"<Events>{event_xml(logins[2]).join(MALFORMED_EVENTS)}<Event/>\n{''.join(EDGE_CASE_EVENTS)}<Event\t",
        "rootless.xml": event_xml(logins[3]) * 2,
        "empty.xml": "",
        "null.xml": None,
        **dict.fromkeys(
            [
                ".hidden.xml",
                "upper.XML",
                "open.xml.tmp",
                "archive/old.xml",
                "day=1/old.xml",
            ],
            sample_xml,
        ),
    }


def make_edge_case_changes() -> list[dict]:
    first_xml = make_xml_document(make_edge_case_logins(3, 2)[:9])
    second_xml = make_xml_document(make_edge_case_logins(4, 2)[:7])
    changes = [
        (1, "lone.xml", -1, first_xml),
        (2, "odd.xml", 0, first_xml),
        (4, "new.xml", 5, second_xml),
        (3, "new.xml", 5, first_xml),
        (4, "new.xml", 5, second_xml),
        (5, "part 0+%41.xml", 9, None),
        (6, "part 0+%41.xml", 8, first_xml),
        (7, "part 1+%41.xml", 9, first_xml[:-3]),
        (8, "never.xml", 9, None),
        (9, "archive/new.xml", 9, first_xml),
        (10, "broken.xml", 9, second_xml),
    ]
    return [
        {
            "change_id": change_id,
            "file_path": path,
            "changed_at": at(seconds),
            "removed": text is None,
            "file_text": text,
        }
        for change_id, path, seconds, text in changes
    ]


def make_edge_case_blobs() -> list[bytes | None]:
    text = make_xml_document([login(0, username="René"), login(1, username="Zoë")])
    xml_template = "<?xml version='1.0' encoding='{}'?>" + text
    return [
        text.encode(),
        codecs.BOM_UTF8 + xml_template.format("ISO-8859-1").encode(),
        codecs.BOM_UTF16_LE + xml_template.format("UTF-8").encode("utf-16-le"),
        codecs.BOM_UTF16_BE + text.encode("utf-16-be"),
        xml_template.format("iso-8859-1").encode("latin-1"),
        xml_template.format("UTF-16").encode(),
        xml_template.format("UTF-8").encode("latin-1"),
        text.encode("utf-16")[:-1],
        text.encode("utf-16-le"),
        b"",
        None,
    ]


def make_edge_case_extracts() -> list[str | None]:
    logins = make_edge_case_logins(seed=5, episodes=20)
    malformed_csv = (
        'h\n\n\r\n,+7,other, NA ,\\,"a\r\nb","\\"\r\n'
        "2026-02-30 00:00:00,1,other,,,,\n,1,too,few\n,1,too,many,,,,\n,x,other,,,,\n,2147483648,other,,,,\n \n"
        '"","1","other",un"quoted,"closed"early,"""",""'
    )
    return [
        make_csv_extract(logins[0::3]),
        make_csv_extract(logins[1::3], "\r\n") + "\r\n" + make_csv_extract(logins[:5]),
        make_csv_extract(logins[2::3]) + ',4625,failed_login,ann,,,"<Event>\n ""cut',
        make_csv_extract([]),
        malformed_csv,
        "",
        None,
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    forwarded_events = make_edge_case_logins(seed=6, episodes=30)
    extra_payloads = [
        "<Heartbeat/>",
        "plain text",
        "<Events><Event/></Events>",
        *EDGE_CASE_EVENTS,
        *MALFORMED_EVENTS,
    ]
    forwarded_events += [
        login(0, record_id=-1 - i, raw_event=text)
        for i, text in enumerate(extra_payloads)
    ]
    return {
        "auth_events": make_edge_case_logins(),
        "geo_prefixes": make_edge_case_prefixes(),
        "event_messages": [
            {
                "message_id": row["record_id"],
                "received_at": row["received_at"],
                "xml_text": row["raw_event"],
            }
            for row in forwarded_events
        ],
        "log_files": [
            {
                "file_id": file_id,
                "file_path": path,
                "modified_at": START_TIME,
                "file_text": text,
            }
            for file_id, (path, text) in enumerate(make_edge_case_log_texts().items())
        ],
        "log_file_changes": make_edge_case_changes(),
        "log_blobs": [
            {"blob_id": blob_id, "file_path": f"any/{blob_id}", "file_bytes": content}
            for blob_id, content in enumerate(make_edge_case_blobs())
        ],
        "extract_files": [
            {
                "extract_id": extract_id,
                "file_path": f"{extract_id}.csv",
                "csv_text": text,
            }
            for extract_id, text in enumerate(make_edge_case_extracts())
        ],
    }
