"""Test XML and CSV ingestion against reference parsers and with on-disk directories."""

import random
from collections import Counter
from itertools import accumulate
from xml.etree import ElementTree

import pytest

from authsift.analytics.intake import audit_files
from authsift.events import EVENT_COLUMNS
from authsift.jobs import extract
from authsift.plans import reports
from authsift.session import configured
from authsift.sources.chunks import Chunks
from authsift.sources.csv_extract import (
    parse_extract_files,
    read_written_extract,
    write_csv,
)
from authsift.sources.files import LARGE_FILE_BYTES, read_files
from authsift.sources.logs import parse_messages
from authsift.sources.storage import overwrite_table
from authsift.sources.tables import load_table
from authsift.sources.xml_segments import split_into_segments
from tests import brute_force, made_up
from tests.brute_force import FIELDS
from tests.helpers import assert_same_rows, select_columns, records, table, write_files


def test_csv_extract_round_trips_arbitrary_text_with_both_readers(spark, tmp_path):
    # Generate random strings from characters that CSV dialects handle differently.
    rng, tokens = random.Random(0), [
        *'",\\\r\n\t #a',
        "\r\n",
        '""',
        "NULL",
        "\x85",
        "\u2028",
        "\ufeff",
        "\U0001f600",
    ]
    text_columns = ["username", "ip", "status", "raw_event"]
    logins = [
        made_up.login(rng.choice([None, 0, 0.25, -1.000001]))
        | {
            name: "".join(rng.choices(tokens, k=rng.randrange(5)))
            for name in text_columns
        }
        for _ in range(3000)
    ]
    write_csv(
        made_up.make_events_df(spark, logins).select(EVENT_COLUMNS), str(tmp_path)
    )
    assert_same_rows(
        read_written_extract(spark, str(tmp_path)),
        select_columns(logins, *EVENT_COLUMNS),
    )
    valid_df = parse_extract_files(read_files(spark, str(tmp_path))).filter(
        "problem IS NULL"
    )
    assert_same_rows(
        valid_df.select(EVENT_COLUMNS), select_columns(logins, *EVENT_COLUMNS)
    )


def test_malformed_csv_parsing_matches_stdlib(spark, either_route):
    # Synthetic malformed CSV, plus one field long enough to overflow the stack if parsed recursively.
    rng = random.Random(1)
    tokens = [*'""",,a \n', "\r\n", "\n,1,,,,,", '\n,2,"x",,"",']
    texts = [
        "h\n" + "".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(3000)
    ]
    files = [
        {"csv_text": text} for text in [*texts, 'h\n,3,,,,,"' + 'a""\n' * 40_000 + '"']
    ]
    files_df = spark.createDataFrame(
        [("a.csv", file["csv_text"]) for file in files],
        "file_path string, content string",
    )
    valid_df = (
        parse_extract_files(files_df).filter("problem IS NULL").select(EVENT_COLUMNS)
    )
    assert_same_rows(valid_df, brute_force.extract_events(files))


def expected_salvaged_fragments(texts: dict[int, str | None]) -> list[dict]:
    expected = []
    for file_id, text in texts.items():
        for fragment_no, fragment in enumerate(
            [] if brute_force.parse_dom(text) else brute_force.split_fragments(text),
            start=1,
        ):
            root = brute_force.parse_message_root(fragment)
            event = brute_force.parse_event(root) if root else dict.fromkeys(FIELDS)
            expected.append(
                event
                | {
                    "file_id": file_id,
                    "fragment_no": fragment_no,
                    "recovered": root is not None,
                }
            )
    return select_columns(expected, "file_id", "fragment_no", "recovered", *FIELDS)


def test_failures_by_host(spark, any_dir):
    logins = []
    for row in table(any_dir, "auth_events"):
        if row["event_type"] != "other":
            root = brute_force.parse_message_root(
                row["raw_event"]
            ) or brute_force.parse_message_root("<Event/>")
            logins.append(brute_force.parse_event(root) | row)
    expected = [
        {
            "computer": computer,
            "logon_type": logon_type,
            "failures": len(failures := brute_force.failures(group_rows)),
            "successes": len(group_rows) - len(failures),
            "failing_ips": len({row["ip"] for row in failures} - {""}),
        }
        for (computer, logon_type), group_rows in brute_force.group(
            logins, "computer", "logon_type"
        ).items()
    ]
    assert_same_rows(reports.failures_by_host(spark, any_dir), expected)


def test_directory_and_dataframe_sources_produce_same_results(
    spark, either_route, tmp_path, caplog
):
    texts = made_up.make_edge_case_log_texts() | {
        "_dc 1+é.xml": "<Event/>",
        "_cut.xml": "<Event>",
        "_old/a.xml": "",
        "0.xml": "",
    }
    log_dir = write_files(tmp_path / "my logs", texts)
    files_df = spark.createDataFrame(
        list(texts.items()), "file_path string, content string"
    )
    event_dfs, rejects, audits = [], [], []
    for name, source in {"packed": files_df, "extract": log_dir}.items():
        event_dfs.append(
            extract.extract_events(spark, source, f"{tmp_path}/{name}").drop(
                "raw_event"
            )
        )
        rejects.append(
            sorted(
                row.file_path
                for row in spark.read.parquet(f"{tmp_path}/{name}-rejected").collect()
            )
        )
        audits.append(records(audit_files(read_files(spark, source))))
    assert_same_rows(*event_dfs)
    assert_same_rows(*audits)
    assert len(audits[0]) == len(texts)
    malformed = sorted(
        name
        for name in texts
        if brute_force.is_log_file(name) and not brute_force.parse_dom(texts[name])
    )
    assert rejects == [malformed, malformed]
    assert f"Set aside {len(malformed)}" in caplog.text
    headers = {
        part.read_text().partition("\n")[0]
        for part in (tmp_path / "extract").glob("*.csv")
    }
    assert headers == {"timestamp,event_id,event_type,username,ip,status,raw_event"}


def reassemble_texts(chunks: list[dict]) -> dict[int, str]:
    chunks_by_file = brute_force.group(
        sorted(chunks, key=lambda chunk: (chunk["piece_no"], chunk["piece_id"])),
        "file_id",
    )
    return {
        file_id: "".join(chunk["piece_text"] for chunk in file_chunks)
        for (file_id,), file_chunks in chunks_by_file.items()
    }


def expected_piece_events(chunks: list[dict]) -> list[dict]:
    texts = reassemble_texts(chunks)
    return [
        event | {"file_id": file_id}
        for file_id in texts
        for event in brute_force.parse_document_events(texts[file_id])
    ]


def test_chunk_boundaries_do_not_affect_events_or_rejects(spark, tmp_path):
    # Synthetic XML exports, most of them corrupted at a random offset.
    rng = random.Random(2)
    event = made_up.event_xml(made_up.login(0))
    non_elements = [
        f"<!-- {event} <![CDATA[ -<?a -->",
        f"<![CDATA[{event}<!--]]]>",
        f"<?note {event} ?>",
        "text &amp; more",
    ]
    corruptions = [
        "",
        "",
        "",
        "&",
        "<b>",
        "</b>",
        "<!--",
        "--",
        "]]>",
        "</Events><Events>",
        "<",
        "\x01",
    ]
    prologs = [
        "",
        "<?xml version='1.0'?><!-- <a> -->",
        "<!DOCTYPE Events [<!ENTITY e '<b>'>]>",
    ]
    event_variants = [f"<Day n='>'>{event}</Day>", "<p:Event></p:Event>"]
    chunks, malformed = [], set()
    for file_id in range(300):
        body = "".join(
            rng.choices(
                [*made_up.EDGE_CASE_EVENTS, *non_elements, *event_variants], k=8
            )
        )
        text = f"{rng.choice(prologs)}<Events xmlns:p='urn:p'>{body}</Events><!-- <end> -->"
        offset = rng.randrange(30, len(text))
        chunk_size = rng.randint(1, 5)
        text = (
            text[:offset]
            + rng.choice(corruptions)
            + (text[offset:] if file_id % 20 else "")
        )
        chunk_numbers = accumulate(rng.choices([0, 1, 1, 9], k=len(text)))
        for chunk_no, start in zip(chunk_numbers, range(0, len(text), chunk_size)):
            chunk = {"piece_id": len(chunks), "file_id": file_id, "piece_no": chunk_no}
            chunks.append(chunk | {"piece_text": text[start : start + chunk_size]})
        malformed |= set() if brute_force.parse_dom(text) else {file_id}
    chunks_df = load_table(
        spark,
        made_up.write_tables(tmp_path, large_log_pieces=chunks[::-1]),
        "large_log_pieces",
    )
    events_df = extract.extract_chunks(chunks_df, f"{tmp_path}/extract").drop(
        "raw_event"
    )
    assert_same_rows(
        events_df, select_columns(expected_piece_events(chunks), "file_id", *FIELDS)
    )
    assert {
        row.file_id
        for row in spark.read.parquet(f"{tmp_path}/extract-rejected").collect()
    } == malformed


def test_file_is_split_when_doctype_spans_chunks(spark):
    events = "".join(f"<Event>&e;{i}</Event>" for i in range(500))
    texts = {
        n: f"<!DOCTYPE Events [<!-- {'<b>' * n} --><!ENTITY e 'no'>]><Events>{events}</Events>"
        for n in (30, 200)
    }
    rows = [
        (n, offset, text[offset : offset + 100])
        for n, text in texts.items()
        for offset in range(0, len(text), 100)
    ]
    chunks = Chunks(
        spark.createDataFrame(rows, "file int, chunk_no bigint, text string"), ["file"]
    )
    segments, malformed_df = split_into_segments(chunks)
    segments = segments.collect()
    assert (
        malformed_df.isEmpty()
        and max(len(row.content) for row in segments) < len(events) / 4
    )
    actual = [
        (row.file, event.text)
        for row in segments
        for event in ElementTree.fromstring(row.content)
    ]
    assert sorted(actual) == sorted((n, f"no{i}") for n in texts for i in range(500))


def test_large_file_among_small_files_is_read_in_chunks(spark, tmp_path):
    texts = {
        "large.xml": made_up.make_xml_document(made_up.make_edge_case_logins()),
        "small.xml": "<Event/>",
    }
    log_dir = write_files(
        tmp_path / "logs", {name: text.encode("utf-16") for name, text in texts.items()}
    )
    with configured(
        spark,
        {LARGE_FILE_BYTES: "50000", "spark.sql.sources.binaryFile.maxLength": "50000"},
    ):
        events_df = extract.extract_events(spark, log_dir, f"{tmp_path}/extract")
    expected = [
        event
        for text in texts.values()
        for event in brute_force.parse_document_events(text)
    ]
    assert_same_rows(events_df.drop("raw_event"), select_columns(expected, *FIELDS))
    assert len(events_df.inputFiles()) > 1


def test_malicious_xml_does_not_fail_job(spark, tmp_path):
    # Synthetic attacks on the parser: a reserved namespace prefix, deep nesting, and a local external entity (XXE).
    texts = {
        "prefix.xml": "<a><xml:Event/></a>",
        "deep.xml": f"<Event xmlns:a='urn:a'>{'<b>' * 5000}{'</b>' * 5000}</Event>",
        "external.xml": "<!DOCTYPE a [<!ENTITY b SYSTEM 'prefix.xml'>]><Event>&b;</Event>",
    }
    events_df = extract.extract_events(
        spark, write_files(tmp_path / "logs", texts), f"{tmp_path}/extract"
    )
    assert sorted(row.raw_event.count("</b>") for row in events_df.collect()) == [
        0,
        5000,
    ]
    assert spark.read.parquet(f"{tmp_path}/extract-rejected").select(
        "file_path"
    ).collect() == [("external.xml",)]


def test_rerun_on_empty_directory_clears_extract(spark, tmp_path):
    log_dir = write_files(
        tmp_path / "logs",
        {"a.xml": made_up.make_xml_document([made_up.login(0)]).encode("utf-16")},
    )
    assert extract.extract_events(spark, log_dir, f"{tmp_path}/extract").count() == 1
    assert (
        extract.extract_events(
            spark, write_files(tmp_path / "none", {}), f"{tmp_path}/extract"
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "names",
    [["a.xml"], ["notes.txt", "_SUCCESS"], [".env"], ["_notes"], ["part-list.txt"]],
)
def test_unrelated_files_are_not_overwritten(spark, tmp_path, names):
    log_dir = write_files(tmp_path / "logs", dict.fromkeys(names, "<Event/>"))
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), log_dir)
    assert (tmp_path / "logs" / names[0]).exists()


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    overwrite_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="refresh failed"):
        overwrite_table(
            spark.range(5).filter("assert_true(id < 4, 'refresh failed') IS NULL"),
            str(tmp_path),
        )
    assert spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.parametrize("marker", [{}, {"_SUCCESS": ""}])
def test_existing_csv_files_are_reused_and_invalid_records_quarantined(
    spark, odd_dir, tmp_path, marker
):
    files = table(odd_dir, "extract_files")
    extract_dir = write_files(
        tmp_path / "collected",
        {file["file_path"]: file["csv_text"] for file in files} | marker,
    )
    events_df, reused = extract.load_or_extract(spark, None, extract_dir)
    assert reused
    assert_same_rows(events_df, brute_force.extract_events(files))
    reject_counts = {
        file["file_path"]: len(brute_force.parse_csv_records(file["csv_text"]))
        - len(brute_force.extract_events([file]))
        for file in files
    }
    assert Counter(
        row.file_path for row in spark.read.parquet(f"{extract_dir}-rejected").collect()
    ) == Counter(reject_counts)
    assert_same_rows(
        extract.load_extract(spark, f"{extract_dir}/0.csv", f"{tmp_path}/bad"),
        brute_force.extract_events(files[:1]),
    )


def test_extract_is_reused_unless_incomplete_or_refreshed(spark, tmp_path):
    log_dir = write_files(tmp_path / "logs", {"a.xml": "<Event/>"})
    extract_dir = write_files(
        tmp_path / "extract",
        {"part-00000.csv": made_up.make_csv_extract([made_up.login(0)] * 9)},
    )

    def run_extract(refresh: bool = False) -> tuple[int, bool]:
        events_df, reused = extract.load_or_extract(
            spark, log_dir, extract_dir, refresh
        )
        return events_df.count(), reused

    assert run_extract() == (1, False)
    write_files(tmp_path / "logs", {"b.xml": "<Event/>"})
    assert run_extract() == (1, True)
    assert run_extract(refresh=True) == (2, False)


def test_unparseable_messages_are_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    extract.filter_valid_messages(
        parse_messages(load_table(spark, odd_dir, "event_messages")),
        ["ip"],
        f"{tmp_path}/bad",
    )
    unparseable = [
        row
        for row in table(odd_dir, "event_messages")
        if not brute_force.parse_message_root(row["xml_text"])
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/bad").drop("problem"),
        select_columns(unparseable, "message_id", "xml_text"),
    )


def test_salvages_files_with_encoding_errors(spark, tmp_path):
    text = made_up.make_xml_document(
        [made_up.login(0, username="ann"), made_up.login(1, username="Zoë")]
    )
    log_dir = write_files(
        tmp_path / "logs",
        {"cut.xml": text.encode("utf-16")[:-41], "latin.xml": text.encode("latin-1")},
    )
    extract.salvage_files(spark, log_dir, f"{tmp_path}/out")
    assert [
        row.username
        for row in spark.read.parquet(f"{tmp_path}/out/recovered").collect()
    ] == ["ann", "ann"]
    quarantined = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert sorted((row.file_path, row.fragment[:7]) for row in quarantined) == [
        ("cut.xml", "<Event>"),
        ("latin.xml", "<Event>"),
    ]
