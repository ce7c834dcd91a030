"""Tests for summarizing, splitting and salvaging XML in chunks. All exports are synthetic, and many are malformed."""

import json
import random
from functools import reduce
from xml.etree import ElementTree

import pytest

from authsift.jobs import extract
from authsift.jobs.event_store import IncrementalEventStore
from authsift.operators.prefix_scan import FAN_IN
from authsift.session import configured
from authsift.sources import xml_outlines
from authsift.sources.chunks import Chunks
from authsift.sources.files import LARGE_FILE_BYTES, MAX_RECORD_BYTES, read_files
from authsift.sources.fragments import extract_chunk_fragments
from authsift.sources.xml_outlines import (
    INITIAL_SUMMARY,
    merge_summaries,
    find_outermost_split_points,
    find_nesting_error,
    summarize,
)
from authsift.sources.xml_segments import split_into_segments
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, records, write_files

EVENT = made_up.event_xml(made_up.login(0))
PROLOGS = [
    "",
    "<?xml version='1.0'?><!-- <a> -->",
    f"<!--{'-a' * 300}--><!DOCTYPE Events SYSTEM 'a>b'><?note {'?' * 600}?>",
    f"<!DOCTYPE Events [<!-- {'it' * 300}'s ]> --><!ENTITY e '<b>]></b>'><!ATTLIST Data Name CDATA \"ip\">]\n>",
    f"<!DOCTYPE Events [<!ENTITY e 'x'>]><!--{' ' * 900}-->",
]
CONTENT_SNIPPETS = [
    *made_up.EDGE_CASE_EVENTS,
    f"<!-- {EVENT} <![CDATA[ -<?a -->",
    f"<![CDATA[{EVENT}<!--{']' * 700}]]>",
    f"<?note {EVENT} ?>",
    'text &amp; "it\'s" ] > ' * 40,
    f"<Day n='>' m=\"'\">{EVENT}</Day>",
    f"<Day n='{'>' * 2000}' xmlns:q='urn:q'><q:Event/>{EVENT}<q:Event/></Day>",
    "<p:Event></p:Event>",
    "<!---->",
]
MALFORMED_SNIPPETS = [
    "&",
    "&e;",
    "<b>",
    "</b>",
    "<!--",
    "--",
    "]]>",
    "</Events><Events>",
    "<",
    "\x01",
    '"',
    "'",
    "<!DOCTYPE a>",
]
LONG_SPAN_TEMPLATES = {
    "comment": "<Events><!--{}--><Event/></Events>",
    "CDATA": "<Events><Event/><![CDATA[{}]]></Events>",
    "instruction": "<Events><?note {}?><Event/></Events>",
    "text": "<Events>{}<Event/></Events>",
    "comment before the root": "<!--{}--><Event/>",
    "comment after the root": "<Event/><!--{}-->",
    "comment in the document type": "<!DOCTYPE Event [<!--{}-->]><Event/>",
}


def extract_events(documents: list[str]) -> list[bytes] | None:
    try:
        elements = [
            element
            for text in documents
            for element in ElementTree.fromstring(text).iter()
        ]
    except ElementTree.ParseError:
        return None
    events = [
        element for element in elements if element.tag.rpartition("}")[2] == "Event"
    ]
    for event in events:
        event.tail = None
    return list(map(ElementTree.tostring, events))


def merge_in_random_order(summaries: list[dict], rng: random.Random) -> dict:
    summaries = list(summaries)
    while len(summaries) > 1:
        i = rng.randrange(len(summaries) - 1)
        summaries[i : i + 2] = [merge_summaries(*summaries[i : i + 2])]
    return summaries[0]


def segment_locally(chunks: list[str], rng: random.Random) -> list[str] | None:
    """Segment XML without Spark. Each context merges an earlier one with the later summaries, grouped at random."""
    summaries = list(map(summarize, chunks))
    contexts = [INITIAL_SUMMARY]
    documents = [""]
    for offset in range(1, len(chunks) + 1):
        start = rng.randrange(max(offset - 4, 0), offset)
        contexts.append(
            merge_in_random_order([contexts[start], *summaries[start:offset]], rng)
        )
    if find_nesting_error(contexts[-1]):
        return None
    for text, context in zip(chunks, contexts):
        offset = 0
        for split_point in find_outermost_split_points(context, text) or []:
            documents[-1:] = [
                documents[-1] + text[offset : split_point.place] + split_point.closing,
                split_point.opening,
            ]
            offset = split_point.place
        documents[-1] += text[offset:]
    return documents


def split_into_chunks(text: str, size: int) -> list[str]:
    return [text[offset : offset + size] for offset in range(0, len(text), size)]


@pytest.mark.parametrize(
    ("size", "files"), [(3, 6), (19, 25), (70, 60), (600, 300), (5000, 300)]
)
def test_segments_are_well_formed_iff_file_is_well_formed(monkeypatch, size, files):
    monkeypatch.setattr(xml_outlines, "STRETCH", 500)
    monkeypatch.setattr(xml_outlines, "LONGEST_TAG", 1500)
    rng, outcomes = random.Random(size), set()
    for _ in range(files):
        text = f"{rng.choice(PROLOGS)}<Events xmlns:p='urn:p'>{''.join(rng.choices(CONTENT_SNIPPETS, k=6))}</Events>"
        text += rng.choice(["", f"<!-- {'<end>' * 200} -->"])
        if rng.random() < 0.6:
            offset = rng.randrange(len(text))
            text = (
                text[:offset]
                + rng.choice(MALFORMED_SNIPPETS)
                + text[offset + rng.choice([0, 0, 0, 1, 9, 99_999]) :]
            )
        segments = segment_locally(
            split_into_chunks(text, size + rng.randrange(3)), rng
        )
        assert (segments and extract_events(segments)) == extract_events([text]), text
        outcomes.add(extract_events([text]) is None)
    assert outcomes == {False, True}


@pytest.mark.parametrize("filler", ["word ", "x", "- ", '"it\'s" ', "] > "])
@pytest.mark.parametrize("name", LONG_SPAN_TEMPLATES)
def test_summary_and_segment_sizes_are_bounded_for_long_spans_without_markup(
    name, filler
):
    text = LONG_SPAN_TEMPLATES[name].format(filler * (1_000_000 // len(filler)))
    chunks = split_into_chunks(text, 50_000)
    segments = segment_locally(chunks, random.Random(0))
    assert (
        extract_events(segments) == [b"<Event />"] and max(map(len, segments)) < 110_000
    )
    assert len(json.dumps(reduce(merge_summaries, map(summarize, chunks[1:])))) < 3000


def test_excessive_nesting_is_reported_and_summary_stays_bounded():
    summary = reduce(merge_summaries, [summarize("<a>" * 100_000)] * 5, INITIAL_SUMMARY)
    assert (
        find_nesting_error(summary) == "too much markup is open at once"
        and len(json.dumps(summary)) < 300
    )


def test_unclosed_doctype_does_not_assign_whole_file_to_one_task(spark):
    body = f"<Events>{EVENT * 200}</Events>"
    texts = [
        f"<!DOCTYPE Events {suffix}{body}"
        for suffix in ("", "[", "[<!ENTITY e 'open", "[<!-- ")
    ]
    rows = [
        (file_id, *chunk)
        for file_id, text in enumerate(texts)
        for chunk in enumerate(split_into_chunks(text, 1000))
    ]
    chunks = Chunks(
        spark.createDataFrame(rows, "file int, chunk_no bigint, text string"), ["file"]
    )
    with configured(spark, {FAN_IN: "4"}):
        segments, malformed_df = split_into_segments(chunks)
    segments = segments.collect()
    assert max(len(row.content) for row in segments) < 2000
    unparseable_files = {
        row.file for row in segments if extract_events([row.content]) is None
    }
    assert unparseable_files | {row.file for row in malformed_df.collect()} == set(
        range(len(texts))
    )


def test_incremental_event_store_loads_large_files(spark, tmp_path):
    store = IncrementalEventStore(spark, f"{tmp_path}/mirror")
    with configured(spark, {LARGE_FILE_BYTES: "3000"}):
        store.load(
            write_files(
                tmp_path / "logs",
                {"large.xml": f"<a>{EVENT * 50}</a>", "small.xml": EVENT},
            )
        )
    assert dict(store.events().groupBy("file_path").count().collect()) == {
        "large.xml": 50,
        "small.xml": 1,
    }


def test_chunked_salvage_matches_whole_file_salvage_and_skips_valid_files(
    spark, tmp_path
):
    rng = random.Random(3)
    valid_xml = made_up.make_xml_document(made_up.make_edge_case_logins(episodes=3))
    multibyte_text = "é😀\ufffd" * 3000
    snippets = [
        *made_up.EDGE_CASE_EVENTS,
        *made_up.MALFORMED_EVENTS,
        "<Event",
        "<Events>",
        f"<Event>{multibyte_text}</Event>",
    ]
    malformed_xml = "".join(rng.choices(snippets, k=150))
    contents = {
        "healthy.xml": valid_xml,
        "one flaw.xml": valid_xml.replace("</System>", "&</System>", 1),
        "broken.xml": malformed_xml,
        "wide.xml": malformed_xml.encode("utf-16")[:-1],
        "bad bytes.xml": malformed_xml.encode().replace(b"a&amp;b", b"\xe2\x82 \xff"),
        "small.xml": "<Event/><Event>",
    }
    log_dir = write_files(tmp_path / "logs", contents)
    results = []
    for limit in ("1000000", "3000"):
        with configured(
            spark,
            {LARGE_FILE_BYTES: limit, "spark.sql.sources.binaryFile.maxLength": limit},
        ):
            fragments = records(
                extract.salvage_files(spark, log_dir, f"{tmp_path}/{limit}")
            )
        results.append(
            (fragments, records(spark.read.parquet(f"{tmp_path}/{limit}/quarantine")))
        )
    for whole_file_rows, chunked_rows in zip(*results):
        assert_same_rows(chunked_rows, whole_file_rows)
    assert {row["file_path"] for row in fragments} == contents.keys() - {"healthy.xml"}
    assert sum(row["file_path"] == "broken.xml" for row in fragments) == len(
        brute_force.split_fragments(malformed_xml)
    )


@pytest.mark.parametrize("limit", ["32", "240"])
def test_extracts_fragments_across_chunk_boundaries(spark, tmp_path, limit):
    rng = random.Random(4)
    snippets = [
        "<Event>",
        "<Event/",
        "<Event\n",
        "</Event>",
        "<Event",
        "<Events>",
        "<",
        "</Even",
        "é",
        "😀",
    ]
    contents = {f"{i}.xml": "".join(rng.choices(snippets, k=30)) for i in range(40)}
    files_df = read_files(spark, write_files(tmp_path, contents))
    with configured(spark, {LARGE_FILE_BYTES: limit, FAN_IN: "8"}):
        actual = (
            extract_chunk_fragments(Chunks.of_files(files_df, ["file_path"]))
            .drop("location")
            .collect()
        )
    expected = [
        (name, *fragment)
        for name, text in contents.items()
        for fragment in enumerate(brute_force.split_fragments(text), 1)
    ]
    assert sorted(actual) == sorted(expected)


def test_unterminated_fragment_is_truncated_and_quarantined(spark, tmp_path):
    log_dir = write_files(
        tmp_path / "logs", {"zeros.xml": "<Event>" + "\0" * 200_000 + "<Event></Event>"}
    )
    with configured(spark, {LARGE_FILE_BYTES: "8000", MAX_RECORD_BYTES: "9000"}):
        actual = (
            extract.salvage_files(spark, log_dir, f"{tmp_path}/out")
            .select("fragment_no", "recovered")
            .collect()
        )
    assert sorted(actual) == [(1, False), (2, True)]
    assert (
        len(spark.read.parquet(f"{tmp_path}/out/quarantine").first().fragment) == 10_000
    )
