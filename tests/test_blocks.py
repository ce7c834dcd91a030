"""Compare large-file reads restricted to Spark's readers with the small-file code path. All files are synthetic."""

import codecs
import random
from contextlib import AbstractContextManager

import pytest

from authsift.jobs.extract import extract_events, validate_extract_file, salvage_files
from authsift.session import configured
from authsift.sources import blocks
from authsift.sources.blocks import Blocks
from authsift.sources.csv_extract import parse_extract_files
from authsift.sources.files import (
    LARGE_FILE_BYTES,
    MAX_RECORD_BYTES,
    read_files,
    split_by_size,
)
from authsift.sources.locations import DIRECT_FILE_ACCESS
from authsift.streaming import feed, ingest
from authsift.streaming.runner import StreamRun
from tests import made_up
from tests.helpers import assert_same_rows, records, write_files
from tests.test_large_csv import generate_fuzz_text


def force_spark_file_access(
    spark, large_file_bytes: int, split: int = 1 << 20
) -> AbstractContextManager:
    """Disable direct file access and make whole-file reads fail for files larger than ``large_file_bytes``."""
    limit_conf = dict.fromkeys(
        [LARGE_FILE_BYTES, "spark.sql.sources.binaryFile.maxLength"],
        str(large_file_bytes),
    )
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.files.maxPartitionNum": "4",
    }
    return configured(
        spark, {DIRECT_FILE_ACCESS: "false", **limit_conf, **partition_conf}
    )


def test_blocks_preserve_bytes_and_offsets(spark, tmp_path, as_if_huge, monkeypatch):
    rng, bom = random.Random(0), codecs.BOM_UTF8
    payload = b"".join(
        rng.choices([b"\n", b"\r", b"\r\n", b"\0", b"\xff", b"a", bom], k=500)
    )
    affixes = [
        (prefix, suffix)
        for prefix in (b"", b"\n", bom, bom + b"\n", bom * 2)
        for suffix in (b"a", b"\n", b"\r")
    ]
    contents = {
        f"{i}.csv": prefix + payload[i:] + suffix
        for i, (prefix, suffix) in enumerate(affixes)
    }
    contents |= {
        "a b/c+%41?#[*]{é,}\\.csv": payload,
        "unbroken": b"x" * 640,
        "blank": b"\n" * 600,
    }
    input_dir = write_files(tmp_path, contents)
    ranges = {(name, 0, len(content)) for name, content in contents.items()}
    ranges |= {
        (name, *sorted(rng.sample(range(600), 2)))
        for name in contents
        for _ in range(5)
    }

    monkeypatch.setattr(blocks, "FILES_PER_SCAN", 10)
    with force_spark_file_access(spark, 256, split=250), configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        file_blocks = Blocks.of(split_by_size(read_files(spark, input_dir)).large, "\n")
    ranges_df = spark.createDataFrame(
        list(ranges), "file_path string, start long, end long"
    ).join(file_blocks.files, "file_path")
    range_rows = file_blocks.read(ranges_df).collect()
    chunks = file_blocks.chunks().collect()
    assert all(
        row.content == contents[row.file_path][row.start : row.end]
        for row in range_rows + chunks
    )
    assert sorted((row.file_path, row.start, row.end) for row in range_rows) == sorted(
        ranges
    )
    assert sum(len(row.content) for row in chunks) == sum(map(len, contents.values()))
    assert max(len(row.content) for row in chunks) <= 32 + len(bom)
    assert file_blocks.places.select("split").distinct().count() > 2


def test_file_modified_after_listing_raises(spark, tmp_path):
    with force_spark_file_access(spark, 48):
        large_files = split_by_size(
            read_files(spark, write_files(tmp_path, {"a.csv": "a\n" * 50}))
        ).large
        write_files(tmp_path, {"a.csv": "a\n" * 49})
        with pytest.raises(Exception, match="a.csv changed while it was being read"):
            Blocks.of(large_files, "\n")


def test_compressed_file_is_read_whole_as_raw_bytes(spark, tmp_path):
    with configured(spark, {DIRECT_FILE_ACCESS: "false", LARGE_FILE_BYTES: "48"}):
        whole_files, large_files = split_by_size(
            read_files(spark, write_files(tmp_path, {"a.csv.gz": bytes(range(99))}))
        )
    assert large_files is None and whole_files.first().content == bytes(range(99))


def test_csv_rows_and_rejects_match_small_file_reader(spark, tmp_path):
    rng = random.Random(1)
    contents = {
        f"{i}.csv": generate_fuzz_text(rng, 600, "\r").encode() for i in range(25)
    }
    contents |= {
        "bad bytes.csv": codecs.BOM_UTF8 + b"\n" + b',1,\xff"\xc3,"\xe2\n",,,\n' * 9,
        "small.csv": b"h\n,1,,,,,",
    }
    input_dir = write_files(tmp_path, contents)
    expected = records(parse_extract_files(read_files(spark, input_dir)))
    with force_spark_file_access(spark, 96):
        assert_same_rows(parse_extract_files(read_files(spark, input_dir)), expected)
    assert len({row["problem"] for row in expected}) == 4


def test_oversized_records_from_stray_quotes_are_rejected(spark, tmp_path):
    line = ",4625,failed_login,ann,,,\n"
    path = (
        write_files(
            tmp_path, {"a.csv": f'h\n{line}"{line * 999}"\n{line}"{line * 999}'}
        )
        + "/a.csv"
    )
    with force_spark_file_access(spark, 800, split=10_000), configured(
        spark, {MAX_RECORD_BYTES: "2000"}
    ):
        actual = (
            validate_extract_file(spark, path).select("record_no", "accepted").collect()
        )
    assert sorted(actual) == [(1, True), (2, False), (3, True), (4, False)]
    first_reject = (
        spark.read.parquet(f"{path}-rejected").filter("record_no = 2").first()
    )
    assert (first_reject.problem, len(first_reject.record)) == (
        "too long to read: bytes 28 to 26005",
        100,
    )


@pytest.fixture
def logs(tmp_path):
    event = made_up.event_xml(made_up.login(0)).replace(
        "</EventData>", f"<Data>{'é' * 300}</Data></EventData>"
    )
    valid_xml = f"<Events>{event * 5}<!-- {event} 😀 ㄼ㰀 -->{event.replace('é', '😀')}</Events>"
    contents = {
        "marked.xml": valid_xml.encode("utf-8-sig"),
        "little end.xml": f"\ufeff{valid_xml}".encode("utf-16-le"),
        "big end.xml": f"\ufeff{valid_xml}".encode("utf-16-be"),
        "latin.xml": f"<?xml version='1.0' encoding='ISO-8859-1'?><a>{event * 5}</a>".encode(
            "latin-1"
        ),
        "cut off.xml": valid_xml.encode("utf-16")[:-41],
        "bad bytes.xml": valid_xml.encode().replace(b"\xa9", b"\xff", 1),
        "small.xml": "<Event/>",
    }
    return write_files(tmp_path / "logs", contents)


def test_streaming_events_match_small_file_reader_across_encodings(
    spark, logs, tmp_path
):
    expected = records(extract_events(spark, logs, f"{tmp_path}/extract"))
    with force_spark_file_access(spark, 2000):
        run = StreamRun(spark, f"{tmp_path}/job")
        read_output = ingest.extract_events(run, feed.watch_files(run, logs))
        run.wait()
    assert_same_rows(read_output().drop("file_path"), expected)
    assert len(expected) == 24


def test_salvaged_fragments_match_small_file_reader(spark, logs, tmp_path):
    expected = records(salvage_files(spark, logs, f"{tmp_path}/small"))
    with force_spark_file_access(spark, 2000):
        assert_same_rows(salvage_files(spark, logs, f"{tmp_path}/large"), expected)
    assert_same_rows(
        *(
            spark.read.parquet(f"{tmp_path}/{subdir}/quarantine")
            for subdir in ("large", "small")
        )
    )
    assert {row["file_path"] for row in expected} == {"cut off.xml", "bad bytes.xml"}
