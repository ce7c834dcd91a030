"""Tests for byte-range CSV reads, compared with the standard library and the small-file code path."""

import random
from functools import reduce
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from authsift import cli
from authsift.jobs.extract import load_extract, validate_extract_file
from authsift.session import configured
from authsift.sources.csv_extract import parse_extract_files
from authsift.sources.csv_ranges import (
    LINE_START,
    merge_outlines,
    summarize_chunk,
    compute_record_ranges,
)
from authsift.sources.files import LARGE_FILE_BYTES, MAX_RECORD_BYTES, read_files
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, records, table, write_files

# Tokens used to generate deliberately malformed synthetic CSV text.
FUZZ_TOKENS = [
    *'""",,a \né\\',
    "\r\n",
    "\n\n",
    "\n,1,,,,,",
    '\n,2,"x",,"",',
    ',"a\n""b"',
]


def generate_fuzz_text(rng: random.Random, size: int, *extra_tokens: str) -> str:
    return "".join(rng.choices([*FUZZ_TOKENS, *extra_tokens], k=rng.randrange(size)))


def outlines(data: bytes, start: int = 0) -> list[dict]:
    return [outline._asdict() for outline in summarize_chunk(data, start)]


def test_merged_chunk_outlines_match_whole_input_outlines():
    rng = random.Random(0)
    for _ in range(1500):
        data = generate_fuzz_text(rng, 12, "\r").encode()
        boundaries = [0, *sorted(rng.choices(range(len(data) + 1), k=3)), len(data)]
        chunk_outlines = [
            outlines(data[start:end], start) for start, end in pairwise(boundaries)
        ]
        assert reduce(merge_outlines, chunk_outlines) == outlines(data)
        assert merge_outlines(
            chunk_outlines[0],
            merge_outlines(chunk_outlines[1], merge_outlines(*chunk_outlines[2:])),
        ) == outlines(data)


def test_outline_record_count_matches_standard_library():
    rng = random.Random(1)
    for _ in range(1500):
        text = f"h\n{generate_fuzz_text(rng, 20)}\n"
        complete_records = [
            record for record in brute_force.parse_csv_records(text) if record
        ]
        assert summarize_chunk(text.encode())[LINE_START].records == 1 + len(
            complete_records
        )


def test_chunk_boundaries_do_not_affect_rows_or_rejects(spark, tmp_path):
    rng = random.Random(2)
    contents = {
        f"{i}.csv": generate_fuzz_text(rng, 120, "\r").encode() for i in range(150)
    }
    contents |= {
        "bad bytes.csv": b"\xef\xbb\xbfh\n" + b',1,\xff"\xc3,"\xe2\n",,,\n' * 9,
        "blank.csv": b"\r\n" * 40,
    }
    files_df = read_files(spark, write_files(tmp_path, contents))
    expected = records(parse_extract_files(files_df))
    with configured(spark, {LARGE_FILE_BYTES: "48"}):
        assert_same_rows(parse_extract_files(files_df), expected)
        packed_df = spark.createDataFrame(
            list(contents.items()), "file_path string, content binary"
        )
        assert_same_rows(parse_extract_files(packed_df), expected)
    assert len({row["problem"] for row in expected}) == 4


def test_file_exceeding_spark_reader_limit_is_split_across_tasks(
    spark, data_dir, tmp_path
):
    text = "".join(
        f"{file['csv_text']}\n"
        for file in table(data_dir, "extract_files")
        if file["csv_text"]
    )
    path = write_files(tmp_path, {"_all.csv": text}) + "/_all.csv"
    expected = brute_force.validate_csv_records(text)
    with configured(
        spark,
        {LARGE_FILE_BYTES: "40000", "spark.sql.sources.binaryFile.maxLength": "40000"},
    ):
        assert_same_rows(validate_extract_file(spark, path), expected)
        assert_same_rows(
            load_extract(spark, path, f"{tmp_path}/bad"),
            brute_force.extract_events([{"csv_text": text}]),
        )
        ranges = sorted(
            compute_record_ranges(read_files(spark, path))
            .select("start", "end", F.spark_partition_id())
            .collect()
        )
    assert [start for start, _, _ in ranges] + [len(text.encode())] == [0] + [
        end for _, end, _ in ranges
    ]
    assert (
        max(end - start for start, end, _ in ranges) < 40_000
        and len({partition_id for _, _, partition_id in ranges}) == 8
    )
    rejects = spark.read.parquet(f"{path}-rejected").collect()
    assert sorted(row.record_no for row in rejects) == [
        row["record_no"] for row in expected if not row["accepted"]
    ]
    assert rejects and all(
        row.file_path == "_all.csv" and row.record in text for row in rejects
    )


def test_unmatched_quote_does_not_assign_rest_of_file_to_one_task(spark, tmp_path):
    line = ",4625,failed_login,ann,,,\n"
    path = (
        write_files(
            tmp_path, {"a.csv": f'h\n{line}"{line * 999}"\n{line}"{line * 999}'}
        )
        + "/a.csv"
    )
    with configured(spark, {LARGE_FILE_BYTES: "800", MAX_RECORD_BYTES: "2000"}):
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


@pytest.mark.parametrize("text", ["", "\n\r\n", "header only"])
def test_file_without_records_returns_no_rows(spark, tmp_path, text):
    assert (
        validate_extract_file(
            spark, write_files(tmp_path, {"a.csv": text}) + "/a.csv"
        ).collect()
        == []
    )


def test_cli_review_validates_extract_file(spark, tmp_path):
    text = made_up.make_csv_extract([made_up.login(0), made_up.login(None)], "\r\n") * 2
    cli.main(
        ["review", write_files(tmp_path, {"a.csv": text}) + "/a.csv", f"{tmp_path}/out"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), brute_force.validate_csv_records(text)
    )
    assert spark.read.parquet(f"{tmp_path}/out-rejected").select(
        "record_no"
    ).collect() == [(3,)]
    with pytest.raises(FileNotFoundError):
        cli.main(["review", str(tmp_path), f"{tmp_path}/out"])
