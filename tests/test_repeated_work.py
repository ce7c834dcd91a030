"""Tests that jobs avoid redundant event reads and writes. All exports are synthetic, some deliberately corrupted."""

import pytest
from pyspark.sql import DataFrameWriter

from authsift.analytics.geo import demo_prefixes
from authsift.jobs import extract, report
from authsift.sources.logs import parse_pieces
from authsift.sources.tables import SCHEMAS
from authsift.sources.xml_records import ROWS_PER_BATCH
from tests.made_up import make_xml_document, login

WELL_FORMED_XML = make_xml_document([login(0)] * 30)
EXPORTS = {
    1: WELL_FORMED_XML,
    2: WELL_FORMED_XML.replace("</System>", "&</System>", 1),
    3: WELL_FORMED_XML[:-4],
    4: f"<Events>{'<Note/>' * 500}</Events>",
    5: f"<Events>{'<Note/>' * 500}<Event/></Events>",
}


def packed(spark, files: list[tuple]):
    return spark.createDataFrame(files, "file_path string, content string")


@pytest.fixture
def pieces(spark):
    """Chunked ``EXPORTS``, plus a file with null text, one with a duplicate middle chunk, and a null file ID."""
    rows = [
        (file_id, i // 9, text[i : i + 9])
        for file_id, text in EXPORTS.items()
        for i in range(0, len(text), 9)
    ]
    rows += [
        (6, 0, None),
        (7, None, "<a>"),
        *[(7, 1, "<Event/>")] * 2,
        (7, 2, "</a>"),
        (None, 0, "<Event/>"),
    ]
    return spark.createDataFrame(
        [(0, *row) for row in rows], SCHEMAS["large_log_pieces"]
    )


@pytest.fixture
def copies(spark, monkeypatch):
    """Record the columns of every Parquet write and checkpoint."""
    written_columns = []
    df_class = type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def spy_parquet(writer, path):
        written_columns.append(writer._df.columns)
        original_parquet(writer, path)

    def spy_checkpoint(df):
        written_columns.append(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return written_columns


def test_extract_chunks_writes_events_once(spark, pieces, copies, tmp_path):
    events_df = extract.extract_chunks(pieces, f"{tmp_path}/extract")
    assert dict(events_df.groupBy("file_id").count().collect()) == {1: 30, 5: 1, 7: 2}
    assert sorted(
        row.file_id
        for row in spark.read.parquet(f"{tmp_path}/extract-rejected").collect()
    ) == [2, 3, 6]
    assert sum("raw_event" in columns for columns in copies) == 1


def test_malformed_chunked_files_are_listed_without_reading_events(
    pieces, either_route
):
    parsed_df = parse_pieces(pieces)
    non_events_df = parsed_df.filter("NOT is_event").selectExpr(
        "file_id", "problem IS NOT NULL"
    )
    assert sorted(non_events_df.collect()) == [
        (2, True),
        (3, True),
        (4, False),
        (6, True),
    ]
    assert parsed_df.filter("problem IS NOT NULL").inputFiles() == []


def test_malformed_files_are_listed_without_reading_all_events(
    spark, monkeypatch, tmp_path
):
    original_set_aside = extract.set_aside
    scanned_row_counts = []

    def spy_set_aside(df, columns, rejects_path):
        malformed_df = df.filter("problem IS NOT NULL")
        malformed_df.collect()
        scan = malformed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return original_set_aside(df, columns, rejects_path)

    monkeypatch.setattr(extract, "set_aside", spy_set_aside)
    logs_df = packed(
        spark, [("good.xml", f"<a>{'<Event/>' * 200}</a>"), ("bad.xml", "<a>")] * 100
    )
    assert (
        extract.extract_events(spark, logs_df, f"{tmp_path}/extract").count() == 20_000
    )
    assert spark.read.parquet(f"{tmp_path}/extract-rejected").count() == 100
    assert scanned_row_counts[0] < 5_000


def test_extract_handles_null_duplicate_and_empty_files_across_batches(spark, tmp_path):
    files = [
        ("a.xml", "<Event/>"),
        ("a.xml", "<"),
        ("null.xml", None),
        ("empty.xml", "<a/>"),
        (None, "<Event/>"),
    ]
    events_df = extract.extract_events(
        spark, packed(spark, files * ROWS_PER_BATCH), f"{tmp_path}/extract"
    )
    assert events_df.count() == ROWS_PER_BATCH
    rejected_counts_df = (
        spark.read.parquet(f"{tmp_path}/extract-rejected").groupBy("file_path").count()
    )
    assert dict(rejected_counts_df.collect()) == {
        "a.xml": ROWS_PER_BATCH,
        "null.xml": ROWS_PER_BATCH,
    }
    assert (
        extract.extract_events(
            spark, packed(spark, files[1:]), f"{tmp_path}/extract"
        ).count()
        == 0
    )


def test_refresh_writes_events_once_and_preserves_extract_on_failure(
    spark, copies, tmp_path
):
    logs_df = packed(spark, [("a.xml", WELL_FORMED_XML), ("b.xml", "<")])
    extract_path = f"{tmp_path}/extract"
    extract.load_or_extract(spark, packed(spark, [("a.xml", "<Event/>")]), extract_path)
    with pytest.raises(Exception, match="unreadable folder"):
        failing_df = logs_df.filter(
            "assert_true(file_path = 'a.xml', 'unreadable folder') IS NULL"
        )
        extract.load_or_extract(spark, failing_df, extract_path, refresh=True)
    assert extract.load_or_extract(spark, None, extract_path).events.count() == 1

    copies.clear()
    assert (
        extract.load_or_extract(
            spark, logs_df, extract_path, refresh=True
        ).events.count()
        == 30
    )
    assert [
        row.file_path
        for row in spark.read.parquet(f"{extract_path}-rejected").collect()
    ] == ["b.xml"]
    assert len(copies) == 1


@pytest.mark.parametrize(
    ("logins", "figures"),
    [
        (
            [
                *[login(0, "192.0.2.1")] * 5,
                login(None, None, None),
                login(60, code=4624),
            ],
            (7, 6, 3, 2, 2, 2, 1, 1, 1),
        ),
        ([], (0,) * 9),
    ],
)
def test_report_scans_extract_once_before_building_tables(
    spark, monkeypatch, tmp_path, logins, figures
):
    original_read = extract.read_written_extract
    original_run_together = report.run_together
    rows_read = spark.sparkContext.accumulator(0)
    rows_read_at_start = []

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_read(*args):
        events_df = original_read(*args)
        return events_df.mapInArrow(count_rows, events_df.schema)

    def spy_run_together(*args):
        rows_read_at_start.append(rows_read.value)
        return original_run_together(*args)

    monkeypatch.setattr(extract, "read_written_extract", spy_read)
    monkeypatch.setattr(report, "run_together", spy_run_together)
    logs_df = packed(spark, [("a.xml", make_xml_document(logins)), ("null.xml", None)])
    summary_df = report.write_report(
        spark,
        f"{tmp_path}/extract",
        demo_prefixes(spark),
        f"{tmp_path}/report",
        logs_df,
    )
    assert summary_df.collect() == [figures]
    assert rows_read_at_start[0] == rows_read.value == len(logins)
