"""Tests for distributed directory listing in Spark tasks."""

import os
from datetime import UTC, datetime, timedelta

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

from authsift import cli
from authsift.jobs.extract import extract_events
from authsift.sources import files, listing
from authsift.sources.files import read_files, read_log_files, split_by_size
from authsift.sources.locations import Storage, location_of
from authsift.streaming import feed, ingest
from authsift.streaming.runner import StreamRun
from tests.helpers import records, write_files

NAMES = [
    "a.xml",
    "_b.xml",
    "0.xml",
    ".c.xml",
    "d e+%41?#[*]é.xml",
    "f.XML",
    "archive/g.xml",
    "h.xml/_i/deep/j.xml",
]
LOG_NAMES = ["0.xml", "_b.xml", "a.xml", "d e+%41?#[*]é.xml"]


@pytest.fixture
def folder(tmp_path):
    return write_files(
        tmp_path / "my logs%20",
        {name: "" if name == "0.xml" else "<Event/>" for name in NAMES},
    )


@pytest.fixture
def guarded(monkeypatch):
    """Fail any task that lists a subdirectory or accesses a non-log file."""

    class GuardedStorage(Storage):
        def _resolve(self, location: str):
            if any(
                part in location for part in ("archive", "h.xml", "f.XML", ".c.xml")
            ):
                raise PermissionError(location)
            return Storage._resolve(self, location)

    for module in (listing, files):
        monkeypatch.setattr(module, "Storage", GuardedStorage)


def test_lists_all_files_regardless_of_name_size_or_depth(spark, folder):
    os.utime(f"{folder}/a.xml", (0, 86_400.25))
    os.symlink(f"{folder}/gone", f"{folder}/dangling.xml")
    rows_by_path = {
        row["file_path"]: row
        for row in records(split_by_size(read_files(spark, folder)).whole)
    }
    assert {
        name: row["content"] for name, row in rows_by_path.items()
    } == dict.fromkeys(NAMES, b"<Event/>") | {"0.xml": b""}
    assert (rows_by_path["a.xml"]["size"], rows_by_path["a.xml"]["modified_at"]) == (
        8,
        datetime(1970, 1, 2, 0, 0, 0, 250_000, UTC),
    )


def test_cli_audits_directory(spark, folder, tmp_path):
    cli.main(["audit", folder, f"{tmp_path}/audit"])
    expected = (
        dict.fromkeys(NAMES, "skipped")
        | dict.fromkeys(LOG_NAMES, "ok")
        | {"0.xml": "malformed"}
    )
    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/audit")
            .select("file_path", "verdict")
            .collect()
        )
        == expected
    )


def test_path_filter_prunes_directories_at_any_depth(spark, folder):
    files_df = read_files(spark, folder, ~F.col("file_path").endswith("_i/"))
    assert sorted(row.file_path for row in files_df.collect()) == sorted(NAMES[:-1])


def test_skipped_directories_and_files_are_never_accessed(spark, folder, guarded):
    assert (
        sorted(
            row.file_path
            for row in split_by_size(read_log_files(spark, folder)).whole.collect()
        )
        == LOG_NAMES
    )
    with pytest.raises(Exception, match="PermissionError"):
        read_files(spark, folder)


def test_listing_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    folder = write_files(tmp_path, {f"{i}.xml": "" for i in range(5000)})
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: calls.append(command)
        or original_send(command, **kwargs),
    )
    files_df = read_log_files(spark, folder)
    assert 0 < sum(command.startswith("c\n") for command in calls) < 500
    assert files_df.count() == 5000 and len(files_df.inputFiles()) > 1


def test_missing_directory_and_truncated_file_raise_errors(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_files(spark, f"{folder}/missing")
    with pytest.raises(OSError, match="changed"):
        Storage().read(location_of(spark, f"{folder}/a.xml"), 0, 9)


def test_arrow_filesystem_matches_local_disk(spark, folder):
    local, remote = Storage(), Storage()
    remote._connections["hdfs://cluster/"] = LocalFileSystem(), "/"
    location = location_of(spark, folder)
    remote_entries = sorted(remote.entries(location.replace("file:", "hdfs://cluster")))
    for remote_entry, local_entry in zip(
        remote_entries, sorted(local.entries(location)), strict=True
    ):
        assert (remote_entry.name, remote_entry.is_folder) == (
            local_entry.name,
            local_entry.is_folder,
        )
        if not remote_entry.is_folder:
            assert (
                remote_entry.status
                == remote.status(remote_entry.location)
                == local.status(local_entry.location)
            )
            assert remote.read(
                remote_entry.location, 1, remote_entry.status.size
            ) == local.read(local_entry.location, 1, remote_entry.status.size)


def test_unsupported_filesystem_falls_back_to_spark_readers(
    spark, folder, tmp_path, monkeypatch, caplog
):
    for module in (files, feed):
        monkeypatch.setattr(module, "location_of", lambda spark, path: None)
    with pytest.raises(OSError, match="starts with '_'"):
        read_log_files(spark, folder)
    os.rename(f"{folder}/_b.xml", f"{folder}/b.xml")
    assert extract_events(spark, folder, f"{tmp_path}/extract").count() == 3
    run = StreamRun(spark, f"{tmp_path}/job")
    read_output = ingest.extract_events(run, feed.watch_files(run, folder))
    run.wait()
    assert read_output().count() == 3 and "Only Spark's readers" in caplog.text


def test_watch_files_records_arrivals_per_delivery_and_skips_subdirectories(
    spark, folder, guarded, tmp_path
):
    for delivery in (
        {},
        {},
        {
            "_late.xml": "<Event/>",
            "archive/late.xml": "<Event/>",
            "a.xml": "<changed/>",
        },
    ):
        write_files(tmp_path / "my logs%20", delivery)
        run = StreamRun(spark, f"{tmp_path}/job", timedelta(seconds=0.1))
        read_output = ingest.extract_events(run, feed.watch_files(run, folder))
        run.queries[0].processAllAvailable()
        run.stop()
    assert sorted(row.file_path for row in read_output().collect()) == sorted(
        [*LOG_NAMES[1:], "_late.xml"]
    )
    assert len(spark.read.parquet(f"{tmp_path}/job/arrivals").inputFiles()) == 2
