"""Publish multiple tables atomically: readers see either all old or all new tables, even if a writer fails midway.

Under the store's root, ``tables/<draft>/<name>`` holds immutable Parquet tables, and
``editions/<number>-<draft>.json`` holds one small manifest per snapshot (edition), mapping table names to directories.
The lexicographically last manifest defines the current snapshot. Creating it is the only step visible to readers, and
a single file appears atomically on object stores too.

Two concurrent writers may pick the same version number. At least one of them then detects the other's manifest and
commits again on top of it, so the result is equivalent to running them serially. This needs no locking, which object
stores lack. With three or more concurrent writers, a commit may still be lost, but is never partially applied.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from authsift.sources.storage import (
    create_text_file,
    is_write_complete,
    list_names,
    new_folder,
    read_text_file,
    overwrite_table,
)

MANIFEST_NAME_PATTERN = re.compile(r"(\d{10})-[0-9a-f]{32}\.json")
TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


@dataclass(frozen=True)
class Edition:
    """An immutable snapshot of tables published together. Later commits do not affect reads from it."""

    spark: SparkSession
    path: str
    number: int
    folders: Mapping[str, str]

    def table(self, name: str) -> DataFrame:
        if name not in self.folders:
            raise KeyError(
                f"Edition {self.number} of {self.path} has no {name}, only {', '.join(self.folders)}."
            )
        return self.spark.read.parquet(f"{self.path}/{self.folders[name]}")

    def create_views(self, prefix: str = "") -> None:
        """Register every table as a temporary SQL view."""
        for name in self.folders:
            self.table(name).createOrReplaceTempView(prefix + name)


class SnapshotDraft:
    """The staged tables of an uncommitted snapshot. Multiple threads may write different tables concurrently."""

    def __init__(self, directory: str):
        self._folder = directory
        self.names: set[str] = set()

    def path(self, name: str) -> str:
        """Register a table and return its output path. The snapshot is committed only if that write completes."""
        if not TABLE_NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is no name for a table.")
        self.names.add(name)
        return f"{self._folder}/{name}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads it back."""
        return overwrite_table(rows, self.path(name))


class Publication:
    """Manages the versioned snapshots under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")

    def numbers(self) -> list[int]:
        """Return the snapshot versions, oldest first. Versions start at 1."""
        return list(self._manifests())

    def edition(self, version: int | None = None) -> Edition:
        """Return the snapshot with the given version, or the current snapshot by default."""
        manifests = self._manifests()
        version = max(manifests, default=1) if version is None else version
        if version not in manifests:
            raise FileNotFoundError(f"{self._path} has no edition {version}.")
        return Edition(
            self._spark, self._path, version, self._folders(manifests[version])
        )

    @contextmanager
    def draft(self, keep_others: bool = False) -> Iterator[SnapshotDraft]:
        """Commit the tables written in the ``with`` block when it exits, or delete them if it fails.

        With ``keep_others``, tables it does not write are carried over from the current snapshot without being copied.
        """
        with new_folder(self._spark, f"{self._path}/tables") as draft_id:
            yield (draft := SnapshotDraft(f"{self._path}/tables/{draft_id}"))
            if incomplete := [
                name
                for name in sorted(draft.names)
                if not is_write_complete(self._spark, draft.path(name))
            ]:
                raise RuntimeError(
                    f"These tables were not written to their end: {', '.join(incomplete)}."
                )
        self._commit(
            {name: f"tables/{draft_id}/{name}" for name in draft.names},
            draft_id,
            keep_others,
        )

    def restore(self, version: int) -> None:
        """Roll back to an earlier snapshot by committing its tables as a new version."""
        self._commit(self.edition(version).folders, uuid.uuid4().hex)

    def unused_folders(self, keep_editions: int = 2) -> list[str]:
        """List table directories unreferenced by the latest ``keep_editions`` snapshots, for a retention job to delete.

        Uncommitted drafts count as unreferenced, so call this only while no writer is publishing.
        """
        if keep_editions < 1:
            raise ValueError("The edition in force must be kept.")
        retained = map(self.edition, self.numbers()[-keep_editions:])
        referenced_dirs = {
            table_dir
            for snapshot in retained
            for table_dir in snapshot.folders.values()
        }
        drafts = [
            f"tables/{name}" for name in list_names(self._spark, f"{self._path}/tables")
        ]
        all_dirs = {
            f"{draft}/{name}"
            for draft in drafts
            for name in list_names(self._spark, f"{self._path}/{draft}")
        }
        return sorted(
            f"{self._path}/{table_dir}" for table_dir in all_dirs - referenced_dirs
        )

    def _manifests(self) -> dict[int, str]:
        return {_parse_manifest_version(name): name for name in self._manifest_names()}

    def _manifest_names(self) -> list[str]:
        return sorted(
            filter(
                MANIFEST_NAME_PATTERN.fullmatch,
                list_names(self._spark, f"{self._path}/editions"),
            )
        )

    def _folders(self, manifest_name: str) -> dict[str, str]:
        return json.loads(
            read_text_file(self._spark, f"{self._path}/editions/{manifest_name}")
        )["tables"]

    def _commit(
        self, table_dirs: Mapping[str, str], draft_id: str, keep_others: bool = False
    ) -> None:
        def write_manifest(parent: str | None, version: int) -> str:
            inherited_dirs = self._folders(parent) if parent and keep_others else {}
            name = f"{version:010d}-{draft_id}.json"
            manifest = json.dumps(
                {"tables": {**inherited_dirs, **table_dirs}}, indent=2, sort_keys=True
            )
            create_text_file(self._spark, f"{self._path}/editions/{name}", manifest)
            return name

        parent = max(self._manifest_names(), default=None)
        committed = write_manifest(parent, _parse_manifest_version(parent) + 1)
        if (
            conflicting := max(
                set(self._manifest_names()) - {committed}, default=parent
            )
        ) != parent:
            write_manifest(
                conflicting, _parse_manifest_version(max(committed, conflicting)) + 1
            )


def _parse_manifest_version(manifest_name: str | None) -> int:
    return (
        int(MANIFEST_NAME_PATTERN.fullmatch(manifest_name)[1]) if manifest_name else 0
    )
