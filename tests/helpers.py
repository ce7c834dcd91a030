"""Test helpers for collecting results as plain Python values and comparing them."""

from datetime import UTC, datetime

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from authsift.operators.skew import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from authsift.sources.files import LARGE_FILE_BYTES
from authsift.sources.tables import SCHEMAS, table_path

# Force small inputs through the large-scale code paths: files and keys are split, and no table is broadcast.
LARGE_SCALE_CONF = {
    MIN_SLICE_ROWS: "8",
    MAX_BROADCAST_BYTES: "-1",
    LARGE_FILE_BYTES: "80",
}


def records(rows) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def select_columns(rows, *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in records(rows)]


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring order. Floats are compared with a relative tolerance."""
    actual = records(actual)
    expected = records(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        approx_floats = {
            name: pytest.approx(value, rel=1e-9)
            for name, value in expected_row.items()
            if isinstance(value, float)
        }
        assert actual_row == expected_row | approx_floats


def _order(row: dict) -> tuple:
    values = [
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for _, value in sorted(row.items())
    ]
    non_float_reprs = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_reprs, [value for value in values if isinstance(value, float)]


def assert_valid_anomaly_scores(
    actual, features: list[dict], contamination: float
) -> None:
    """Assert that the rows match ``features`` and that scores and flags satisfy the anomaly model's invariants."""
    rows = records(actual)
    assert_same_rows(select_columns(rows, *features[0]) if features else rows, features)
    if rows:
        assert np.quantile(
            [row["anomaly_score"] for row in rows], contamination
        ) == pytest.approx(0, abs=1e-12)
    assert all(row["anomaly_flag"] == (row["anomaly_score"] < 0) for row in rows)
    assert len({to_feature_vector(row) for row in rows}) == len(
        {(to_feature_vector(row), row["anomaly_score"]) for row in rows}
    )


def to_feature_vector(row: dict) -> tuple:
    return (
        row["total_failures"],
        row.get("distinct_user_count") or row["distinct_ip_count"],
        row["failures_per_min"],
    )


def write_files(folder, contents: dict[str, str | bytes | None]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content or b""
        )
    return str(folder)
