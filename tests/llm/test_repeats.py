"""Tests for the byte- and passage-level deduplication operators against brute-force references."""

import hashlib
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from authsift.llm import queries
from authsift.llm.repeats import _sample_splitters
from authsift.llm.substrings import _SuperKmers, remove_repeated_passages
from authsift.llm.suffix_array import multikey_quicksort, remove_repeated_bytes
from tests.helpers import assert_same_rows, records, table
from tests.llm.corpus import (
    DOC_SCHEMA,
    generate_text,
    make_repetitive_rows,
    with_clashing_columns,
)


def removed_bytes(rows, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        covered = [False] * len(data)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                covered[start : start + window_size] = [True] * window_size
            seen.add(data[start : start + window_size])
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(data)), covered.__getitem__)
            if is_covered
        ]
        results[doc_id, text] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            "kept": bytes(
                byte for byte, is_covered in zip(data, covered) if not is_covered
            ),
        }
    return [results[row] for row in rows]


def split_words(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def expected_retained_words(rows, size):
    tokenized_docs = [split_words(text) for _, text in set(rows)]
    counts = Counter(
        words[start : start + size]
        for words in tokenized_docs
        for start in range(len(words) - size + 1)
    )
    for doc_id, text in rows:
        words = split_words(text)
        repeat_starts = [
            start
            for start in range(len(words) - size + 1)
            if counts[words[start : start + size]] > 1
        ]
        covered = {start + offset for start in repeat_starts for offset in range(size)}
        retained_text = " ".join(
            word for index, word in enumerate(words) if index not in covered
        )
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_removed": len(covered),
            "kept": retained_text,
        }


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=30, max_size=200),
    st.integers(8, 30),
)
def test_multikey_quicksort_orders_suffixes(values, depth):
    data = bytes(values)
    starts = np.arange(len(values) - depth + 1)
    keys = [(start % 3, data[start : start + depth]) for start in starts]
    ranks = multikey_quicksort(np.frombuffer(data, np.uint8), starts, depth, starts % 3)
    assert ranks.tolist() == [sorted(keys).index(key) for key in keys]


@pytest.mark.parametrize(
    "size, waves, block_weight", [(100, 3, 1 << 24), (100, 1, 20_000), (9, 1, 5_000)]
)
def test_remove_repeated_bytes_is_exact_regardless_of_partitioning(
    spark, size, waves, block_weight
):
    rows = make_repetitive_rows()
    docs = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA)).repartition(7)
    assert_same_rows(
        remove_repeated_bytes(docs, size, waves, block_weight),
        removed_bytes(rows, size),
    )


@pytest.mark.parametrize(
    "size, waves, block_weight", [(35, 2, 1 << 24), (35, 1, 20_000), (3, 1, 5_000)]
)
def test_remove_repeated_passages_is_exact_regardless_of_partitioning(
    spark, size, waves, block_weight
):
    rows = make_repetitive_rows()
    docs = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA)).repartition(7)
    actual = records(remove_repeated_passages(docs, size, waves, block_weight))
    assert all(
        row["text"] == row["row"]["text"] for row in actual if not row["n_removed"]
    )
    assert {row["row"]["spans"] for row in actual} == {"own spans"}
    for row in actual:
        row |= {
            "doc_id": row.pop("row")["doc_id"],
            "kept": " ".join(split_words(row.pop("text"))),
        }
    assert_same_rows(actual, expected_retained_words(rows, size))


def test_repeat_must_reach_min_length_within_one_document(spark):
    shared = generate_text(1, 40).encode("ascii", "replace").decode()[:100]
    rows = [
        (1, shared),
        (2, "<" + shared[:99] + ">"),
        (3, "[" + shared + "]"),
        (4, shared[:50]),
        (5, shared[50:]),
    ]
    actual = {
        row.doc_id: row.removed
        for row in remove_repeated_bytes(
            spark.createDataFrame(rows, DOC_SCHEMA)
        ).collect()
    }
    assert actual == {1: [], 2: [], 3: [(1, 101)], 4: [], 5: []}


def test_passage_removal_includes_trailing_whitespace(spark):
    docs = spark.createDataFrame(
        [(1, "keep\n\na b c\tthis"), (2, " a  b c")], DOC_SCHEMA
    )
    assert {row.text for row in remove_repeated_passages(docs, 3).collect()} == {
        "keep\n\nthis",
        " ",
    }


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("rows", [[], [(None, None), (1, "short")]])
def test_preserves_row_count_for_empty_or_short_input(spark, operator, rows):
    assert len(
        operator(spark.createDataFrame(rows, DOC_SCHEMA), waves=1).collect()
    ) == len(rows)


def test_repeated_bytes_query_matches_reference(spark, data_dir):
    expected = removed_bytes(
        [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")], 100
    )
    for row in expected:
        retained_bytes = row.pop("kept")
        row |= {
            "n_removed": row["n_bytes"] - len(retained_bytes),
            "n_spans": len(row.pop("removed")),
        }
        row["kept_sha256"] = hashlib.sha256(retained_bytes).hexdigest()
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected)


def test_repeated_passages_query_matches_reference(spark, data_dir):
    expected = list(
        expected_retained_words(
            [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")], 35
        )
    )
    for row in expected:
        row["kept_sha256"] = hashlib.sha256(row.pop("kept").encode()).hexdigest()
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_splitters_sampled_across_partitions_produce_balanced_buckets(spark):
    rows = [(doc_id, generate_text(doc_id, 400).encode()) for doc_id in range(600)]
    scheme = _SuperKmers(35)
    splitters = _sample_splitters(
        spark.createDataFrame(rows, "doc bigint, text binary").repartition(7), scheme, 8
    )
    runs, *_ = scheme.cut(pa.array([text for _, text in rows]))
    bucket_sizes = np.bincount(np.searchsorted(splitters, runs.key))
    assert len(bucket_sizes) == 8 and bucket_sizes.max() < 1.5 * bucket_sizes.mean()
