"""Test fingerprints against the exact shingle sets they are sampled from."""

import pytest
from pyspark.sql import functions as F

from authsift.llm import queries
from authsift.llm.fingerprints import (
    HASH_BITS,
    containment,
    containment_in,
    fingerprint,
    estimate_jaccard,
    merge,
    merge_fingerprint_column,
)
from tests.helpers import records, table
from tests.llm.corpus import (
    DOC_SCHEMA,
    generate_text,
    make_repetitive_rows,
    with_clashing_columns,
)


def shingles(text):
    return {text[start : start + 12] for start in range(len(text) - 11)}


def test_fingerprint_keeps_all_hashes_below_threshold(spark):
    docs = with_clashing_columns(
        spark.createDataFrame(make_repetitive_rows(), DOC_SCHEMA)
    )
    rows = records(
        docs.select(
            "text", fingerprint(scale=1).alias("all"), fingerprint().alias("kept")
        )
    )
    for row in rows:
        assert len(row["all"]) == len(shingles(row["text"] or ""))
        assert row["kept"] == sorted(
            value for value in row["all"] if value < 2**HASH_BITS // 16
        )
    assert len({(row["text"] or "", *row["kept"]) for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )


def test_jaccard_and_containment_are_exact_without_sampling(spark):
    texts = [text or "" for _, text in make_repetitive_rows()]
    pairs = spark.createDataFrame(list(zip(texts, texts[1:])), ["a", "b"])
    sketch_a, sketch_b = (fingerprint(name, scale=1) for name in "ab")
    for a, b, jaccard_score, containment_score in pairs.select(
        "a", "b", estimate_jaccard(sketch_a, sketch_b), containment(sketch_a, sketch_b)
    ).collect():
        a, b = shingles(a), shingles(b)
        assert (jaccard_score, containment_score) == (
            len(a & b) / len(a | b) if a | b else 1,
            len(a & b) / len(a) if a else 1,
        )


def test_short_excerpts_are_fully_contained_in_source(spark):
    source = generate_text(1, 200)
    pairs = spark.createDataFrame(
        [(source[start : start + 40], source) for start in range(300)],
        ["part", "whole"],
    )
    actual = pairs.select(
        containment(fingerprint("part"), fingerprint("whole")),
        F.size(fingerprint("part")),
    ).collect()
    assert {score for score, _ in actual} == {1} and min(
        size for _, size in actual
    ) == 0


def test_estimates_are_accurate_for_very_different_text_lengths(spark):
    excerpt = generate_text(1, 400)
    unrelated = generate_text(2, 400)
    long_text = f"{generate_text(3, 40_000)} {excerpt}"
    half_overlap = f"{excerpt} {unrelated}"
    texts = spark.createDataFrame(
        [(excerpt, unrelated, long_text, half_overlap)],
        ["note", "other", "book", "half"],
    )
    sketches = texts.select(*(fingerprint(name).alias(name) for name in texts.columns))
    actual = sketches.select(
        containment(F.col("note"), F.col("book")),
        containment(F.col("half"), F.col("book")),
        estimate_jaccard(F.col("half"), F.col("note")),
        containment(F.col("half"), merge(F.col("note"), F.col("other"))),
    ).first()
    assert actual[0] == 1
    assert actual[1] == pytest.approx(
        len(shingles(half_overlap) & shingles(long_text)) / len(shingles(half_overlap)),
        abs=0.1,
    )
    assert actual[2] == pytest.approx(
        len(shingles(excerpt)) / len(shingles(half_overlap)), abs=0.1
    )
    assert actual[3] > 0.98


def test_containment_in_merged_corpus_fingerprint(spark):
    def compute_fingerprints(rows):
        return spark.createDataFrame(rows, DOC_SCHEMA).select(
            "doc_id", fingerprint().alias("fingerprint")
        )

    corpus = compute_fingerprints(
        [(n, generate_text(n, 300)) for n in range(20)] + [(20, "tiny")]
    )
    probes = compute_fingerprints(
        [
            (1, generate_text(7, 100)),
            (2, generate_text(99, 100)),
            (3, "tiny"),
            (None, None),
        ]
    )
    actual = dict(containment_in(probes, merge_fingerprint_column(corpus)).collect())
    assert actual == pytest.approx({1: 1, 2: 0, 3: 1, None: 1}, abs=0.1)
    assert dict(
        containment_in(
            probes, merge_fingerprint_column(compute_fingerprints([]))
        ).collect()
    ) == {1: 0, 2: 0, 3: 1, None: 1}


def test_query_fingerprints_every_document(spark, data_dir):
    actual = records(queries.document_fingerprints(spark, data_dir))
    shingle_counts = {
        row["doc_id"]: len(shingles(row["text"]))
        for row in table(data_dir, "documents")
    }
    assert sorted(row["doc_id"] for row in actual) == sorted(shingle_counts)
    assert all(
        row["fingerprint"] for row in actual if shingle_counts[row["doc_id"]] > 200
    )
    assert sum(len(row["fingerprint"]) for row in actual) == pytest.approx(
        sum(shingle_counts.values()) / 16, rel=0.05
    )
