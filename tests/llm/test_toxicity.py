"""Tests for the toxicity classifier, including its accuracy on held-out data."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from authsift.llm import queries
from authsift.llm.toxicity import (
    MAX_NGRAM_SIZE,
    MIN_EVIDENCE,
    hash_char_ngrams,
    drop_toxic,
    train_toxicity,
)
from tests.helpers import records, table
from tests.llm.corpus import DOC_SCHEMA, generate_text, with_clashing_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholders for real insults.
TOXIC_WORDS = "zorgwit", "quaxbrain"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {TOXIC_WORDS[n % 2] * (n % 5 == 0)} {generate_text(-n, 30)}",
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    rows += [rows[0], (None, "no id"), (400, None), (401, "")]
    labels += [labels[5], (None, 1), (1, None), (400, 0), (401, 0), (999, 1)]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    return train_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_hashed_features_map_one_to_one_to_char_ngrams_of_padded_words():
    texts = [
        " a banana, bananas! ",
        "  ",
        " --- ",
        " größenwahnsinnig 日本語\ta1 ",
        " banana ",
    ]
    words = [
        (row, f" {word} ")
        for row, text in enumerate(texts)
        for word in re.findall(r"\w+", text)
    ]
    for size, (rows, features) in zip(
        range(3, MAX_NGRAM_SIZE + 1), hash_char_ngrams(pa.array(texts)), strict=True
    ):
        expected = [
            (row, word[i : i + size])
            for row, word in words
            for i in range(len(word) - size + 1)
        ]
        ngrams = [ngram for _, ngram in expected]
        assert rows.tolist() == [row for row, _ in expected]
        assert len(set(zip(ngrams, features))) == len(set(ngrams)) == len(set(features))


def test_scores_match_dense_model_on_unhashed_ngrams(spark):
    """Recompute the log-count ratios, G-test feature selection, Newton fit and scores in NumPy, using noisy labels."""
    texts = [
        f"{generate_text(n, 6)} {TOXIC_WORDS[n % 2] * (n % 3 == 0)}" for n in range(240)
    ]
    is_toxic = np.array([(n % 3 == 0) != (n % 17 == 0) for n in range(240)])
    doc_words = [[f" {word} " for word in text.split()] for text in texts]
    sizes = range(3, MAX_NGRAM_SIZE + 1)
    doc_ngrams = [
        {
            word[i : i + n]
            for word in words
            for n in sizes
            for i in range(len(word) - n + 1)
        }
        for words in doc_words
    ]
    columns = []
    for ngram in set().union(*doc_ngrams):
        has_ngram = np.array([ngram in ngrams for ngrams in doc_ngrams])
        observed = np.histogram2d(has_ngram, is_toxic, 2, [[0, 1], [0, 1]])[0]
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(texts)
        if (
            2
            * (
                observed[observed > 0]
                * np.log(observed[observed > 0] / expected[observed > 0])
            ).sum()
            >= MIN_EVIDENCE
        ):
            clean_rate, toxic_rate = (observed[1] + 1) / (observed.sum(axis=0) + 2)
            columns.append(has_ngram * np.log(toxic_rate / clean_rate))
    x = np.column_stack([*columns, np.ones(len(texts))])
    penalties = np.diag([4.0] * len(columns) + [0.1])
    weights = np.zeros(x.shape[1])
    for _ in range(60):
        scores = 1 / (1 + 9 * np.exp(-x @ weights))
        hessian = x.T * (scores * (1 - scores)) @ x + penalties
        weights -= (
            np.linalg.solve(hessian, x.T @ (scores - is_toxic) + penalties @ weights)
            / 2
        )

    docs = spark.createDataFrame(list(enumerate(texts + texts[:1] * 100)), DOC_SCHEMA)
    labels = spark.createDataFrame(
        list(enumerate(map(int, [*is_toxic, *[is_toxic[0]] * 100]))), LABEL_SCHEMA
    )
    actual = [
        score
        for (score,) in docs.select(train_toxicity(docs, labels).score()).collect()
    ]
    assert actual[: len(texts)] == pytest.approx(scores, abs=1e-3)


def test_training_retains_labels_with_shared_footer_and_does_not_cap_features(spark):
    insults = [np.base_repr(36**9 + 7**17 * n % 36**9, 36).lower() for n in range(100)]
    footer = generate_text(7, 400)
    rows = [
        (
            n,
            f"{generate_text(n + 10, 5)} {insults[n // 4 % 100] * (n % 4 == 0)} {footer}",
        )
        for n in range(4400)
    ]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    model = train_toxicity(
        docs,
        spark.createDataFrame(
            [(n, int(n % 4 == 0)) for n in range(4000)], LABEL_SCHEMA
        ),
    )
    assert len(model.vocabulary.features) > 4000
    retained_rows = drop_toxic(docs.filter("doc_id >= 4000"), model).collect()
    assert [row.doc_id for row in retained_rows] == [
        n for n in range(4000, 4400) if n % 4
    ]


def test_drop_toxic_detects_insults_at_any_position_and_preserves_clean_rows(
    spark, model
):
    long_text = generate_text(1000, 30_000)
    toxic = [
        (1, f"{long_text} Zorgwit!"),
        (2, "QUAXBRAINS"),
        (3, f"{generate_text(1001, 9)},zorgwit,{generate_text(1002, 9)}"),
    ]
    clean = [
        (4, long_text),
        (5, None),
        (6, ""),
        (None, generate_text(1003, 50)),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = with_clashing_columns(spark.createDataFrame(toxic + clean, DOC_SCHEMA))
    filtered_docs = drop_toxic(docs, model)
    assert filtered_docs.columns == docs.columns
    assert [(row["doc_id"], row["text"]) for row in records(filtered_docs)] == clean


def test_score_is_independent_of_adjacent_rows(spark, model):
    docs = spark.createDataFrame(
        list(enumerate(["zorg", "wit", "", "zorg", None, "wit"])), DOC_SCHEMA
    ).coalesce(1)
    first, second, empty, *remaining = (
        score for (score,) in docs.select(model.score()).collect()
    )
    assert remaining == [first, empty, second] and 0 < empty < 0.1


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_default_to_prior_without_labels(spark, rows):
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    model = train_toxicity(docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert [
        score for (score,) in docs.select(model.score()).collect()
    ] == pytest.approx([0.1] * len(rows))


def test_query_precision_and_recall_on_held_out_documents(spark):
    input_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in table(input_dir, "labels")}
    scored = records(queries.toxicity_scores(spark, input_dir))
    assert len(scored) == len(table(input_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in scored
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored
    )
    pairs = [
        (labels[row["doc_id"]], row["predicted"])
        for row in scored
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert pairs.count((1, 1)) > 0.9 * sum(toxic for toxic, _ in pairs)
    assert pairs.count((1, 1)) > 0.95 * sum(predicted for _, predicted in pairs)
