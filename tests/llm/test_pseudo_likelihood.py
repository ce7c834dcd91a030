"""Test the masked language model's gradients, probabilities and scores on held-out text."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from authsift.llm import queries
from authsift.llm.lexicon import (
    BRANCHES,
    CLASSES,
    NO_BRANCH,
    DEDICATED_CLASSES,
    SHAPES,
    SYMBOLS,
    Lexicon,
)
from authsift.llm.pseudo_likelihood import (
    MaskedModel,
    score_documents,
    train_masked_model,
)
from authsift.llm.tables import load
from authsift.llm.window_network import NUM_WEIGHTS, WindowNetwork
from tests.helpers import records, table
from tests.llm.corpus import DOC_SCHEMA, make_repetitive_rows, with_clashing_columns


def random_network():
    return WindowNetwork(np.random.default_rng(1).normal(0, 0.3, NUM_WEIGHTS))


def all_targets() -> np.ndarray:
    """Return all (class, branch) targets as an array of shape (2, n)."""
    dedicated_targets = [(class_id, NO_BRANCH) for class_id in range(DEDICATED_CLASSES)]
    return np.array(
        dedicated_targets
        + [
            (DEDICATED_CLASSES + branch // BRANCHES, branch)
            for branch in range(SHAPES * BRANCHES)
        ]
    ).T


def score_by_doc_id(docs, model) -> dict:
    return dict(
        score_documents(docs, model).select("doc_id", "log_likelihood").collect()
    )


def test_masked_word_probabilities_sum_to_one():
    contexts = np.tile([3, 1, 4, SYMBOLS - 1], (all_targets().shape[1], 1))
    assert np.exp(
        random_network().log_probabilities(contexts, *all_targets())
    ).sum() == pytest.approx(1, 1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = random_network()
    batch = rng.integers(0, 20, (50, 4)), *all_targets()[:, rng.integers(0, 300, 50)]
    gradient = network.gradient(*batch)
    for _ in range(5):
        step = (
            2e-3
            * gradient
            * rng.integers(0, 2, len(gradient))
            / np.linalg.norm(gradient)
        )
        before, after = (
            WindowNetwork(network.weights + delta) for delta in (-step, step)
        )
        loss_change = (
            before.log_probabilities(*batch) - after.log_probabilities(*batch)
        ).mean()
        assert loss_change == pytest.approx(2 * gradient @ step, rel=0.03)


def test_lexicon_counts_all_words_and_keeps_most_frequent(spark):
    texts = spark.createDataFrame(
        [("a a a a b b b",), ("a b c c Rare",)], "text string"
    )
    lexicon = Lexicon.of(texts, max_words=2)
    assert lexicon.counts.tolist() == [5, 4] and lexicon.hashed_counts.sum() == 12
    in_vocab, short_oov, long_oov = lexicon.encode(
        pa.array(["a c cccccc"])
    ).log_in_branch
    assert in_vocab == 0 > short_oov > long_oov


def test_out_of_vocabulary_words_are_scored_by_frequency(spark):
    lexicon = Lexicon.of(
        spark.createDataFrame([("a " * 20 + "bcd " * 8 + "dcb " * 2,)], "text string"),
        max_words=1,
    )
    unigram = MaskedModel(lexicon, WindowNetwork.untrained(lexicon).weights)
    docs = spark.createDataFrame(
        [(1, "bcd"), (1, "dcb"), (None, "bcd dcb bcd")], DOC_SCHEMA
    )
    common, rare = np.log(np.array([8, 2]) / (30 + CLASSES))
    actual = sorted(
        (row.log_likelihood for row in score_documents(docs, unigram).collect()),
        reverse=True,
    )
    assert actual == pytest.approx([common, rare, 2 * common + rare], rel=1e-5)


def test_scores_are_independent_of_lexicon_size_limit(spark, data_dir):
    docs = load(spark, data_dir, "documents")
    truncated_lexicon, full_lexicon = (
        Lexicon.of(docs.select("text").dropna(), max_words)
        for max_words in (4000, 10**9)
    )
    assert len(full_lexicon.words) > 3 * len(truncated_lexicon.words)
    actual, expected = (
        score_by_doc_id(docs, MaskedModel(lexicon, random_network().weights))
        for lexicon in (truncated_lexicon, full_lexicon)
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_model_uses_bidirectional_context(spark):
    """The synthetic corpus consists of 'openN closeN' word pairs that share a random number N."""
    rng = random.Random(0)
    texts = [
        " ".join(f"open{n} close{n}" for n in rng.choices(range(10), k=100))
        for _ in range(400)
    ]
    model = train_masked_model(
        spark.createDataFrame(list(enumerate(texts)), DOC_SCHEMA)
    )
    held_out = [
        (1, "open3 close3 open7 close7 open1 close1 " * 9),
        (2, "open3 close7 open7 close1 open1 close3 " * 9),
    ]
    matched, mismatched = (
        score_documents(spark.createDataFrame(held_out, DOC_SCHEMA), model)
        .orderBy("doc_id")
        .collect()
    )
    # A unidirectional model could not achieve a perplexity below sqrt(10).
    assert matched.perplexity < 1.5 and mismatched.perplexity > 20


def test_context_distinguishes_rare_words_with_same_shape(spark):
    rng = random.Random(0)
    phrases = [
        "purr cat",
        "levy tax",
        *[f"filler{n}" for n in range(DEDICATED_CLASSES)] * 2,
    ]
    docs = spark.createDataFrame(
        [(n, " ".join(rng.choices(phrases, k=400))) for n in range(400)], DOC_SCHEMA
    )
    model = train_masked_model(docs)
    (shared_class,) = set(model.lexicon.encode(pa.array(["cat tax"])).classes)
    probes = spark.createDataFrame(
        enumerate(["purr cat", "purr tax", "levy tax", "levy cat"]), DOC_SCHEMA
    )
    scores = score_by_doc_id(probes, model)
    assert (
        shared_class >= DEDICATED_CLASSES
        and scores[0] > scores[1] + 3
        and scores[2] > scores[3] + 3
    )


@pytest.mark.parametrize(
    "rows", [make_repetitive_rows(), [(1, None)], []], ids=["odd", "wordless", "empty"]
)
def test_every_row_gets_a_score(spark, rows):
    docs = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    scored = records(score_documents(docs, train_masked_model(docs)))
    expected = Counter((doc_id, len((text or "").split())) for doc_id, text in rows)
    assert Counter((row["doc_id"], row["n_words"]) for row in scored) == expected
    for row in scored:
        if row["n_words"]:
            assert -np.inf < row["log_likelihood"] < 0
        else:
            assert (row["log_likelihood"], row["perplexity"]) == (0, None)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    docs = load(spark, data_dir, "documents")
    model = train_masked_model(docs.filter("doc_id % 5 > 0"))
    unigram = MaskedModel(model.lexicon, WindowNetwork.untrained(model.lexicon).weights)
    mean_score_expr = "sum(log_likelihood) / sum(n_words)"
    held_out = docs.filter("doc_id % 5 = 0")
    model_score, baseline_score = (
        score_documents(held_out, m).selectExpr(mean_score_expr).first()[0]
        for m in (model, unigram)
    )
    assert model_score > baseline_score + 0.4


def test_query_matches_per_word_reference_trained_on_repartitioned_data(
    spark, data_dir
):
    model = train_masked_model(load(spark, data_dir, "documents").repartition(8))
    network = WindowNetwork(model.weights)
    documents = table(data_dir, "documents")

    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.logaddexp.reduce(logits.astype(float))

    def score(text: str) -> float:
        tokens = model.lexicon.encode(pa.array([text]))
        symbols = [SYMBOLS - 1] * 2 + tokens.symbols.tolist() + [SYMBOLS - 1] * 2
        total = tokens.log_in_branch.sum()
        for pos, (word_class, branch) in enumerate(
            zip(tokens.classes, tokens.branches)
        ):
            context = network.embeddings[
                symbols[pos : pos + 2] + symbols[pos + 3 : pos + 5]
            ].ravel()
            hidden = np.maximum(network.hidden @ context + network.hidden_bias[:, 0], 0)
            total += log_softmax(
                network.output[0] @ hidden + network.output_bias[0, :, 0]
            )[word_class]
            if branch != NO_BRANCH:
                node = 1 + branch // BRANCHES
                total += log_softmax(
                    network.output[node] @ hidden + network.output_bias[node, :, 0]
                )[branch % BRANCHES]
        return total

    actual = dict(
        queries.pseudo_likelihoods(spark, data_dir)
        .select("doc_id", "log_likelihood")
        .collect()
    )
    assert sorted(actual) == sorted(row["doc_id"] for row in documents)
    for row in documents[::10]:
        assert actual[row["doc_id"]] == pytest.approx(score(row["text"]), rel=1e-5)
