"""Language-model scoring by masked pseudo-likelihood.

A small network predicts a masked word from its left and right context. A document's score is the sum of the
log-probabilities of its words, each masked in turn. See Salazar et al., "Masked Language Model Scoring" (2020).

The model is trained for one epoch over the whole corpus using parameter averaging. In each step, that step's documents
are hash-partitioned into shards, each shard trains a replica of the network, and Spark averages the replicas.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.llm.arrays import (
    run_start_mask,
    list_array,
    lengths_to_offsets,
    owners,
    run_lengths,
)
from authsift.llm.batches import bounded_batches, batched_arrow_udf, sanitize_text
from authsift.llm.lexicon import SYMBOLS, Lexicon, Tokens
from authsift.llm.tables import stored
from authsift.llm.window_network import CONTEXT_OFFSETS, WindowNetwork

LEARNING_RATE = 0.005
# Each task doubles its minibatch size between these bounds, for frequent updates early and less noisy ones later.
FIRST_MINIBATCH, LAST_MINIBATCH = 256, 4096
# Shard count and size both grow with the square root of the corpus size, starting from one shard of this many words.
FIRST_SHARD_WORDS = 100_000

_SCORE_SCHEMA = "n_words bigint, log_likelihood double, spelled array<struct<word: bigint, times: int, log_spelled: double>>"


@dataclass(frozen=True)
class MaskedModel:
    lexicon: Lexicon
    weights: np.ndarray


def train_masked_model(
    docs: DataFrame, max_words: int = 250_000, steps: int = 3
) -> MaskedModel:
    """Build a lexicon from the ``text`` column and train for one epoch, averaging the replicas ``steps`` times.

    The model depends only on ``doc_id`` and ``text``, not on row order or partitioning. Null text is treated as empty,
    and rows are not deduplicated. If there are no words, the network stays untrained. ``max_words`` limits the words
    each task holds in memory, from which the network's symbols are drawn. It does not limit the vocabulary.
    """
    lexicon = Lexicon.of(docs.select(sanitize_text()), max_words)
    weights = WindowNetwork.untrained(lexicon).weights
    n_shards = max(
        isqrt(int(lexicon.hashed_counts.sum()) // (steps * FIRST_SHARD_WORDS)), 1
    )
    texts = docs.select(sanitize_text(), F.xxhash64("doc_id", "text").alias("lot"))
    for step in range(steps):
        sharded = texts.filter(F.pmod("lot", steps) == step).repartitionById(
            n_shards, F.pmod(F.hash("lot"), n_shards)
        )
        train_fn = partial(_train_replica, lexicon.in_memory(), weights)
        replicas = sharded.sortWithinPartitions("lot").mapInArrow(
            train_fn, "index bigint, weight double, words bigint"
        )
        # Sum as decimals so the result does not depend on the order of addition.
        weighted_mean = F.expr(
            "double(sum(CAST(weight * words AS decimal(28, 9)))) / sum(words) AS weight"
        )
        mean_weights = stored(
            replicas.groupBy("index").agg(weighted_mean), "weights"
        ).toArrow()
        if len(mean_weights):
            weights = (
                mean_weights.sort_by("index")["weight"].to_numpy().astype(np.float32)
            )
    return MaskedModel(lexicon, weights)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_likelihood`` and per-word ``perplexity`` for each input row.

    A null, empty or blank text has no words, a log-likelihood of 0 and a null perplexity. Ids pass through unchanged,
    and other columns are ignored. Each text is scored in full by the task that reads it, regardless of length.
    """
    score_udf = batched_arrow_udf(
        partial(_score_texts, model.lexicon.in_memory(), model.weights), _SCORE_SCHEMA
    )
    base_scores = docs.select(
        "doc_id", score_udf(sanitize_text()).alias("score")
    ).select("doc_id", "score.*")
    # Ids may be duplicated or null, so add a surrogate key and materialize it to keep it stable.
    base_scores = stored(
        base_scores.withColumn("row", F.monotonically_increasing_id()), "scores"
    )

    matched_words = base_scores.select("row", F.inline("spelled")).join(
        model.lexicon.other_words, "word"
    )
    corrections = matched_words.groupBy("row").agg(
        F.expr("sum(times * (log_in_branch - log_spelled)) as gain")
    )
    scored = base_scores.join(corrections, "row", "left")
    scored = scored.selectExpr(
        "doc_id", "n_words", "log_likelihood + coalesce(gain, 0) as log_likelihood"
    )
    return scored.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_words"))
    )


def _contexts(tokens: Tokens) -> np.ndarray:
    """Return each word's context symbols, excluding the word itself and never crossing document boundaries."""
    padding = max(map(abs, CONTEXT_OFFSETS))
    positions = np.arange(len(tokens.symbols)) + padding * (owners(tokens.counts) + 1)
    padded = np.full(len(positions) + padding * (len(tokens.counts) + 1), SYMBOLS - 1)
    padded[positions] = tokens.symbols
    return padded[positions[:, None] + CONTEXT_OFFSETS]


def _train_replica(
    lexicon: Lexicon, weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train a replica with one pass of Adam over the partition's texts."""
    network = WindowNetwork(weights)
    minibatch_size = FIRST_MINIBATCH
    n_updates = 0
    n_words = 0
    first_moment, second_moment = np.zeros((2, len(weights)), np.float32)
    for batch in bounded_batches(batches):
        tokens = lexicon.encode(batch["text"])
        contexts = _contexts(tokens)
        n_minibatches = -(-len(tokens.classes) // minibatch_size)
        for minibatch_idx in range(n_minibatches):
            rows = slice(minibatch_idx, None, n_minibatches)
            # The epsilon keeps the moment estimates of unused weights from decaying into slow subnormal floats.
            gradient = (
                network.gradient(
                    contexts[rows], tokens.classes[rows], tokens.branches[rows]
                )
                + 1e-12
            )
            n_updates += 1
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = (
                LEARNING_RATE * (1 - 0.99**n_updates) ** 0.5 / (1 - 0.9**n_updates)
            )
            network.weights -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
        minibatch_size = min(2 * minibatch_size, LAST_MINIBATCH)
        n_words = n_words + len(tokens.classes)
    if n_words:
        columns = [
            np.arange(len(weights)),
            network.weights.astype(float),
            np.full(len(weights), n_words),
        ]
        yield pa.record_batch(columns, ["index", "weight", "words"])


def _score_texts(lexicon: Lexicon, weights: np.ndarray, texts: pa.Array) -> pa.Array:
    """Score each text, treating words outside the in-memory lexicon as unseen and returning them for rescoring."""
    network = WindowNetwork(weights)
    tokens = lexicon.encode(texts)
    contexts = _contexts(tokens)
    log_probabilities = tokens.log_in_branch.copy()
    for start in range(0, len(contexts), LAST_MINIBATCH):
        rows = slice(start, start + LAST_MINIBATCH)
        targets = tokens.classes[rows], tokens.branches[rows]
        log_probabilities[rows] += network.log_probabilities(contexts[rows], *targets)
    log_likelihoods = np.bincount(
        owners(tokens.counts), log_probabilities, len(texts)
    ).astype(float)
    columns = [tokens.counts, log_likelihoods, _score_spelled_words(tokens)]
    return pa.StructArray.from_arrays(columns, ["n_words", "log_likelihood", "spelled"])


def _score_spelled_words(tokens: Tokens) -> pa.Array:
    """Return each text's distinct words scored by spelling, with their counts and within-branch log-probabilities."""
    doc_idx = owners(tokens.counts)[tokens.spelled]
    positions = tokens.spelled[np.lexsort((tokens.hashes[tokens.spelled], doc_idx))]
    is_first = run_start_mask(doc_idx, tokens.hashes[positions])
    first_idx = positions[is_first]
    columns = [
        tokens.hashes[first_idx],
        run_lengths(is_first).astype(np.int32),
        tokens.log_in_branch[first_idx],
    ]
    words = pa.StructArray.from_arrays(columns, ["word", "times", "log_spelled"])
    return list_array(
        words,
        lengths_to_offsets(
            np.bincount(doc_idx[is_first], minlength=len(tokens.counts))
        ),
    )
