"""Toxicity scoring with a linear classifier over character n-grams.

Features are binary n-gram indicators scaled by their naive Bayes log-count ratios, so regularization penalizes
individually discriminative n-grams less. See Wang and Manning, "Baselines and Bigrams" (2012).
Using presence rather than frequency avoids diluting a few insults in a long text; character n-grams match inflections.
N-grams never span words: cross-word n-grams are far more numerous and mostly correlate with the label by chance.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.llm.arrays import run_start_mask, flat_code_points, list_array, owners
from authsift.llm.batches import bounded_batches, batched_arrow_udf, sanitize_text
from authsift.llm.logistic import fit_logistic, row_sums, sigmoid
from authsift.llm.tables import stored

MAX_NGRAM_SIZE = 8
FEATURE_BITS = 22
THRESHOLD = 0.3

# Feature selection threshold on the G statistic of the per-class counts. One in 9,000 features passes by chance.
MIN_EVIDENCE = 15.0
SAMPLE_PARTS = 6
FEATURE_RANGES = 256


@dataclass(frozen=True)
class Vocabulary:
    """The hashed n-gram features selected for a model."""

    features: np.ndarray

    @cached_property
    def _columns(self) -> np.ndarray:
        columns = np.full(1 << FEATURE_BITS, -1, np.int32)
        columns[self.features] = np.arange(len(self.features))
        return columns

    def presence(self, texts: pa.Array) -> pa.Array:
        """Return the sorted indices of the features present in each text."""
        pairs = []
        for row, features in hash_char_ngrams(texts):
            column = self._columns.take(features)
            in_vocab = np.flatnonzero(column >= 0)
            pairs.append(row[in_vocab].astype(np.int64) << 32 | column[in_vocab])
        pairs = np.sort(np.concatenate(pairs))
        pairs = pairs[run_start_mask(pairs)]
        return list_array(
            pairs.astype(np.int32),
            np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, column: str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored using only the bias.

        Texts of any length are scored in the task that reads them, using tens of bytes of memory per character.
        """
        return batched_arrow_udf(self._probabilities, "double")(_normalize_text(column))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        feature_indices = self.vocabulary.presence(texts)
        sums = row_sums(
            self.weights[feature_indices.values.to_numpy()],
            feature_indices.offsets.to_numpy(),
        )
        return pa.array(sigmoid(sums + self.bias))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, penalty: float = 4.0
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples up to ``max_rows`` documents by id hash and uses every n-gram that passes the G-test. Duplicate texts are
    merged into one example with their mean label. Null ids and labels are dropped, and null text is treated as empty.
    An id with multiple labels is toxic if any of them is 1, and an id with multiple texts is counted once.
    Other columns are ignored. If there are no labels, every text scores 0.1.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    present = doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled_labels = present.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    deduplicated = examples.groupBy(_normalize_text("text")).agg(
        F.avg(F.col("toxic").cast("double")).alias("toxic")
    )
    # Each partition allocates dense count arrays, so the partition count is fixed, like the sample size.
    sample = stored(deduplicated, "toxicity").coalesce(SAMPLE_PARTS)

    class_sizes = np.array(
        [
            size or 0
            for size in sample.selectExpr("sum(1 - toxic)", "sum(toxic)").first()
        ],
        float,
    )
    counts = sample.mapInArrow(_count_features, "first int, counts binary")
    feature_ratios = counts.groupBy("first").applyInArrow(
        lambda partials: _compute_log_count_ratios(class_sizes, partials),
        "feature bigint, ratio double",
    )
    selected = feature_ratios.toArrow().sort_by("feature")
    vocabulary = Vocabulary(selected["feature"].to_numpy())
    ratios = selected["ratio"].to_numpy()

    present = batched_arrow_udf(vocabulary.presence, "array<int>")("text").alias(
        "present"
    )
    rows = (
        sample.select(F.xxhash64("text").alias("order"), present, "toxic")
        .toArrow()
        .sort_by("order")
    )
    weights, bias = fit_logistic(
        rows["present"].combine_chunks(), rows["toxic"].to_numpy(), ratios, penalty
    )
    return ToxicityModel(vocabulary, weights, bias)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores strictly below ``threshold``, preserving all columns.

    The score depends only on the text, so duplicate rows are all kept or all dropped. Null text is treated as empty,
    and an empty input produces an empty result.
    """
    return docs.filter(model.score() < threshold)


def hash_char_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n from 3 up, yield the row indices and hashes of all n-grams within a word and its two delimiters.

    ASCII punctuation and whitespace delimit words. Texts must be lowercase and padded with a space on both ends.
    """
    code_points, offsets = flat_code_points(texts)
    is_word = (
        (code_points >= 0x80)
        | (code_points - ord("a") < 26)
        | (code_points - ord("0") < 10)
    )
    code_points = np.where(is_word, code_points, np.uint32(ord(" ")))
    ends = np.flatnonzero(is_word)
    row = owners(np.diff(np.searchsorted(ends, offsets))).astype(np.int32)
    hashes = _mix_hashes(_mix_hashes(code_points[ends - 1]) + code_points[ends])
    for _ in range(2, MAX_NGRAM_SIZE):
        ends += 1
        hashes = _mix_hashes(hashes + code_points[ends])
        yield row, hashes >> np.uint32(32 - FEATURE_BITS)
        extendable = np.flatnonzero(is_word[ends])
        row = row[extendable]
        ends = ends[extendable]
        hashes = hashes[extendable]


def _normalize_text(column: str) -> Column:
    """Sanitize and lowercase the text, and pad it with spaces so that the first and last words have delimiters."""
    return F.concat(F.lit(" "), F.lower(sanitize_text(column)), F.lit(" ")).alias(
        column
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(0x9E3779B1)
    return values ^ values >> np.uint32(15)


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency in clean and toxic texts, yielding one row per feature range."""
    # Store the clean and toxic counts as the real and imaginary parts of one number, so one addition updates both.
    counts = np.zeros(1 << FEATURE_BITS, np.complex64)
    for batch in bounded_batches(batches):
        toxic = batch["toxic"].to_numpy()
        label_weights = (1 - toxic + 1j * toxic).astype(np.complex64)
        for row, features in hash_char_ngrams(batch["text"]):
            pairs = np.sort(features.astype(np.int64) << 32 | row)
            pairs = pairs[run_start_mask(pairs)]
            np.add.at(counts, pairs >> 32, label_weights[pairs & 0xFFFFFFFF])
    for i, chunk in enumerate(np.split(counts, FEATURE_RANGES)):
        yield pa.record_batch(
            {
                "first": pa.array([i * len(chunk)], pa.int32()),
                "counts": [chunk.tobytes()],
            }
        )


def _compute_log_count_ratios(class_sizes: np.ndarray, partials: pa.Table) -> pa.Table:
    """Merge a feature range's partial counts and return the log-count ratios of features that pass the G-test."""
    counts = sum(
        np.frombuffer(chunk.as_buffer(), np.float32) for chunk in partials["counts"]
    ).reshape(-1, 2)
    feature = np.flatnonzero(counts[:, 0] + counts[:, 1] > 2)
    n_present = np.minimum(counts[feature], class_sizes).T.astype(float)
    n_absent = class_sizes[:, None] - n_present

    def log_likelihood(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        total = np.maximum(clean + toxic, 1)
        return sum(
            count * np.log(np.where(count > 0, count, 1) / total)
            for count in (clean, toxic)
        )

    g_statistic = 2 * (
        log_likelihood(*n_present)
        + log_likelihood(*n_absent)
        - log_likelihood(*class_sizes)
    )
    clean, toxic = (n_present + 1) / (class_sizes[:, None] + 2)
    feature_ratios = {
        "feature": partials["first"][0].as_py() + feature,
        "ratio": np.log(toxic / clean),
    }
    return pa.table(feature_ratios).filter(g_statistic >= MIN_EVIDENCE)
