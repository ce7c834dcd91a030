"""Test near-duplicate classes against brute-force pairwise comparison."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from authsift.llm import queries
from authsift.llm.alignment import within_edit_distance
from authsift.llm.arrays import lengths_to_offsets
from authsift.llm.near_duplicates import (
    HASHER,
    drop_near_duplicates,
    near_duplicate_classes,
)
from authsift.llm.order_minhash import OrderMinHash
from authsift.llm.words import Words
from tests.helpers import assert_same_rows, records, table
from tests.llm.corpus import (
    DOC_SCHEMA,
    apply_random_edits,
    generate_text,
    make_repetitive_rows,
    with_clashing_columns,
)


def edit_distance(a, b):
    insertion_costs = row = np.arange(len(b) + 1)
    for i, token in enumerate(a, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (b != token)))
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    return row[-1]


def compute_sketches(texts, hasher=HASHER):
    words = Words.of(pa.array([(text or "").lower() for text in texts]))
    return hasher.sketch(words.hashes(), words.counts)


def brute_force_duplicate_classes(rows):
    buckets = defaultdict(list)
    labels = np.arange(len(rows))
    for row_index, sketches in enumerate(compute_sketches([text for _, text in rows])):
        for sketch in sketches:
            buckets[sketch].append(row_index)
    words = [
        np.array([hash(word) for word in (text or "").lower().encode().split()])
        for _, text in rows
    ]
    for a, b in {
        pair for members in buckets.values() for pair in combinations(members, 2)
    }:
        if labels[a] != labels[b] and 5 * edit_distance(words[a], words[b]) <= max(
            len(words[a]), len(words[b])
        ):
            labels[labels == labels[b]] = labels[a]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        {"doc_id": row[0], "class_id": min(ids_by_label[label], default=None)}
        for row, label in zip(rows, labels)
    ]


SEQUENCES = st.lists(st.integers(0, 2), max_size=30).map(
    lambda tokens: np.array(tokens, np.uint32)
)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.tuples(SEQUENCES, SEQUENCES, st.integers(0, 35)), min_size=1, max_size=4
    )
)
def test_banded_alignment_matches_full_edit_distance(cases):
    left, right, limits = zip(*cases)
    tokens = np.concatenate(left + right)
    offsets = lengths_to_offsets([*map(len, left + right)])
    actual = within_edit_distance(
        tokens, offsets, *np.arange(2 * len(cases)).reshape(2, -1), np.array(limits)
    )
    assert actual.tolist() == [edit_distance(a, b) <= limit for a, b, limit in cases]


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_text(seed, 200) for seed in range(8)]
    text = " ".join(parts)
    variants = [
        text,
        apply_random_edits(text, 10, 1),
        " ".join(reversed(parts)),
        f"{text} {text}",
    ]
    original, *others = compute_sketches(variants, OrderMinHash(sketches=256))
    lightly_edited, reordered, doubled = (
        np.mean(sketches == original) for sketches in others
    )
    assert lightly_edited > 0.7 and reordered < 0.1 and doubled < 0.25


@pytest.mark.parametrize("edits, recall", [(20, 0.999), (30, 0.99), (40, 0.95)])
def test_texts_with_scattered_edits_are_candidates(edits, recall):
    rng = np.random.default_rng(0)
    texts = [generate_text(seed, 200) for seed in range(500)]
    variants = []
    for text in texts:
        edit_positions = set(rng.choice(200, edits, replace=False))
        variants.append(
            " ".join(
                word + "x" * (pos in edit_positions)
                for pos, word in enumerate(text.split())
            )
        )
    assert (compute_sketches(texts) == compute_sketches(variants)).any(
        axis=1
    ).mean() >= recall


def test_recall_at_threshold_across_text_lengths(spark):
    """Ground truth is the edit distance between all pairs of similar length, computed without sketches."""
    rng = np.random.default_rng(1)
    rows = []
    true_pairs_by_length = defaultdict(list)
    for length in (5, 9, 10, 15, 30, 50, 200):
        texts = []
        for _ in range(400):
            variant = list(original := rng.integers(10**6, size=length))
            for pos in sorted(
                rng.choice(length, length // 5, replace=False), reverse=True
            ):
                variant[pos : pos + 1] = [[], [-1], [variant[pos], -1]][rng.integers(3)]
            texts += [original, np.array(variant)]
        for (a, words_a), (b, words_b) in combinations(enumerate(map(set, texts)), 2):
            limit = max(len(texts[a]), len(texts[b])) // 5
            if (
                len(words_a - words_b) <= limit
                and edit_distance(texts[a], texts[b]) <= limit
            ):
                true_pairs_by_length[length].append((len(rows) + a, len(rows) + b))
        rows += enumerate((" ".join(map(str, text)) for text in texts), len(rows))
    class_by_doc = dict(
        near_duplicate_classes(spark.createDataFrame(rows, DOC_SCHEMA)).collect()
    )
    assert (
        min(
            np.mean([class_by_doc[a] == class_by_doc[b] for a, b in pairs])
            for pairs in true_pairs_by_length.values()
        )
        >= 0.9
    )


def test_short_texts_match_with_single_edit_at_any_position(spark):
    rows = []
    for length in range(5, 10):
        for edit_pos in range(length):
            for replacement in ([], ["other"]):
                words = [f"w{len(rows)}x{pos}" for pos in range(length)]
                variant = words[:edit_pos] + replacement + words[edit_pos + 1 :]
                rows += [
                    (len(rows), " ".join(words)),
                    (len(rows) + 1, " ".join(variant)),
                ]
    expected = [
        {"doc_id": doc_id, "class_id": doc_id - doc_id % 2} for doc_id, _ in rows
    ]
    assert_same_rows(
        near_duplicate_classes(spark.createDataFrame(rows, DOC_SCHEMA)), expected
    )


def test_sketches_are_independent_of_batching():
    texts = [text for _, text in make_repetitive_rows()]
    assert (
        compute_sketches(texts)
        == np.vstack([compute_sketches([text]) for text in texts])
    ).all()


@pytest.mark.parametrize("tile_words", [1 << 20, 1500])
def test_finds_all_duplicate_pairs_in_skewed_bucket(spark, tile_words):
    """Each text has exactly one near duplicate. All share most sketches with a bucket leader that matches none."""
    passage, paired_texts = generate_text(9, 150), []
    for seed in range(500, 520):
        suffix = generate_text(seed, 60)
        shingle_disjoint_suffix = " ".join(
            word + "x" * (pos % 4 == 0) for pos, word in enumerate(suffix.split())
        )
        paired_texts += [f"{passage} {suffix}", f"{passage} {shingle_disjoint_suffix}"]
    rows = make_repetitive_rows() + list(enumerate([passage, *paired_texts], 20_000))
    docs = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    expected = brute_force_duplicate_classes(rows)
    assert len({row["class_id"] for row in expected[-40:]}) == 20
    assert_same_rows(near_duplicate_classes(docs, tile_words=tile_words), expected)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    text = generate_text(1, 100)
    other = generate_text(2, 100)
    at_threshold = " ".join([*text.split()[:80], *"x" * 20])
    below_threshold = " ".join([*other.split()[:79], *"y" * 21])
    rows = [
        (5, text),
        (3, at_threshold),
        (7, text.upper()),
        (None, text),
        (8, other),
        (8, other),
        (9, below_threshold),
    ]
    rows += [
        (11, None),
        (12, ""),
        (13, " \n"),
        (None, "no id"),
        (14, "two words"),
        (15, "two  words"),
        (16, "two"),
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row["doc_id"] or 0 for row in records(deduplicated)) == [
        0,
        3,
        8,
        9,
        11,
        14,
        16,
    ]


def test_empty_table_has_no_classes(spark):
    assert near_duplicate_classes(spark.createDataFrame([], DOC_SCHEMA)).collect() == []


def test_query_groups_sample_documents_with_high_jaccard_similarity(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")]
    actual = records(queries.near_duplicates(spark, data_dir))
    assert_same_rows(actual, brute_force_duplicate_classes(rows))

    class_by_doc = {row["doc_id"]: row["class_id"] for row in actual}
    shingles = {
        doc_id: set(zip(*(text.split()[offset:] for offset in range(5))))
        for doc_id, text in rows
    }
    for (a, shingles_a), (b, shingles_b) in combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if (
            shingles_a
            and len(shingles_a) >= 0.8 * len(shingles_b)
            and 9 * len(shingles_a & shingles_b)
            >= 4 * (len(shingles_a) + len(shingles_b))
        ):
            assert class_by_doc[a] == class_by_doc[b]
