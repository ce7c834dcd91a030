"""Test sequence packing against the tokenizers library and a sequential bin-packing reference."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from authsift.llm import queries
from authsift.llm.packing import assemble_sequences, pack_documents, plan_slots
from authsift.llm.tokenizing import ByteBpe, tokenizer_file
from tests.helpers import assert_same_rows, select_columns, records, table
from tests.llm.corpus import DOC_SCHEMA, make_repetitive_rows, with_clashing_columns


@cache
def tokenizers() -> tuple[ByteBpe, Tokenizer]:
    path = tokenizer_file(queries.BYTE_BPE_FILE)
    return ByteBpe(path), Tokenizer.from_file(path)


def library_ids(text):
    return tokenizers()[1].encode(text or "", add_special_tokens=False).ids


def split_into_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 2], "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            crc = zlib.crc32(ids[start:end].tobytes())
            yield {
                "doc_id": doc_id,
                "piece": piece,
                "start": start,
                "length": end - start,
                "ids_crc32": crc,
            }


def reference_fill_levels(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    levels = []
    while large_lengths:
        levels.append(large_lengths.pop())
        if best_fit_length := max(
            (length for length in large_lengths if levels[-1] + length <= capacity),
            default=0,
        ):
            large_lengths.remove(best_fit_length)
            levels[-1] += best_fit_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit_level := max(
            (level for level in levels if level + length <= capacity), default=0
        ):
            levels.remove(best_fit_level)
        levels.append(best_fit_level + length)
    return sorted(levels)


def fill_levels(placements):
    """Return the sorted sequence fill levels, asserting that no sequence has gaps or overlaps."""
    levels = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == levels[sequence_id]
        levels[sequence_id] += length
    return sorted(levels.values())


def assert_packed(packed, rows, capacity):
    expected = list(split_into_pieces(rows, capacity))
    assert_same_rows(
        select_columns(packed, "doc_id", "piece", "start", "length", "ids_crc32"),
        expected,
    )
    levels = fill_levels(
        (row["sequence_id"], row["offset"], row["length"]) for row in packed
    )
    assert levels == reference_fill_levels(
        [row["length"] for row in expected], capacity
    )


@settings(deadline=None, max_examples=300)
@given(st.text(st.sampled_from(" \n\t\xa0\x1c\x85　'sl1.aé漢🙂")) | st.text())
def test_cached_word_encoding_matches_full_text_encoding(text):
    assert np.frombuffer(
        tokenizers()[0].encode([text])[0], "<u4"
    ).tolist() == library_ids(text)


def test_long_word_encoding_matches_library():
    texts = ["x" * 50_000, "a" + " " * 1_200_000 + "b c"]
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in tokenizers()[0].encode(texts)
    ] == [*map(library_ids, texts)]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        ByteBpe(tokenizer_file("word_bpe_49k.json"))


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(0, 15)))
def test_histogram_plan_matches_sequential_packing(histogram):
    placements = [
        (
            slots.first + n // slots.per_sequence,
            slots.offset + n % slots.per_sequence * slots.length,
            slots.length,
        )
        for slots in plan_slots(histogram, 24)
        for n in range(slots.count)
    ]
    assert Counter(length for *_, length in placements) == +Counter(histogram)
    assert fill_levels(placements) == reference_fill_levels(
        list(Counter(histogram).elements()), 24
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_slots(
                {length: 10**9 // length + length for length in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )


@pytest.mark.parametrize("rows", [make_repetitive_rows(), []], ids=["odd", "empty"])
def test_packed_sequences_contain_token_ids_of_every_row(spark, rows):
    docs = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA))
    packed = pack_documents(
        docs, ByteBpe(tokenizer_file(queries.BYTE_BPE_FILE)), capacity=128
    )
    pieces = records(packed)
    assert_packed(pieces, rows, 128)
    sequences = {
        row["sequence_id"]: row["ids"] for row in records(assemble_sequences(packed))
    }
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in pieces
    )


def test_query_packs_sample_documents(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in table(data_dir, "documents")]
    assert_packed(records(queries.packed_sequences(spark, data_dir)), rows, 1024)
