"""Tests that streaming tokenization matches full-lattice Viterbi search and round-trips through decoding."""

from functools import cache
from itertools import cycle, islice

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from authsift.llm import queries
from authsift.llm.subwords import PieceModel
from authsift.llm.tokenizing import tokenizer_file
from tests.helpers import records, table
from tests.llm.corpus import DOC_SCHEMA, make_repetitive_rows, with_clashing_columns


@cache
def local_model():
    return PieceModel(tokenizer_file(queries.PIECE_MODEL_FILE))


def reference_segmentation(text):
    model, best = local_model(), [(0.0, 0, [])]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(0, end - model.longest), end)
            if text[start:end] in model.pieces
        ]
        edges = [(start, *model.pieces[text[start:end]]) for start in starts]
        candidates = [
            (best[start][0] + score, start, [piece_id])
            for start, piece_id, score in edges
        ]
        fallback_ids = [model.byte_ids[byte] for byte in text[end - 1].encode()]
        best.append(
            max(
                [
                    *candidates,
                    (best[-1][0] + model.unknown_score, end - 1, fallback_ids),
                ],
                key=lambda path: path[0],
            )
        )
    pieces, end = [], len(text)
    while end:
        _, end, ids = best[end]
        pieces.append(ids)
    return [piece_id for ids in reversed(pieces) for piece_id in ids]


@settings(deadline=None, max_examples=300)
@given(st.text(" tionaelr=-\n①", max_size=120) | st.text(max_size=60))
def test_streaming_matches_reference_segmentation(text):
    assert list(local_model().stream(text * 3)) == reference_segmentation(text * 3)


def test_streaming_emits_ids_before_input_ends():
    text = "internationalisation"
    assert (
        list(islice(local_model().stream(cycle(text)), 100))
        == reference_segmentation(text * 100)[:100]
    )


@pytest.mark.parametrize(
    "rows", [[*make_repetitive_rows(), (1, " ▁lead <s> <0x41> 🙂\r\n trail  ")], []]
)
def test_encode_decode_round_trip(spark, rows):
    model = PieceModel(tokenizer_file(queries.PIECE_MODEL_FILE))
    encoded = with_clashing_columns(spark.createDataFrame(rows, DOC_SCHEMA)).withColumn(
        "ids", model.encode()
    )
    actual = records(encoded.select("ids", model.decode().alias("text")))
    assert actual == [
        {"ids": reference_segmentation(f" {text}") if text else [], "text": text or ""}
        for _, text in rows
    ]


def test_decode_skips_or_replaces_special_and_invalid_ids(spark):
    model = PieceModel(tokenizer_file(queries.PIECE_MODEL_FILE))
    ids = [1, model.pieces[" the"][0], None, -4, 10**6, model.byte_ids[0xFF], 2]
    decoded = spark.createDataFrame([(ids,), (None,), ([],)], "ids array<int>").select(
        model.decode()
    )
    assert [text for (text,) in decoded.collect()] == [
        "the\N{REPLACEMENT CHARACTER}",
        "",
        "",
    ]


def test_sentencepiece_decodes_query_token_ids(spark, data_dir):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(queries.PIECE_MODEL_FILE)
    )
    texts = {row["doc_id"]: row["text"] for row in table(data_dir, "documents")}
    actual = records(queries.subword_round_trip(spark, data_dir))
    assert {
        row["doc_id"]: processor.decode(row["ids"])
        for row in actual
        if row["round_trip"]
    } == texts
    bpe_token_count = sum(len(processor.encode(text)) for text in texts.values())
    assert sum(row["n_tokens"] for row in actual) == pytest.approx(
        bpe_token_count, rel=0.02
    )
