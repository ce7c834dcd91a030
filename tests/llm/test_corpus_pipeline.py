"""End-to-end pipeline tests on a synthetic corpus with known cases for each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from authsift.llm.queries import BYTE_BPE_FILE
from authsift.llm.tables import SCHEMAS, load, stored
from authsift.llm.tokenizing import tokenizer_file
from authsift.sources.tables import table_path
from tests.helpers import records
from tests.llm.corpus import apply_random_edits, generate_text, with_clashing_columns

REPEATED_PASSAGE = generate_text(900, 60)
CLEAN_DOCS = {
    n: f"{generate_text(n, 60)}\n\n{generate_text(1000 + n, 60)}" for n in range(200)
} | {200: None, None: generate_text(901, 60_000)}
# "zorgwit" is a synthetic stand-in for a toxic term.
TOXIC_DOCS = {
    n: f"{generate_text(n, 50)} zorgwit {generate_text(1000 + n, 50)}"
    for n in range(300, 340)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[0],
    401: apply_random_edits(CLEAN_DOCS[1], 2, 1),
    402: "",
}
DOCS_WITH_PASSAGE = {
    n: f"{generate_text(n, 90)} {REPEATED_PASSAGE} {generate_text(1000 + n, 90)}"
    for n in range(500, 505)
} | {505: REPEATED_PASSAGE}
DOCS_WITH_PASSAGE_REMOVED = {
    n: text.replace(f"{REPEATED_PASSAGE} ", "")
    for n, text in DOCS_WITH_PASSAGE.items()
    if text != REPEATED_PASSAGE
}


def write_corpus(spark, corpus_dir, texts):
    docs = [
        (doc_id, text, None, "test", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id in TOXIC_DOCS)) for doc_id in texts]
    for name, rows in {"documents": docs + docs[:2], "labels": labels}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            table_path(corpus_dir, name)
        )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | DOCS_WITH_PASSAGE
    )
    docs = with_clashing_columns(load(spark, corpus_dir, "documents"))
    columns = docs.columns
    expected_by_stage = (
        CLEAN_DOCS | DUPLICATE_DOCS | DOCS_WITH_PASSAGE,
        CLEAN_DOCS | DOCS_WITH_PASSAGE,
        CLEAN_DOCS | DOCS_WITH_PASSAGE_REMOVED,
    )
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = stored(stage(spark, docs, corpus_dir), name)
        rows = records(docs)
        assert docs.columns == columns
        assert {row["doc_id"]: row["text"] for row in rows} == expected
        assert all(row["n_chars"] == len(row["text"] or "") for row in rows)
    assert len(rows) == len(expected)


@pytest.mark.parametrize(
    "texts, kept",
    [
        (
            CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | DOCS_WITH_PASSAGE,
            CLEAN_DOCS | DOCS_WITH_PASSAGE_REMOVED,
        ),
        ({}, {}),
    ],
)
def test_packed_token_ids_decode_to_cleaned_corpus(spark, tmp_path, texts, kept):
    pieces = records(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts)).orderBy(
            "piece"
        )
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE_FILE))
    token_ids_by_doc = {}
    for piece in pieces:
        token_ids_by_doc.setdefault(piece["doc_id"], []).extend(
            np.frombuffer(piece["ids"], "<u4").tolist()
        )
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == {doc_id: text or "" for doc_id, text in kept.items()}
