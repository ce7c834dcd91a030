"""SentencePiece encoding (by streaming Viterbi search) and decoding.

Encoding finds the most likely segmentation of the text under the piece scores. The search looks back no further than
the longest piece, and commits ids as soon as all surviving paths converge on one boundary, so it never builds a
lattice over the whole text. See Kudo, "Subword Regularization" (2018).
"""

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from authsift.llm.arrays import binary_array, flat_bytes, list_array, lengths_to_offsets
from authsift.llm.batches import batched_arrow_udf, sanitize_text
from authsift.llm.tokenizing import WordCache

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# An out-of-vocabulary character uses byte fallback and scores this much below the rarest piece.
UNKNOWN_PENALTY = 10.0

# No piece spans a word and the space after it, so all paths converge there and encodings can be cached per word.
_WORD = re.compile(" *[^ ]+| +")
# A path is a list of its score, its end position, the ids of its last piece and a backpointer to the preceding path.
_SCORE, _END, _IDS, _BEFORE = range(4)


class PieceModel:
    """A SentencePiece vocabulary with byte fallback, loaded on the driver and serialised to the executors.

    A unigram model's scores are used as is. A BPE model has merge ranks instead, which are converted to
    log-probabilities by Zipf's law; the resulting ids are valid for the model but may differ from those its merges
    would produce. Text is not normalised, so decoding restores it exactly.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self.byte_ids)):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text."
            )
        self._surfaces = [b""] * len(model)
        for byte, piece_id in enumerate(self.byte_ids):
            self._surfaces[piece_id] = bytes([byte])

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        has_ranks = all(
            model.get_score(piece_id).is_integer() for piece_id in normal_ids
        )
        harmonic = sum(1 / rank for rank in range(1, len(normal_ids) + 1))
        for rank, piece_id in enumerate(normal_ids, 1):
            text = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if " " in text.lstrip(" "):
                raise ValueError(f"{path} has pieces that span several words.")
            self.pieces[text] = piece_id, (
                -math.log(rank * harmonic) if has_ranks else model.get_score(piece_id)
            )
            self._surfaces[piece_id] = text.encode()
        self.longest = max(map(len, self.pieces))
        self.unknown_score = (
            min(score for _, score in self.pieces.values()) - UNKNOWN_PENALTY
        )

    def encode(self, column: str = "text") -> Column:
        """Encode a text column as token ids, after prepending one space. Null or empty text produces no ids.

        Rows are encoded independently. A row's text and ids must fit in task memory; the search holds only a window.
        """
        # Mark as nondeterministic, or Spark would re-encode inside each downstream expression, such as ``decode``.
        return batched_arrow_udf(self._encode_texts, "array<int>").asNondeterministic()(
            sanitize_text(column)
        )

    def decode(self, column: str = "ids") -> Column:
        """Decode a column of token ids to text, stripping the prepended space.

        A null array is treated as empty. Null, control and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        decoded_bytes = batched_arrow_udf(self._spell, "binary")(
            F.col(column).cast("array<bigint>")
        )
        return F.regexp_replace(
            F.make_valid_utf8(decoded_bytes.cast("string")), r"\A ", ""
        )

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield each id of the best segmentation as soon as it is final. Ties go to the longer last piece."""
        root = self._trie
        best = committed = [0.0, 0, (), None]
        # Partial piece matches, each as its current trie node and the best path to its start position.
        active = []
        for position, character in enumerate(characters, 1):
            active.append((root, best))
            score = best[_SCORE] + self.unknown_score
            last_piece = None
            backpointer = best
            next_active = []
            for node, path in active:
                if character in node:
                    children, ids, piece_score = node[character]
                    if children:
                        next_active.append((children, path))
                    if ids and (total := path[_SCORE] + piece_score) > score:
                        score, last_piece, backpointer = total, ids, path
            best = [
                score,
                position,
                last_piece or [self.byte_ids[byte] for byte in character.encode()],
                backpointer,
            ]
            active = next_active
            if position % self.longest == 0:
                ancestor = _find_common_boundary([best, *(path for _, path in active)])
                yield from _backtrack_ids(committed, ancestor)
                committed, ancestor[_BEFORE] = ancestor, None
        yield from _backtrack_ids(committed, best)

    @cached_property
    def _trie(self) -> dict:
        """A trie mapping each character to its child node and the ids and score of the piece that ends there."""
        root = {}
        for text, (piece_id, score) in self.pieces.items():
            entry = [root]
            for character in text:
                entry = entry[0].setdefault(character, [{}, (), -math.inf])
            entry[1:] = (piece_id,), score
        return root

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache()

    @cached_property
    def _surface_table(self) -> pa.Array:
        return pa.array([*self._surfaces, b""])

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        word_lists = [_WORD.findall(text and " " + text) for text in texts.to_pylist()]
        encoded = self._memo.encode(
            word_lists,
            lambda words: [array("i", self.stream(word)).tobytes() for word in words],
        )
        return list_array(
            np.frombuffer(b"".join(encoded), np.int32),
            lengths_to_offsets([len(ids) for ids in encoded]) // 4,
        )

    def _spell(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        vocab_size = len(self._surfaces)
        data, offsets = flat_bytes(
            self._surface_table.take(
                np.where((ids >= 0) & (ids < vocab_size), ids, vocab_size)
            )
        )
        return binary_array(
            data,
            offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )


def _find_common_boundary(paths: list[list]) -> list:
    """Return the latest boundary shared by all paths, i.e. their lowest common ancestor."""
    ancestor = paths[0]
    for path in paths:
        while path is not ancestor:
            if path[_END] > ancestor[_END]:
                path = path[_BEFORE]
            else:
                ancestor = ancestor[_BEFORE]
    return ancestor


def _backtrack_ids(start: list, end: list) -> list[int]:
    ids = []
    while end is not start:
        ids += end[_IDS][::-1]
        end = end[_BEFORE]
    return ids[::-1]
