"""Byte-level BPE tokenization of full texts, and the word cache used by both tokenizers."""

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from authsift.llm.arrays import lengths_to_offsets

MAX_CACHE_BYTES = 96 << 20
CACHE_ENTRY_BYTES = 130
LONG_WORD_THRESHOLD = 2000

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Byte-level BPE always starts a new token at a space followed by a non-whitespace character.
_WORD_BOUNDARY = re.compile(r" (?=\S)")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """A cache of word encodings, since most words recur. It is cleared when it exceeds its size limit."""

    def __init__(self):
        self._known, self._size = {}, 0

    def encode(
        self,
        texts: list[list[str]],
        encode_words: Callable[[list[str]], Iterable[bytes]],
    ) -> list[bytes]:
        """Return the concatenated word encodings for each text."""
        if self._size > MAX_CACHE_BYTES:
            self._known, self._size = {}, 0
        uncached = list(set().union(*texts).difference(self._known))
        self._known.update(zip(uncached, encode_words(uncached), strict=True))
        self._size += CACHE_ENTRY_BYTES * len(uncached) + 3 * sum(map(len, uncached))
        return [b"".join(map(self._known.__getitem__, words)) for words in texts]


class ByteBpe:
    """A byte-level BPE tokenizer, loaded from a ``tokenizers`` file on the driver and serialized to the executors.

    Token ids match the ``tokenizers`` output for the full text, with special tokens treated as ordinary text.
    ``tiktoken`` applies the same merges three times as fast, so it is used unless a word is too long for it.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(Tokenizer.from_str(self._definition).to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or not pre_tokenizer.get("use_regex")
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        if any(
            a >= b
            for a, b in pairwise(
                model["vocab"]["".join(pair)] for pair in model["merges"]
            )
        ):
            raise ValueError(f"The ids of {path} are not in the order of its merges.")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian uint32 values."""
        word_lists = [_WORD_BOUNDARY.split(text) for text in texts]
        tails = self._memo.encode(
            [words[1:] for words in word_lists], self._encode_words
        )
        return [
            self._ids(words[0], len(words[0])).tobytes() + tail
            for words, tail in zip(word_lists, tails)
        ]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode the words as a single text, which is much faster, then split the token ids by byte offset."""
        ids = self._ids(" ".join(["", *words]), max(map(len, words), default=0))
        word_offsets = lengths_to_offsets([len(word.encode()) + 1 for word in words])
        offsets = 4 * np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    def _ids(self, text: str, max_word_length: int) -> np.ndarray:
        if max_word_length > LONG_WORD_THRESHOLD:
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
            )
        return np.array(self._fast_tokenizer.encode_ordinary(text), "<u4")

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache()

    @cached_property
    def _vocabulary(self) -> dict[str, int]:
        return json.loads(self._definition)["model"]["vocab"]

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.bincount(
            list(self._vocabulary.values()), list(map(len, self._vocabulary))
        ).astype(np.int64)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast_tokenizer(self) -> tiktoken.Encoding:
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 256)
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in self._vocabulary.items()
        }
        return tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
