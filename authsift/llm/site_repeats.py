"""Measure how much of each text block is repeated on other pages of its site, using token-level suffix arrays.

A host's pages are partitioned into shards of bounded size. Each shard concatenates the token streams of its pages and
uses a suffix array to count the pages containing each long substring. These partial counts are then summed per host
by substring hash, so every count covers the whole host, however large it is, without shuffling the text.

Each suffix array is built once. Its results are stored as links from every substring back to its first occurrence.
The links are constant along a repeated passage, so they compress well with run-length encoding.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.llm.arrays import (
    binary_array,
    run_start_mask,
    ragged_indices,
    keep_first_bytes,
    flat_bytes,
    ngram_hashes,
    sliding_uint64,
    lengths_to_offsets,
    owners,
    run_lengths,
)
from authsift.llm.tables import stored
from authsift.llm.words import Words

# Pages and counts are shuffled in waves, each of which frees its shuffle files before the next begins.
WAVES = 2
# Hash bytes used as a substring's key in the shuffle. A key is only compared with about one shard's worth of others.
KEY_BYTES = 6

# A block counts as covered if repeats cover at least this fraction of its tokens.
COVERAGE_THRESHOLD = 0.8
# Minimum fraction and number of distinct pages that text must appear on to count as part of the site's template.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.6, 5

_COUNTS_SCHEMA = "shard string, keys binary, counts binary"


class RepeatCoverage(NamedTuple):
    """The ``share`` of a block's words covered by repeats, with a ``words`` mask if coverage is only partial."""

    share: float
    words: np.ndarray | None

    @property
    def is_covered(self) -> bool:
        return self.share >= COVERAGE_THRESHOLD

    def unique_runs(self, text: str, min_tokens: int) -> str:
        """Remove the repeated words. In a covered block, also drop short runs, which are filled-in dates or names."""
        if self.words is None:
            return "" if self.share else text
        grouped = groupby(zip(self.words, text.split(" ")), itemgetter(0))
        runs = [
            [word for _, word in run] for is_repeat, run in grouped if not is_repeat
        ]
        return " ".join(
            " ".join(run)
            for run in runs
            if len(run) >= min_tokens or not self.is_covered
        )


class RepetitionStats(NamedTuple):
    """A block's coverage by other pages and by the site template, and its words' mean inverse page count."""

    by_others: RepeatCoverage
    by_template: RepeatCoverage
    uniqueness: float


def hash_texts(texts: Iterable[str]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_hexdigest(text.encode()) for text in texts], pa.string()
    )


def find_repeats(texts: pa.Array, min_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a shard's suffix array and return its substring links, run-length encoded as values and lengths.

    A link is twice the distance (in substrings) back to the first occurrence, plus 1 if this is the first on its page.
    """
    stream = _TokenStream(texts, min_tokens)
    suffixes, rank = build_suffix_array(
        pa.array(stream.tokens).dictionary_encode().indices.to_numpy(), min_tokens
    )
    starts = suffixes[stream.is_start[suffixes]]
    is_new = run_start_mask(rank[starts])
    substring_idx = (np.cumsum(stream.is_start) - 1)[starts]
    is_first_on_page = is_new | run_start_mask(stream.page[stream.block[starts]])
    links = np.empty(len(starts), np.int64)
    links[substring_idx] = (
        2 * (substring_idx - substring_idx[is_new][np.cumsum(is_new) - 1])
        + is_first_on_page
    )
    is_run_start = run_start_mask(links)
    return links[is_run_start], run_lengths(is_run_start)


def with_site_counts(shards: DataFrame, min_tokens: int) -> DataFrame:
    """Add the site-wide page and substring counts that ``measure_repetition`` needs to each shard.

    Each row is one ``shard`` of a ``host``'s ``site_shards``, with its page ``texts`` (one block per line), their
    ``digests``, and the ``links`` and ``link_runs`` from ``find_repeats``. A table bucketed by shard is not shuffled.
    """
    shards = shards.join(_count_distinct_pages(shards).hint("shuffle_hash"), "shard")
    multi_shard = shards.filter("site_shards > 1")
    multi_shard = multi_shard.select(
        "shard", "host", "site_shards", "texts", "links", "link_runs", "counted"
    )
    totals = []
    for wave in range(WAVES):
        partial_counts = multi_shard.mapInArrow(
            partial(_emit_partial_counts, min_tokens, wave),
            f"{_COUNTS_SCHEMA}, host string, part bigint",
        )
        totals.append(
            stored(
                partial_counts.groupBy("host", "part").applyInArrow(
                    _merge_partial_counts, _COUNTS_SCHEMA
                ),
                "site-counts",
            )
        )
    by_shard = reduce(DataFrame.union, totals).repartition("shard").groupBy("shard")
    site_totals = by_shard.agg(
        F.collect_list(F.struct("keys", "counts")).alias("totals")
    )
    return shards.join(site_totals.hint("shuffle_hash"), "shard", "left")


def measure_repetition(
    shard: pa.StructScalar, min_tokens: int
) -> list[list[RepetitionStats]]:
    """Return site-wide repetition statistics for each block of each page in a row from ``with_site_counts``.

    A repeat is ``min_tokens`` consecutive words within one block, or an entire shorter block.
    """
    substrings = _SubstringCounts(shard, min_tokens)
    if shard["totals"].is_valid:
        substrings.take_totals(
            *(_unpack_values(column)[0] for column in shard["totals"].values.flatten())
        )
    page_counts = substrings.pages_per_token()
    min_template_pages = max(
        TEMPLATE_PAGES, TEMPLATE_SHARE * shard["site_pages"].as_py()
    )
    coverages = substrings.covers(page_counts > 1), substrings.covers(
        page_counts >= min_template_pages
    )
    block_stats = list(
        map(RepetitionStats, *coverages, substrings.per_block(1 / page_counts).tolist())
    )
    return [
        block_stats[start:end]
        for start, end in pairwise(lengths_to_offsets(substrings.blocks_per_page))
    ]


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling; return them and each position's rank.

    Tokens must be below 2 ** 31. Suffixes that are equal to that depth share a rank and stay in text order.
    """
    suffixes = None
    rank = tokens.astype(np.int64)
    prefix_len = 1
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        pairs = rank * (rank.max(initial=0) + 2)
        pairs[:-step] += rank[step:] + 1
        (suffixes, rank), prefix_len = _sort_and_rank(pairs), prefix_len + step
    return _sort_and_rank(rank) if suffixes is None else (suffixes, rank)


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    index_bits = len(keys).bit_length()
    if keys.max(initial=0) >> (63 - index_bits):
        order = np.argsort(keys, kind="stable")
    else:
        # Packing the index into the low bits gives the same order as a stable argsort, several times faster.
        order = np.sort(keys << index_bits | np.arange(len(keys))) & (
            (1 << index_bits) - 1
        )
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return order, ranks


class _TokenStream:
    """The concatenated ``tokens`` of all pages, with each token's ``block`` and each block's ``page`` and length."""

    def __init__(self, texts: pa.Array, min_tokens: int):
        lines = pc.split_pattern(texts, "\n")
        words = Words.of(lines.flatten())
        counts = words.counts[words.counts > 0]
        self.page = owners(pc.list_value_length(lines).to_numpy())[words.counts > 0]
        # Pad short blocks so that they can match as a whole.
        self.lengths = np.maximum(counts, min_tokens)
        self.block, positions = ragged_indices(self.lengths)
        self.tokens = np.zeros(len(positions), np.uint64)
        self.tokens[positions < counts[self.block]] = words.hashes()
        self.is_start = positions + min_tokens <= self.lengths[self.block]


class _SubstringCounts:
    """The distinct substrings of a shard, with their ``hashes`` and their ``counts`` of deduplicated pages."""

    def __init__(self, shard: pa.StructScalar, min_tokens: int):
        stream = _TokenStream(shard["texts"].values, min_tokens)
        n_pages = len(shard["texts"])
        self._min_tokens = min_tokens
        self.blocks_per_page = np.bincount(stream.page, minlength=n_pages)
        self._lengths = stream.lengths
        self._block = stream.block
        self._starts = np.flatnonzero(stream.is_start)

        links = np.repeat(
            shard["links"].values.to_numpy(), shard["link_runs"].values.to_numpy()
        )
        is_new = links < 2
        is_first_on_page = (links & 1).astype(bool)
        self._substring = (np.cumsum(is_new) - 1)[np.arange(len(links)) - (links >> 1)]
        self.hashes = ngram_hashes(stream.tokens, min_tokens)[self._starts[is_new]]
        self.keys = self.hashes >> np.uint64(64 - 8 * KEY_BYTES)
        is_counted = np.isin(np.arange(n_pages), shard["counted"].values.to_numpy())[
            stream.page
        ]
        distinct_per_page = self._substring[
            is_first_on_page & is_counted[self._block[self._starts]]
        ]
        self.counts = np.bincount(distinct_per_page, minlength=len(self.keys)).astype(
            np.uint64
        )

    def take_totals(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Overwrite the shard's counts for the given keys with site-wide totals."""
        match_idx = pc.index_in(self.keys, pa.array(keys)).fill_null(-1).to_numpy()
        self.counts[match_idx >= 0] = counts[match_idx[match_idx >= 0]]

    def pages_per_token(self) -> np.ndarray:
        """Return the maximum page count among the substrings that cover each token."""
        page_counts = np.zeros(len(self._block), np.uint64)
        width = 1
        page_counts[self._starts] = self.counts[self._substring]
        while step := min(width, self._min_tokens - width):
            page_counts[step:], width = (
                np.maximum(page_counts[step:], page_counts[:-step]),
                width + step,
            )
        return page_counts

    def per_block(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._block, values, len(self._lengths)) / self._lengths

    def covers(self, is_repeat: np.ndarray) -> list[RepeatCoverage]:
        shares = self.per_block(is_repeat)
        offsets = lengths_to_offsets(self._lengths)
        empty_or_full = (RepeatCoverage(0, None), RepeatCoverage(1, None))
        coverages = [empty_or_full[is_full] for is_full in (shares == 1).tolist()]
        for block in np.flatnonzero(shares % 1):
            coverages[block] = RepeatCoverage(
                shares[block], is_repeat[offsets[block] : offsets[block + 1]]
            )
        return coverages


def _count_distinct_pages(shards: DataFrame) -> DataFrame:
    """Return each shard's site-wide distinct page count and its ``counted`` page indices (one page per digest)."""
    pages = shards.select(
        "host", "shard", F.posexplode("digests").alias("place", "digest")
    )
    distinct_pages = pages.groupBy("host", "digest").agg(
        F.min(F.struct("shard", "place")).alias("first")
    )
    counted = (
        distinct_pages.select("host", "first.*")
        .groupBy("host", "shard")
        .agg(F.collect_list("place").alias("counted"))
    )
    counted = stored(counted, "distinct-pages")
    sites = counted.groupBy("host").agg(F.sum(F.size("counted")).alias("site_pages"))
    shard_stats = (
        shards.select("host", "shard")
        .join(counted.drop("host"), "shard", "left")
        .join(sites, "host")
    )
    return stored(
        shard_stats.select(
            "shard", "site_pages", F.coalesce("counted", F.array()).alias("counted")
        ),
        "census",
    )


def _emit_partial_counts(
    min_tokens: int, wave: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's substring counts for one wave, hash-partitioned into as many parts as its site has shards."""
    for batch in batches:
        for shard in batch.to_struct_array():
            substrings = _SubstringCounts(shard, min_tokens)
            partition_ids = (
                substrings.hashes % np.uint64(WAVES * shard["site_shards"].as_py())
            ).view(np.int64)
            in_wave = np.flatnonzero(partition_ids % WAVES == wave)
            in_wave = in_wave[_sort_and_rank(partition_ids[in_wave])[0]]
            starts = np.flatnonzero(run_start_mask(partition_ids[in_wave]))
            keys, counts = (
                _pack_values(values[in_wave], np.append(starts, len(in_wave)))
                for values in (substrings.keys, substrings.counts)
            )
            shard_id, host = (
                pa.repeat(shard[column], len(starts)) for column in ("shard", "host")
            )
            columns = {
                "shard": shard_id,
                "keys": keys,
                "counts": counts,
                "host": host,
                "part": partition_ids[in_wave[starts]],
            }
            yield pa.record_batch(columns)


def _merge_partial_counts(offers: pa.Table) -> pa.Table:
    """Sum the partial counts in ``offers`` and return, per shard, the totals for keys that other shards also count."""
    (keys, offsets), (counts, _) = (
        _unpack_values(offers[name].combine_chunks()) for name in ("keys", "counts")
    )
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_ids, counts).astype(np.uint64)[key_ids]
    shared = np.flatnonzero(totals > counts)
    boundaries = np.searchsorted(shared, offsets)
    columns = {
        "keys": _pack_values(keys[shared], boundaries),
        "counts": _pack_values(totals[shared], boundaries),
    }
    return pa.table({"shard": offers["shard"], **columns}).filter(
        np.diff(boundaries) > 0
    )


def _pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(
        values.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES].ravel(), KEY_BYTES * offsets
    )


def _unpack_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(column)
    return (
        keep_first_bytes(sliding_uint64(data)[:-1:KEY_BYTES], KEY_BYTES),
        offsets // KEY_BYTES,
    )
