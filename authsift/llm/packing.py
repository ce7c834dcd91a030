"""Best-fit packing of tokenized documents into training sequences, without splitting documents that fit in one.

A sequence holds at most two chunks longer than a third of its capacity, so these large chunks are paired greedily.
The remaining chunks are placed by best-fit decreasing. Chunks of equal length are interchangeable, so the packing
is planned once for the whole corpus from its length histogram, whose size is bounded by the capacity. Each chunk
is then assigned a slot by its rank among chunks of the same length.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authsift.llm.arrays import binary_array, ragged_indices, lengths_to_offsets
from authsift.llm.batches import map_texts, sanitize_text
from authsift.llm.tables import stored
from authsift.llm.tokenizing import ByteBpe
from authsift.session import shuffle_partitions

ID_BYTES = 4


class Slots(NamedTuple):
    """Slots for ``count`` chunks of one length: ``per_sequence`` at ``offset`` in each sequence from ``first`` on."""

    length: int
    count: int
    first: int
    per_sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and bin-pack the token ids into sequences of ``capacity`` tokens.

    Only documents longer than ``capacity`` are split; the first chunk may be shorter and the rest are full. Returns
    one row per chunk: ``doc_id``, chunk index ``piece``, ``start`` within the document, ``length``, ``ids`` as
    little-endian uint32, ``ids_crc32``, ``sequence_id`` and ``offset``. Null text is treated as empty and yields only
    ``end_id``. All rows are packed, including duplicates and rows with a null id. Other columns are ignored, and empty
    input returns no rows. Each text is tokenized in full by the task that reads it, regardless of length.
    """
    split_fn = partial(_split_into_chunks, tokenizer, capacity, end_id)
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text())
    chunks = map_texts(
        texts,
        split_fn,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
    return _assign_slots(
        stored(chunks.withColumn("ids_crc32", F.crc32("ids")), "pieces"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus chunk ``doc_ids`` and ``offsets`` for masking."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        ids,
        F.expr("pieces.doc_id as doc_ids"),
        F.expr("pieces.offset as offsets"),
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Plan slots for ``histogram[length]`` chunks of each length, grouping sequences with the same layout."""
    remaining = +Counter(histogram)
    slots = []
    next_id = 0
    # Maps an amount of free space to the ranges of sequence ids that have it.
    free_lists = defaultdict(list)

    def allocate(sequences: range, space: int, length: int, per_sequence: int) -> int:
        slots.append(
            Slots(
                length,
                len(sequences) * per_sequence,
                sequences.start,
                per_sequence,
                capacity - space,
            )
        )
        remaining[length] -= slots[-1].count
        if not remaining[length]:
            del remaining[length]
        return space - length * per_sequence

    while remaining and 3 * (length := max(remaining)) > capacity:
        candidates = (
            other
            for other in remaining
            if capacity < 3 * other and length + other <= capacity
        )
        paired_length = max(
            (other for other in candidates if remaining[other] > (other == length)),
            default=None,
        )
        pair = Counter([length, paired_length] if paired_length else [length])
        sequences = range(
            next_id,
            next_id := next_id + min(remaining[size] // pair[size] for size in pair),
        )
        space = capacity
        for size, per_sequence in pair.items():
            space = allocate(sequences, space, size, per_sequence)
        free_lists[space].append(sequences)

    while remaining:
        length = max(remaining)
        space = min(
            (space for space in free_lists if space >= length and free_lists[space]),
            default=capacity,
        )
        # Once a sequence receives a chunk, it remains the best fit for this length until it runs out of space.
        per_sequence = min(space // length, remaining[length])
        n_needed = remaining[length] // per_sequence
        sequences = (
            free_lists[space].pop()
            if space < capacity
            else range(next_id, next_id := next_id + n_needed)
        )
        if sequences[n_needed:]:
            free_lists[space].append(sequences[n_needed:])
        free_lists[allocate(sequences[:n_needed], space, length, per_sequence)].append(
            sequences[:n_needed]
        )
    return slots


def _split_into_chunks(
    tokenizer: ByteBpe, capacity: int, end_id: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    documents = [
        ids + end_id.to_bytes(ID_BYTES, "little")
        for ids in tokenizer.encode(batch["text"].to_pylist())
    ]
    token_counts = np.array([len(ids) // ID_BYTES for ids in documents])
    chunk_counts = -(-token_counts // capacity)
    row_idx, chunk_idx = ragged_indices(chunk_counts)
    end = token_counts[row_idx] - capacity * (chunk_counts[row_idx] - 1 - chunk_idx)
    length = np.minimum(end, capacity)
    ids = binary_array(
        np.frombuffer(b"".join(documents), np.uint8),
        ID_BYTES * lengths_to_offsets(length),
    )
    columns = [
        batch["doc_id"].take(row_idx),
        chunk_idx.astype(np.int32),
        end - length,
        length,
        ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _assign_slots(chunks: DataFrame, capacity: int) -> DataFrame:
    # Lengths are skewed towards full chunks, so salt the key before ranking within each length.
    key_cols = ["doc_id", "piece", "ids_crc32"]
    salted = chunks.withColumn(
        "salt",
        F.pmod(F.xxhash64(*key_cols), 4 * shuffle_partitions(chunks.sparkSession)),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    buckets = stored(
        salted.groupBy("length", "salt").count().withColumn("before", rank_offset),
        "lengths",
    )
    slots = plan_slots(dict(buckets.groupBy("length").sum("count").collect()), capacity)

    numbered = salted.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("length", "salt").orderBy(*key_cols)),
    )
    # Sort-merge join: chunks are already sorted by the join keys, and a broadcast would grow with the number of salts.
    ranked = numbered.join(
        buckets.select("length", "salt", "before").hint("merge"), ["length", "salt"]
    )
    slot_table = np.array(sorted(slots), np.int64).reshape(-1, len(Slots._fields))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def find_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        starts = lengths_to_offsets(slot_table[:, 1])
        slot_idx = (
            starts[np.searchsorted(slot_table[:, 0], length.to_numpy())]
            + rank.to_numpy()
        )
        row_idx = np.searchsorted(starts, slot_idx, side="right") - 1
        matched = Slots(*slot_table[row_idx].T)
        sequence_idx, position = np.divmod(
            slot_idx - starts[row_idx], matched.per_sequence
        )
        columns = [
            matched.first + sequence_idx,
            matched.offset + position * matched.length,
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    slot = find_slot("length", F.col("before") + F.col("number") - 1)
    return ranked.withColumn("slot", slot).select(*chunks.columns, "slot.*")
