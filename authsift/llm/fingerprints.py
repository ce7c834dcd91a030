"""Threshold-scaled document fingerprints, also known as FracMinHash.

A fingerprint keeps every shingle hash that falls into the lowest fixed fraction of the hash range. Unlike a
fixed-size sketch, it grows with the document and samples every document at the same rate. The fingerprint of a union
is therefore the union of the fingerprints, so the containment of a short text in a book or corpus can be estimated.
See Hera et al., "Deriving Confidence Intervals for Mutation Rates ... Using FracMinHash" (2023).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.llm.arrays import (
    run_start_mask,
    flat_code_points,
    ngram_hashes,
    list_array,
)
from authsift.llm.batches import batched_arrow_udf, sanitize_text

HASH_BITS = 48


def fingerprint(column: str = "text", shingle: int = 12, scale: int = 16) -> Column:
    """Return the sorted, distinct ``shingle``-character shingle hashes in the lowest 1/``scale`` of the hash range.

    Short texts may have an empty fingerprint; null and empty texts always do. Each text is sketched in the task that
    reads it, regardless of length, using tens of bytes of memory per character.
    """
    return batched_arrow_udf(partial(_sketch, shingle, scale), "array<bigint>")(
        sanitize_text(column)
    )


def merge(left: Column, right: Column) -> Column:
    """Return the sorted union of two fingerprints."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``, regardless of relative size.

    Like the empty set, an empty fingerprint is contained in every other. Use the size of ``query`` to judge how
    reliable the estimate is.
    """
    return _safe_ratio(_intersection_size(query, reference), F.size(query))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets. Two empty fingerprints have similarity 1."""
    return _safe_ratio(
        _intersection_size(left, right),
        F.size(left) + F.size(right) - _intersection_size(left, right),
    )


def to_hex_string(hashes: Column) -> Column:
    """Format the hashes as a space-separated hexadecimal string."""
    return F.array_join(F.transform(hashes, lambda value: F.hex(value)), " ")


def merge_fingerprint_column(fingerprints: DataFrame) -> DataFrame:
    """Return the union of the ``fingerprint`` column, with one row per ``hash`` so that it scales to any size."""
    return fingerprints.select(F.explode("fingerprint").alias("hash")).distinct()


def containment_in(fingerprints: DataFrame, reference_hashes: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with the ``containment`` of its ``fingerprint`` in ``reference_hashes``.

    ``reference_hashes`` is the output of ``merge_fingerprint_column``. Rows with the same id are aggregated together.
    """
    hashes = fingerprints.select("doc_id", F.explode_outer("fingerprint").alias("hash"))
    joined = hashes.join(
        reference_hashes.select("hash", F.lit(1).alias("found")), "hash", "left"
    )
    return joined.groupBy("doc_id").agg(
        _safe_ratio(F.count("found"), F.count("hash")).alias("containment")
    )


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(1.0))


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right))


def _sketch(shingle: int, scale: int, texts: pa.Array) -> pa.Array:
    code_points, offsets = flat_code_points(texts)
    hashes = (
        ngram_hashes(code_points.astype(np.uint64), shingle)
        >> np.uint64(64 - HASH_BITS)
    ).view(np.int64)
    positions = np.flatnonzero(hashes < (1 << HASH_BITS) // scale)
    row = np.searchsorted(offsets, positions, side="right") - 1
    in_bounds = positions + shingle <= offsets[row + 1]
    row = row[in_bounds]
    hashes = hashes[positions[in_bounds]]

    order = np.argsort(hashes)
    order = order[
        np.argsort(row[order].astype(np.min_scalar_type(len(texts))), kind="stable")
    ]
    order = order[run_start_mask(row[order], hashes[order])]
    return list_array(
        hashes[order], np.searchsorted(row[order], np.arange(len(texts) + 1))
    )
