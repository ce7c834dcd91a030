"""Draw many independent Bernoulli samples from a DataFrame in a single pass.

Instead of running one trial per sample, each row draws a geometrically distributed gap to the next sample that includes
it. The cost per row is one step for each sample that includes it, plus one, regardless of the total number of samples.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The increment and the multipliers of the SplitMix64 generator.
INCREMENT = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB
FRACTION_BITS = 53


def draw_samples(
    df: DataFrame, seed_col: str, probability: Column, num_samples: int, output_col: str
) -> DataFrame:
    """Return each row once per sample that includes it, with the 0-based sample ID in ``output_col``.

    Each sample includes a row with the given ``probability``. Draws are seeded by ``seed_col``, a 64-bit hash, so they
    are deterministic across partitionings and task retries. The first gap is drawn in the JVM, so rows that skip every
    sample (nearly all rows of a large table) are filtered out before the UDF.
    """

    @F.arrow_udf("array<int>")
    def draw_sample_ids(
        seeds: pa.Array, first_ids: pa.Array, scales: pa.Array
    ) -> pa.Array:
        state, sample_ids, scale = (
            seeds.to_numpy().view(np.uint64),
            first_ids.to_numpy(),
            scales.to_numpy(),
        )
        row_ids, assignments = np.arange(len(seeds)), []
        while len(row_ids):
            assignments.append((row_ids, sample_ids))
            state = state + np.uint64(INCREMENT)
            sample_ids = (
                sample_ids + 1 + np.floor(np.log(_to_uniform(state)) * scale[row_ids])
            )
            row_ids, state, sample_ids = (
                values[sample_ids < num_samples]
                for values in (row_ids, state, sample_ids)
            )
        row_ids, sample_ids = map(np.concatenate, zip(*assignments))
        offsets = np.append(0, np.cumsum(np.bincount(row_ids)))
        return pa.ListArray.from_arrays(
            offsets, sample_ids[np.argsort(row_ids, kind="stable")].astype(np.int32)
        )

    gap_scale = F.when(probability >= 1, 0.0).when(
        probability > 0, 1 / F.log1p(-probability)
    )
    first_gap = (
        F.log(
            (F.shiftrightunsigned(seed_col, 64 - FRACTION_BITS) + 1)
            / (1 << FRACTION_BITS)
        )
        * gap_scale
    )
    sampled = df.filter(first_gap < num_samples)
    return sampled.withColumn(
        output_col, F.explode(draw_sample_ids(seed_col, F.floor(first_gap), gap_scale))
    )


def _to_uniform(state: np.ndarray) -> np.ndarray:
    """Map each SplitMix64 state to a uniform value in (0, 1]."""
    bits = (state ^ state >> 30) * np.uint64(FIRST_MULTIPLIER)
    bits = (bits ^ bits >> 27) * np.uint64(SECOND_MULTIPLIER)
    return (((bits ^ bits >> 31) >> 64 - FRACTION_BITS) + 1) / (1 << FRACTION_BITS)
