"""Non-overlapping burst detection: ``threshold`` rows of one key within a time window, each row used at most once.

Whether a row completes a burst depends on every earlier burst of its key, which no window function can
express. Spark therefore partitions the rows into bounded-size blocks in a single shuffle, and each block is
scanned as arrays:

1. A row is a *candidate* if the row ``threshold - 1`` positions before it is within the window.
2. Consecutive candidates form a *run*, in which every ``threshold``-th row completes a burst. Only the
   step between runs is sequential, and a continuous flood of events is a single run regardless of size.

Small keys share blocks. A hot key is split into slices, one block each. The only state carried into a slice
is the number of leading rows *blocked* by the previous burst, which is below ``threshold``. A first pass
builds a table per slice mapping each possible incoming count to the outgoing count, and chaining these
transition tables gives the actual counts.

Input rows must have non-null key columns and a non-null ``event_time``.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from authsift.operators.cells import dense_rows
from authsift.operators.skew import Slices, key_hash
from authsift.session import shuffle_partitions

COPIES_PER_ROW = 100_000
# Whether to prefilter with ``dense_rows``. The extra pass pays off when nearly all failures are isolated typos.
DROP_SPARSE_ROWS = "spark.authsift.dropSparseRows"


class BurstSetting(NamedTuple):
    """Burst parameters. ``window`` is inclusive, in microseconds, and may be an expression over the key columns."""

    threshold: int
    window: int | Column


def find_bursts(
    rows: DataFrame,
    keys: Sequence[str],
    setting: BurstSetting,
    listed: Sequence[str] = (),
    weight: str | None = None,
    with_unspent: bool = False,
) -> DataFrame:
    """Return each burst's keys, ``first_seen``, ``last_seen``, ``listed`` arrays and ``copies`` (its multiplicity).

    ``listed`` names the columns to collect as sorted distinct values over the burst's time range, and
    ``weight`` names a column holding each row's event count. ``with_unspent`` adds a row with zero copies for
    each of a key's trailing events that could still form a burst with later events.
    """
    blocks, plan = _partition_into_blocks(
        rows, keys, [setting], listed, weight, needs_every_row=with_unspent
    )

    def scan_block(block: pa.Table) -> pa.Table:
        timeline = _Timeline(block, keys)
        (scan,) = plan.scans(timeline)
        results = [scan.bursts()]
        if with_unspent and timeline.block_no not in plan.continued:
            results.append(scan.unspent())
        first, last, copies = np.concatenate(results, axis=1)
        return pa.table(
            {
                **timeline.keys_of(last),
                "first_seen": timeline.at[first],
                "last_seen": timeline.at[last],
                **{name: timeline.values_between(name, first, last) for name in listed},
                "copies": copies,
            }
        )

    dtypes = dict(rows.dtypes)
    schema = [f"{name} {dtypes[name]}" for name in keys] + [
        "first_seen bigint",
        "last_seen bigint",
    ]
    schema += [f"{name} array<{dtypes[name]}>" for name in listed] + ["copies bigint"]
    bursts = blocks.applyInArrow(scan_block, ", ".join(schema)).withColumns(
        {name: F.timestamp_micros(name) for name in ("first_seen", "last_seen")}
        | {name: F.sort_array(F.array_distinct(name)) for name in listed}
    )
    return _split_large_bursts(bursts) if plan.has_crowded_instants else bursts


def count_bursts(
    rows: DataFrame, keys: Sequence[str], settings: Sequence[BurstSetting]
) -> DataFrame:
    """Count ``bursts`` per key and ``setting_no``, omitting zero counts. All settings share one shuffle."""
    blocks, plan = _partition_into_blocks(rows, keys, settings)

    def count_block(block: pa.Table) -> pa.Table:
        timeline, counts = _Timeline(block, keys), []
        for setting_no, scan in enumerate(plan.scans(timeline)):
            _, last, copies = scan.bursts()
            offsets = _changes(timeline.key_no[last])
            columns = {
                "setting_no": np.full(len(offsets), setting_no, np.int32),
                "n": np.add.reduceat(copies, offsets),
            }
            counts.append(pa.table(timeline.keys_of(last[offsets]) | columns))
        return pa.concat_tables(counts)

    block_counts = blocks.applyInArrow(
        count_block, f"{rows.select(*keys).schema.toDDL()}, setting_no int, n bigint"
    )
    return block_counts.groupBy(*keys, "setting_no").agg(F.sum("n").alias("bursts"))


def expand_copies(bursts: DataFrame) -> DataFrame:
    return bursts.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies"
    )


def _split_large_bursts(bursts: DataFrame) -> DataFrame:
    """Split bursts with a large ``copies`` count into several rows, so that they are expanded in parallel."""
    return (
        bursts.withColumn(
            "done",
            F.expr(f"explode(sequence(0, greatest(copies - 1, 0), {COPIES_PER_ROW}))"),
        )
        .withColumn("copies", F.expr(f"least(copies - done, {COPIES_PER_ROW})"))
        .repartition(shuffle_partitions(bursts.sparkSession), *bursts.columns, "done")
        .drop("done")
    )


class _BurstPlan(NamedTuple):
    """Scan settings and slice state sent to each task.

    A setting's window is a number or the name of a block column. ``continued`` holds every slice
    except the last of each key, and ``blocked`` is keyed by slice and setting.
    """

    settings: list[tuple[int, int | str]]
    continued: set[int]
    blocked: dict[tuple[int, int], int]
    has_crowded_instants: bool

    def scans(self, timeline: "_Timeline") -> Iterator["_Scan"]:
        for setting_no, (threshold, window) in enumerate(self.settings):
            yield _Scan(
                timeline,
                threshold,
                window,
                self.blocked.get((timeline.block_no, setting_no), 0),
            )


def _partition_into_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    settings: Sequence[BurstSetting],
    listed: Sequence[str] = (),
    weight: str | None = None,
    needs_every_row: bool = False,
) -> tuple[GroupedData, _BurstPlan]:
    if min(setting.threshold for setting in settings) < 1:
        raise ValueError("A threshold must be at least 1.")
    event_count = F.col(weight) if weight else F.lit(1)
    rows = rows.select(
        *keys,
        *listed,
        F.unix_micros("event_time").alias("at"),
        event_count.alias("events"),
    )
    if (
        rows.sparkSession.conf.get(DROP_SPARSE_ROWS, "false").lower() == "true"
        and not needs_every_row
    ):
        max_window = F.greatest(
            F.lit(0), *(F.lit(setting.window) for setting in settings)
        )
        rows = dense_rows(
            rows, keys, min(setting.threshold for setting in settings), max_window
        )
    slices = Slices.of(
        rows, keys, ["at"], lead_in=max(setting.threshold for setting in settings) - 1
    )
    if slices.has_heavy_points:
        rows = rows.groupBy(*keys, *listed, "at").agg(F.sum("events").alias("events"))

    resolved_settings = []
    for setting_no, (threshold, window) in enumerate(settings):
        if isinstance(window, Column):
            rows = rows.withColumn(f"window_{setting_no}", window)
            window = f"window_{setting_no}"
        resolved_settings.append((threshold, window))
    continued = set(filter(slices.continues, range(len(slices.starts))))
    plan = _BurstPlan(resolved_settings, continued, {}, slices.has_heavy_points)
    if slices.starts:
        hot_key_rows = slices.assign_with_lead_in(
            rows.filter(slices.is_heavy())
        ).withColumnRenamed("slice", "block_no")
        plan = plan._replace(
            blocked=_compute_slice_carryover(hot_key_rows.drop(*keys, *listed), plan)
        )

    block_no = F.when(F.col("slice") > 0, F.col("slice")).otherwise(
        -F.pmod(key_hash(keys), F.lit(slices.shares))
    )
    return (
        slices.assign_with_lead_in(rows)
        .withColumn("block_no", block_no)
        .drop("slice")
        .groupBy("block_no"),
        plan,
    )


def _compute_slice_carryover(
    hot_key_rows: DataFrame, plan: _BurstPlan
) -> dict[tuple[int, int], int]:
    """Return the number of blocked leading rows for each slice and setting."""

    def build_transitions(block: pa.Table) -> pa.Table:
        timeline = _Timeline(block, [])
        return pa.table(
            {
                "slice_no": [timeline.block_no],
                "tables": [[scan.hands_on() for scan in plan.scans(timeline)]],
            }
        )

    transitions = hot_key_rows.groupBy("block_no").applyInArrow(
        build_transitions, "slice_no bigint, tables array<array<bigint>>"
    )
    blocked = {}
    for slice_no, tables in sorted(transitions.collect()):
        if slice_no in plan.continued:
            for setting_no, carryover in enumerate(tables):
                blocked[slice_no + 1, setting_no] = carryover[
                    blocked.get((slice_no, setting_no), 0)
                ]
    return blocked


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal rows."""
    differs = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.append(len(columns[0]) > 0, differs))


def _concat_ranges(
    starts: np.ndarray, lengths: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate the arithmetic sequences defined by ``starts``, ``lengths`` and ``step``."""
    return (
        np.repeat(starts - (np.cumsum(lengths) - lengths) * step, lengths)
        + np.arange(lengths.sum()) * step
    )


class _Timeline:
    """A block aggregated into *instants*, one per distinct key and timestamp, sorted in that order.

    Each instant has a ``key_no``, a timestamp ``at`` and an ``events`` count.
    """

    def __init__(self, block: pa.Table, keys: Sequence[str]):
        self._block = block.combine_chunks()
        self._keys = keys
        self.block_no = block["block_no"][0].as_py()
        key_no = np.zeros(len(block), np.int64)
        timestamps = self._block["at"].to_numpy()
        for name in keys:
            encoded = self._block[name].chunk(0).dictionary_encode()
            key_no = key_no * len(encoded.dictionary) + encoded.indices.to_numpy()
        self._order = np.lexsort((timestamps, key_no))
        offsets = _changes(key_no[self._order], timestamps[self._order])
        self._bounds, self._row = np.append(offsets, len(block)), self._order[offsets]
        self.key_no, self.at = key_no[self._row], timestamps[self._row]
        self.events = np.add.reduceat(
            self._block["events"].to_numpy()[self._order], offsets, dtype=np.int64
        )

    def column(self, name: str) -> np.ndarray:
        return self._block[name].to_numpy()[self._row]

    def keys_of(self, instants: np.ndarray) -> dict[str, pa.ChunkedArray]:
        return {
            name: self._block[name].take(self._row[instants]) for name in self._keys
        }

    def values_between(
        self, name: str, first: np.ndarray, last: np.ndarray
    ) -> pa.ListArray:
        lengths = self._bounds[last + 1] - self._bounds[first]
        values = (
            self._block[name]
            .chunk(0)
            .take(self._order[_concat_ranges(self._bounds[first], lengths)])
        )
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


class _Scan:
    """A burst scan of one timeline with one setting. Results have three rows: first instant, last instant, copies.

    After its first ``threshold`` events, an instant yields one more burst per ``threshold`` events without
    changing the scan state. These surplus bursts are only counted; each remaining event gets its own position.
    """

    def __init__(
        self, timeline: _Timeline, threshold: int, window: int | str, blocked: int
    ):
        self._threshold = threshold
        is_lead_in = timeline.column("is_lead_in")
        surplus = np.maximum(timeline.events // threshold - 1, 0)
        remaining_events = timeline.events - surplus * threshold
        self._surplus = np.where(is_lead_in, 0, surplus)
        self._instant = np.repeat(np.arange(len(remaining_events)), remaining_events)
        self._key_no = timeline.key_no[self._instant]
        self._first_own = int(remaining_events[is_lead_in].sum())
        self._ready = self._first_own + blocked

        last = self._instant[threshold - 1 :]
        first = self._instant[: len(last)]
        max_span = timeline.column(window)[last] if isinstance(window, str) else window
        is_candidate = (timeline.key_no[first] == timeline.key_no[last]) & ~is_lead_in[
            last
        ]
        is_candidate &= timeline.at[last] - timeline.at[first] <= max_span
        self._runs = (
            np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
            + threshold
            - 1
        ).reshape(-1, 2)

    def bursts(self) -> np.ndarray:
        ends = self._completing_places()
        hot_instants = np.flatnonzero(self._surplus)
        single_bursts = [
            self._instant[ends - self._threshold + 1],
            self._instant[ends],
            np.ones_like(ends),
        ]
        return np.concatenate(
            [single_bursts, [hot_instants, hot_instants, self._surplus[hot_instants]]],
            axis=1,
        )

    def unspent(self) -> np.ndarray:
        starts = _changes(self._key_no)
        ends = np.append(starts[1:], len(self._key_no))
        burst_ends = np.append(self._ready - self._threshold, self._completing_places())
        starts = np.maximum.reduce(
            [
                starts,
                ends - self._threshold + 1,
                burst_ends[np.searchsorted(burst_ends, ends) - 1] + 1,
            ]
        )
        instants = self._instant[_concat_ranges(starts, ends - starts)]
        return np.stack([instants, instants, np.zeros_like(instants)])

    def hands_on(self) -> list[int]:
        """Return the next slice's blocked row count for each possible blocked row count in this slice."""
        next_positions = (
            self._fold(self._first_own + blocked)[1]
            for blocked in range(self._threshold)
        )
        return [max(position - len(self._instant), 0) for position in next_positions]

    def _completing_places(self) -> np.ndarray:
        starts = np.array(self._fold(self._ready)[0], np.int64)
        return _concat_ranges(
            starts, -((starts - self._runs[:, 1]) // self._threshold), self._threshold
        )

    def _fold(self, next_eligible: int) -> tuple[list[int], int]:
        """Return the first position eligible to complete a burst for each run, and after the last run."""
        starts = []
        for run_start, run_end in self._runs.tolist():
            starts.append(max(run_start, next_eligible))
            next_eligible = run_end + (starts[-1] - run_end) % self._threshold
        return starts, next_eligible
