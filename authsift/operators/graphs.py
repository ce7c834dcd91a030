"""Connected components and time-respecting reachability.

Both work block by block: a task follows chains as far as its own bounded block of edges allows, and a
shuffle joins the blocks' findings. That takes far fewer passes than one hop per shuffle, and a hub's
edges may lie in any number of blocks. Each pass ends in a checkpoint.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authsift.operators.skew import lookup_join
from authsift.operators.stacking import union
from authsift.session import materialize
from authsift.sources.storage import write_scratch_table

EDGES_PER_BLOCK = 1_000_000
UNREACHED_TIME = np.iinfo(np.int64).max
# Most searches end within so many passes, and shortcuts would only cost them time.
PLAIN_PASSES = 3


def connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Each ``node`` of the edges ``a``, ``b`` with its ``component``, named after one of its nodes.

    A pass shrinks each block's components into their nodes of lowest random priority. With a node's
    edges kept together, a constant share of the nodes is expected to vanish in every pass.
    """
    layers = []
    node_type = edges.schema["a"].dataType.simpleString()
    while (size := 2 * edges.count()) or not layers:
        # Chains end at the border of a task, so a small graph takes few tasks whatever the shuffle partitions are.
        tasks = size // block_size + 1
        both_ways = edges.select(
            F.inline(
                F.array(
                    F.struct("a", "b"), F.struct(edges.b.alias("a"), edges.a.alias("b"))
                )
            )
        )
        ranked = both_ways.withColumns(
            {f"{end}_rank": F.xxhash64(F.lit(len(layers)), end) for end in "ab"}
        )
        in_order = (
            ranked.repartitionByRange("a", "b")
            .coalesce(tasks)
            .sortWithinPartitions("a", "b")
        )
        roots = in_order.mapInArrow(
            partial(_find_block_roots, block_size),
            f"node {node_type}, root {node_type}",
        )
        roots = roots.withColumn("task", F.pmod(F.hash("node"), tasks)).repartitionById(
            tasks, F.col("task")
        )
        # This window sees one row per block that the node lies in.
        parents = roots.withColumn(
            "parent", F.min("root").over(Window.partitionBy("task", "node"))
        )
        layer = materialize(parents.distinct().drop("task"))
        is_chosen = F.col("root") == F.col("parent")
        layers.append(layer.filter(is_chosen).select("node", "parent"))
        edges = (
            layer.filter(~is_chosen)
            .select(F.col("root").alias("a"), F.col("parent").alias("b"))
            .distinct()
        )

    components = layers.pop().toDF("node", "component")
    for layer in reversed(layers):
        joined = lookup_join(
            layer, components.toDF("parent", "component"), ["parent"], "left"
        )
        components = materialize(
            joined.select("node", F.coalesce("component", "parent").alias("component"))
        )
    return components


def earliest_arrival_times(
    contacts: DataFrame, seeds: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Each ``node`` that can be reached from the seeds (``node``, ``since``), and ``since`` when.

    A contact ``a``, ``b`` at the time ``at`` reaches either node if the other is reached by then. Each pass
    joins only the nodes that improved, and drops the contacts that can no longer reach anything: those whose
    ends were both reached before them, and those before every improvement.

    A search that goes on also follows one shortcut per node, which spans twice as many contacts in every pass. So a
    chain of first contacts takes passes in the logarithm of its length, however many blocks it crosses. Any other
    chain still advances by a block in each pass at least. Shortcuts never change the result.
    """
    contacts = materialize(contacts.distinct().repartitionByRange("at", "a", "b"))
    contacts = contacts.withColumns(
        {"a_since": F.lit(UNREACHED_TIME), "b_since": F.lit(UNREACHED_TIME)}
    )
    improvements = [_store_nodes(seeds.select("node", "since"))]
    shortcuts = None
    while (soonest := improvements[-1].agg(F.min("since")).first()[0]) is not None:
        for end in "ab":
            contacts = lookup_join(
                contacts, improvements[-1].toDF(end, f"{end}_sooner"), [end], "left"
            )
        updated = {
            f"{end}_since": F.coalesce(f"{end}_sooner", f"{end}_since") for end in "ab"
        }
        contacts = contacts.withColumns(
            updated | {"is_touched": F.coalesce("a_sooner", "b_sooner").isNotNull()}
        )
        still_useful = contacts.filter(
            (F.col("at") >= soonest) & (F.col("at") < F.greatest("a_since", "b_since"))
        )
        contacts = materialize(still_useful.drop("a_sooner", "b_sooner"))
        found = contacts.mapInArrow(
            partial(_find_block_arrivals, block_size), "node string, since bigint"
        )
        if len(improvements) > PLAIN_PASSES:
            shortcuts = _store_nodes(
                _build_shortcuts(contacts) if shortcuts is None else _doubled(shortcuts)
            )
            leaps = materialize(
                _apply_shortcuts(
                    shortcuts, materialize(_merge_earliest_arrivals(improvements))
                )
            )
            # Shortcuts that have outgrown their chains start anew, from the contacts that are left.
            found = union([found, leaps])
            shortcuts = None if leaps.isEmpty() else shortcuts
        improvements.append(_store_nodes(_merge_earliest_arrivals([found])))
    return _merge_earliest_arrivals(improvements)


def _store_nodes(nodes: DataFrame) -> DataFrame:
    """A table has its true size. A checkpoint keeps the estimate, whose digits would multiply in each pass's joins."""
    return write_scratch_table(nodes, "reach")


def _merge_earliest_arrivals(findings: list[DataFrame]) -> DataFrame:
    return union(findings).groupBy("node").agg(F.min("since").alias("since"))


def _build_shortcuts(contacts: DataFrame) -> DataFrame:
    """Each node's first useful contact as a shortcut: if ``origin`` is reached ``by`` then, so is ``node`` ``at``.

    An origin that is unreached and has no other partner, such as a user's own desk, has nothing to pass on.
    """
    arcs = contacts.selectExpr(
        "at",
        "stack(2, a, b, a_since, b_since, b, a, b_since, a_since) AS (origin, node, origin_since, since)",
    )
    can_pass_on = (F.min("origin_since") < UNREACHED_TIME) | (
        F.min(F.xxhash64("node")) < F.max(F.xxhash64("node"))
    )
    relays = (
        arcs.groupBy("origin")
        .agg(can_pass_on.alias("can_pass_on"))
        .filter("can_pass_on")
    )
    useful = lookup_join(
        arcs.filter(F.col("at") < F.col("since")),
        materialize(relays),
        ["origin"],
        "inner",
    )
    firsts = useful.groupBy("node").agg(F.min(F.struct("at", "origin")).alias("first"))
    return firsts.select(
        "node", "first.origin", F.col("first.at").alias("by"), "first.at"
    )


def _doubled(shortcuts: DataFrame) -> DataFrame:
    """Each shortcut extended backwards by that of its origin, if this arrives in time."""
    joined = lookup_join(
        shortcuts,
        shortcuts.toDF("origin", "further", "further_by", "arrival"),
        ["origin"],
        "left",
    )
    return joined.selectExpr(
        "node",
        "if(arrival <= `by`, further, origin) AS origin",
        "if(arrival <= `by`, further_by, `by`) AS `by`",
        "at",
    )


def _apply_shortcuts(shortcuts: DataFrame, reached: DataFrame) -> DataFrame:
    """The nodes that a shortcut reaches sooner than is known."""
    usable = lookup_join(
        shortcuts, reached.toDF("origin", "origin_since"), ["origin"], "inner"
    )
    usable = usable.filter(F.col("origin_since") <= F.col("by"))
    sooner = lookup_join(usable, reached, ["node"], "left").filter(
        F.col("at") < F.coalesce("since", F.lit(UNREACHED_TIME))
    )
    return sooner.select("node", F.col("at").alias("since"))


def _iter_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        pending = table if pending is None else pa.concat_tables([pending, table])
        while len(pending) >= size:
            yield pending[:size]
            pending = pending[size:]
    if pending:
        yield pending


def _concat_endpoints(block: pa.Table, suffix: str = "") -> pa.Array:
    return pa.concat_arrays([*block[f"a{suffix}"].chunks, *block[f"b{suffix}"].chunks])


def _index_nodes(
    block: pa.Table, attribute: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The block's nodes, their ``attribute``, and the node numbers of all ``a`` ends followed by all ``b`` ends."""
    encoded = _concat_endpoints(block).dictionary_encode()
    ends = encoded.indices.to_numpy()
    values = np.empty(len(encoded.dictionary), np.int64)
    values[ends] = _concat_endpoints(block, f"_{attribute}").to_numpy()
    return encoded.dictionary, values, ends


def _find_block_roots(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches, block_size):
        nodes, ranks, ends = _index_nodes(block, "rank")
        by_rank = np.argsort(ranks)
        a, b = np.split(np.argsort(by_rank)[ends], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes.take(by_rank), "root": nodes.take(by_rank[root])}
        )


def _find_block_arrivals(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches, block_size):
        if not block["is_touched"].to_numpy().any():
            continue
        nodes, known, source = _index_nodes(block, "since")
        target = np.roll(source, len(block))
        at = np.tile(block["at"].to_numpy(), 2)
        since = known.copy()
        while (passes := since[source] <= at).any():
            np.minimum.at(since, target[passes], at[passes])
            is_open = at < since[target]
            source = source[is_open]
            target = target[is_open]
            at = at[is_open]
        sooner = since < known
        yield pa.record_batch({"node": nodes.filter(sooner), "since": since[sooner]})
