"""Distributed prefix scan over an ordered sequence, for merge functions that are associative but not commutative.

For example, a parser's state at any offset in a file is a merge of everything before it. The up-sweep merges adjacent
summaries level by level into a tree; the down-sweep then propagates each node's exclusive prefix to its children. Group
size is bounded by the fan-in at any sequence length. See Blelloch, "Prefix Sums and Their Applications" (1990).
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.sources.storage import write_scratch_table

FAN_IN = "spark.authsift.scanFanIn"
DEFAULT_FAN_IN = 256


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    merge: Callable[[Any, Any], Any],
    initial: Any,
) -> DataFrame:
    """Return ``keys``, ``order_col`` and ``summary`` with exclusive (``before``) and inclusive (``after``) prefixes.

    Each key's scan starts from ``initial`` and is ordered by ``order_col``: distinct integers, which may have gaps.
    ``merge`` receives summaries as Python values (structs as dicts) and must return a value of the same Spark type.
    """
    fan_in = int(df.sparkSession.conf.get(FAN_IN, str(DEFAULT_FAN_IN)))
    if fan_in < 2:
        raise ValueError(f"{FAN_IN} must be at least 2.")
    leaves = write_scratch_table(
        df.select(*keys, F.col(order_col).cast("bigint").alias("node"), "summary"),
        "summaries",
    )
    min_node, max_node = (
        bound or 0 for bound in leaves.agg(F.min("node"), F.max("node")).first()
    )
    node_schema = leaves.schema.toDDL()
    summary_type = leaves.schema["summary"].dataType.simpleString()
    parent = F.expr(f"node div {fan_in}")

    def merge_children(children: pa.Table) -> pa.Table:
        summaries = children.sort_by("node")["summary"]
        merged = pa.array(
            [reduce(merge, (summary.as_py() for summary in summaries))], summaries.type
        )
        return pa.table(
            [*children[:1].select([*keys, "parent"]).columns, merged],
            [*keys, "node", "summary"],
        )

    def propagate_prefix(group: pa.Table) -> pa.Table:
        """Scan a parent's children. The parent's exclusive prefix is passed as the summary of sentinel node -1."""
        children = group.sort_by("node").drop_columns("parent")
        prefix = initial
        if children["node"][0].as_py() < 0:
            children, prefix = children[1:], children["summary"][0].as_py()
        summaries = children["summary"]
        prefixes = pa.array(
            accumulate((value.as_py() for value in summaries), merge, initial=prefix),
            summaries.type,
        )
        return children.append_column("before", prefixes[:-1]).append_column(
            "after", prefixes[1:]
        )

    def scan_level(nodes: DataFrame, last_node: int) -> DataFrame:
        grouped = nodes.withColumn("parent", parent)
        if last_node >= fan_in:
            parents = grouped.groupBy(*keys, "parent").applyInArrow(
                merge_children, node_schema
            )
            scanned = scan_level(
                write_scratch_table(parents, "summaries"), last_node // fan_in
            )
            grouped = grouped.union(scanned.select(*keys, F.lit(-1), "before", "node"))
        schema = f"{node_schema}, before {summary_type}, after {summary_type}"
        return grouped.groupBy(*keys, "parent").applyInArrow(propagate_prefix, schema)

    scanned = scan_level(
        leaves.withColumn("node", F.col("node") - min_node), max_node - min_node
    )
    return scanned.select(
        *keys, (F.col("node") + min_node).alias(order_col), "summary", "before", "after"
    )
