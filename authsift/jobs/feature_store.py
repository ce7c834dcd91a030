"""The per-IP feature table, updated incrementally from daily loads."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authsift.analytics.features import IP_FEATURES, failure_rate
from authsift.events import timestamped_failures
from authsift.functions.times import utc_day
from authsift.operators.skew import lookup_join
from authsift.operators.stacking import union
from authsift.session import materialize
from authsift.sources.storage import UpsertTable, read_table, overwrite_partitions

logger = logging.getLogger(__name__)

PAIR_KEY = ["ip", "username"]
PAIR_SCHEMA = "ip string, username string, load date"
TABLE_SCHEMA = (
    "ip string, total_failures bigint, distinct_user_count bigint, first_seen timestamp, last_seen timestamp, "
    "last_load date, applied map<date, bigint>"
)
MERGE_AGGREGATES = {
    "total_failures": F.sum,
    "distinct_user_count": F.sum,
    "first_seen": F.min,
    "last_seen": F.max,
    "last_load": F.max,
}


class FeatureStore:
    """Exact cumulative features, maintained without reprocessing earlier loads.

    A load is one full UTC day of events by ``received_at``. It upserts one row per IP in the load. A side
    table of (IP, username) pairs ensures each username is counted only once per IP. A checkpoint row with
    a null IP records the ``applied`` loads and their failure counts. The feature rows and checkpoint are
    committed in a single write, so an interrupted job neither loses nor double-counts data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._pairs_path = f"{path}/pairs"
        self._table = UpsertTable(spark, f"{path}/features", TABLE_SCHEMA, key="ip")

    def apply(self, events: DataFrame) -> list[date]:
        """Merge the pending loads in ``events``, oldest first.

        Loads that were already applied are skipped. Logs and returns the dates of those with late-arriving failures.
        """
        table = self._table.read()
        applied = next(
            (row.applied for row in table.filter(F.col("ip").isNull()).collect()), {}
        )
        pairs = materialize(_pairs_by_load(events))
        failure_counts = dict(pairs.groupBy("load").sum("total_failures").collect())
        if stale_loads := sorted(
            load
            for load, count in failure_counts.items()
            if count > applied.get(load, count)
        ):
            logger.warning(
                "These loads have failures that came after they were applied: %s",
                list(map(str, stale_loads)),
            )

        if pending_loads := sorted(failure_counts.keys() - applied.keys()):
            pairs = self._mark_new_pairs(
                pairs.filter(F.col("load").isin(pending_loads)), list(applied)
            )
            updates = materialize(_cumulative_features_by_load(pairs, table))
            for load in pending_loads:
                applied[load] = failure_counts[load]
                applied_map = F.map_from_arrays(
                    F.lit(list(applied)),
                    F.lit(list(applied.values())).cast("array<bigint>"),
                )
                checkpoint = self._spark.range(1, numPartitions=1).select(
                    applied_map.alias("applied")
                )
                self._table.upsert(
                    union(
                        [updates.filter(F.col("load") == load).drop("load"), checkpoint]
                    ),
                    len(applied) - 1,
                )
        return stale_loads

    def features(self) -> DataFrame:
        rate = failure_rate(
            F.col("total_failures"), F.col("first_seen"), F.col("last_seen")
        )
        ip_features = (
            self._table.read()
            .filter(F.col("ip").isNotNull())
            .withColumn("failures_per_min", rate)
        )
        return ip_features.select(
            "ip", *IP_FEATURES, "first_seen", "last_seen", "last_load"
        )

    def _mark_new_pairs(
        self, pending_pairs: DataFrame, applied_loads: list[date]
    ) -> DataFrame:
        """Set ``distinct_user_count`` to 1 in the load where a pair first appears, else 0, and store the new pairs."""
        history = read_table(self._spark, self._pairs_path, PAIR_SCHEMA).filter(
            F.col("load").isin(applied_loads)
        )
        existing_pairs = lookup_join(
            history.select(PAIR_KEY), pending_pairs.select(PAIR_KEY), PAIR_KEY, "semi"
        )
        # Each window partition has one row per load, preceded by a row with a null load if the pair already exists.
        is_new = F.row_number().over(Window.partitionBy(PAIR_KEY).orderBy("load")) == 1
        marked = union([pending_pairs, existing_pairs]).withColumn(
            "distinct_user_count", is_new.cast("long")
        )
        marked = materialize(marked.filter(F.col("load").isNotNull()))
        overwrite_partitions(
            marked.filter("distinct_user_count = 1").select(*PAIR_KEY, "load"),
            self._pairs_path,
            "load",
        )
        return marked


def _pairs_by_load(events: DataFrame) -> DataFrame:
    return (
        timestamped_failures(events)
        .groupBy(*PAIR_KEY, utc_day("received_at").alias("load"))
        .agg(
            F.count("*").alias("total_failures"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def _cumulative_features_by_load(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Return the cumulative features of each load's IPs as of that load."""
    aggregates = [agg(name).alias(name) for name, agg in MERGE_AGGREGATES.items()]
    changes = (
        pairs.withColumn("last_load", F.col("load"))
        .groupBy("ip", "load")
        .agg(*aggregates)
    )
    stored = lookup_join(table.drop("applied"), changes.select("ip"), ["ip"], "semi")
    window = Window.partitionBy("ip").orderBy("load")
    return union([stored, changes]).withColumns(
        {name: agg(name).over(window) for name, agg in MERGE_AGGREGATES.items()}
    )
