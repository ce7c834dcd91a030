"""Persist alerts and recompute them incrementally for late-arriving failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.analytics.alerts import (
    ALERT_ORDER,
    ALERT_SCHEMA,
    DEFAULT_RULES,
    AlertRules,
    bursts_to_alerts,
    detect_bruteforce,
    failures_by_flag,
    find_bursts_by_rule,
)
from authsift.events import FLAG_KEY
from authsift.operators.skew import lookup_join
from authsift.operators.stacking import union
from authsift.session import materialize
from authsift.sources.storage import VersionedTable


class AlertStore:
    def __init__(
        self, spark: SparkSession, path: str, rules: AlertRules = DEFAULT_RULES
    ):
        self._table = VersionedTable(spark, path, ALERT_SCHEMA)
        self._rules = rules

    def alerts(self) -> DataFrame:
        return self._table.read()

    def build(self, events: DataFrame) -> None:
        """Overwrite the stored alerts with those detected in ``events``."""
        self._table.write(detect_bruteforce(events, self._rules))

    def repair(self, events: DataFrame, late: DataFrame) -> DataFrame:
        """Recompute alerts from all ``events`` for keys with a failure in ``late``, leaving other alerts unchanged.

        A single late-arriving failure can shift every subsequent alert for its key. Returns the added and
        removed alerts, with their ``alerts_before`` and ``alerts_after`` counts.
        """
        affected_keys = materialize(
            failures_by_flag(late, self._rules).select(FLAG_KEY).distinct()
        )
        failures = failures_by_flag(events, self._rules).select(
            *FLAG_KEY, "counterpart", "event_time"
        )
        failures = materialize(
            lookup_join(failures, affected_keys, FLAG_KEY, "left_semi")
        )
        recomputed = bursts_to_alerts(
            find_bursts_by_rule(failures, self._rules), self._rules
        )
        previous_alerts = self.alerts()
        updated_alerts = self._table.write(
            union(
                [
                    lookup_join(previous_alerts, affected_keys, FLAG_KEY, "left_anti"),
                    recomputed,
                ]
            )
        )
        return (
            union(
                [
                    previous_alerts.withColumn("was", F.lit(1)),
                    updated_alerts.withColumn("is", F.lit(1)),
                ]
            )
            .groupBy(ALERT_ORDER)
            .agg(
                F.count("was").alias("alerts_before"),
                F.count("is").alias("alerts_after"),
            )
            .filter(F.col("alerts_before") != F.col("alerts_after"))
        )
