"""Relationships between attackers and targets: shared wordlists, campaigns, lateral movement and clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.analytics.alerts import IP_RULE, Rule, alert_spans
from authsift.analytics.features import IP_FEATURES, ip_features
from authsift.events import filter_attributable, failures, timestamped_successes
from authsift.operators.graphs import connected_components, earliest_arrival_times
from authsift.operators.kmeans import cluster
from authsift.operators.set_similarity import find_similar_sets
from authsift.operators.skew import lookup_join
from authsift.session import materialize


def find_similar_attackers(
    events: DataFrame, min_similarity: float = 0.7, min_users: int = 10
) -> DataFrame:
    """Find all pairs of IPs with failures on similar sets of accounts, using exact Jaccard similarity."""
    attempts = filter_attributable(failures(events)).select(
        F.col("ip").alias("owner"), F.col("username").alias("item")
    )
    return find_similar_sets(attempts, min_similarity, min_users).toDF(
        "ip_a", "ip_b", "shared_users", "similarity"
    )


def find_campaigns(events: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find connected components of IPs and accounts linked by repeated failures, labelled by their smallest IP."""
    edges = (
        filter_attributable(failures(events))
        .groupBy(_node_id("ip").alias("a"), _node_id("username").alias("b"))
        .count()
    )
    edges = materialize(edges.filter(F.col("count") >= min_failures))
    components = connected_components(edges.select("a", "b"))
    per_ip = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("count").alias("failures")
    )
    is_ip = F.col("node_type") == "ip"
    totals = (
        _split_node_id(components.join(per_ip, "node", "left"))
        .groupBy("component")
        .agg(
            F.min(F.when(is_ip, F.col("node_value"))).alias("campaign"),
            F.count_if(is_ip).alias("campaign_ips"),
            F.count_if(~is_ip).alias("campaign_users"),
            F.sum("failures").alias("campaign_failures"),
        )
    )
    return _split_node_id(
        lookup_join(components, materialize(totals), ["component"]).drop("component")
    )


def trace_lateral_movement(events: DataFrame, rule: Rule = IP_RULE) -> DataFrame:
    """Find all IPs and accounts reachable from an IP after its first alert, via time-ordered successful logins."""
    alerts_by_ip = alert_spans(events, (rule,)).groupBy(
        _node_id("ip", "flag_value").alias("node")
    )
    seeds = materialize(
        alerts_by_ip.agg(F.unix_micros(F.min("last_seen")).alias("since"))
    )
    edges = filter_attributable(timestamped_successes(events)).select(
        _node_id("ip").alias("a"),
        _node_id("username").alias("b"),
        F.unix_micros("event_time").alias("at"),
    )
    reachable = earliest_arrival_times(edges, seeds).join(
        seeds.toDF("node", "alerted_at"), "node", "left"
    )
    return _split_node_id(
        reachable.select(
            "node",
            F.timestamp_micros("since").alias("exposed_at"),
            F.col("alerted_at").isNotNull().alias("alerted"),
        )
    )


def cluster_attackers(events: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster IPs with failed logins using k-means on log-transformed features."""
    return cluster(
        ip_features(events), "ip", [F.log1p(name) for name in IP_FEATURES], num_clusters
    )


def _node_id(node_type: str, column: str | None = None) -> Column:
    return F.concat(F.lit(f"{node_type}:"), column or node_type)


def _split_node_id(df: DataFrame) -> DataFrame:
    parts = F.split("node", ":", 2)
    return df.select(
        parts[0].alias("node_type"), parts[1].alias("node_value"), "*"
    ).drop("node")
