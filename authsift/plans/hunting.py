"""Threat hunting queries for attacks the two alert rules miss and for relationships between attackers."""

from pyspark.sql import DataFrame, SparkSession

from authsift.analytics import attack_patterns, relations
from authsift.sources.tables import load_events, load_prefixes


def password_spray_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs that target many accounts in a day, averaging at most two attempts per account."""
    return attack_patterns.detect_password_sprays(load_events(spark, data_dir))


def distributed_account_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts attacked from five or more IPs within ten minutes."""
    return attack_patterns.detect_distributed_attacks(load_events(spark, data_dir))


def slow_bruteforce_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs that brute-force logins over several days, too slowly to trigger the IP rule."""
    return attack_patterns.detect_low_and_slow_ips(load_events(spark, data_dir))


def failure_streaks_before_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful logins that follow five or more consecutive failures on the same account."""
    return attack_patterns.detect_failure_streaks(load_events(spark, data_dir))


def attack_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each IP's full history of failed logins using a ten-minute inactivity gap."""
    return attack_patterns.attack_sessions(load_events(spark, data_dir))


def lockout_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account lockout with the timestamp and IP of the preceding failed login."""
    return attack_patterns.lockout_causes(load_events(spark, data_dir))


def ip_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one risk profile row per IP with failed logins, for triage."""
    return attack_patterns.build_risk_profiles(
        load_events(spark, data_dir), load_prefixes(spark, data_dir)
    )


def similar_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of IPs that target nearly the same set of accounts."""
    return relations.find_similar_attackers(load_events(spark, data_dir))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs and accounts into campaigns: connected components linked by repeated failed logins."""
    return relations.find_campaigns(load_events(spark, data_dir))


def compromise_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace possible lateral movement from IPs that triggered an alert."""
    return relations.trace_lateral_movement(load_events(spark, data_dir))


def attacker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs with failed logins into five clusters by behaviour."""
    return relations.cluster_attackers(load_events(spark, data_dir))
