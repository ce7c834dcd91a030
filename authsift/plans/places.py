"""Geolocation queries for login events."""

from pyspark.sql import DataFrame, SparkSession

from authsift.analytics import geo, travel
from authsift.sources.tables import load_events, load_prefixes


def geo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each distinct source IP."""
    return geo.geolocate_ips(
        load_events(spark, data_dir), load_prefixes(spark, data_dir)
    )


def geo_enrich_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each failed login with its location."""
    return geo.geolocate_failures(
        load_events(spark, data_dir), load_prefixes(spark, data_dir)
    )


def attacker_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map point per IP with failed logins, including its first failed attempt."""
    return geo.map_points(
        load_events(spark, data_dir), load_prefixes(spark, data_dir)
    ).drop("failures")


def failures_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts of failed logins, distinct IPs and distinct accounts by city, region, country and overall."""
    return geo.failures_by_location(
        load_events(spark, data_dir), load_prefixes(spark, data_dir)
    )


def geo_prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which IP prefixes match observed traffic and which are shadowed by an earlier entry."""
    return geo.audit_prefixes(
        load_events(spark, data_dir), load_prefixes(spark, data_dir)
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consecutive logins to an account from locations too far apart for the elapsed time."""
    return travel.detect_impossible_travel(
        load_events(spark, data_dir), load_prefixes(spark, data_dir)
    )


def new_country_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first login from each new country for established accounts."""
    return travel.detect_new_country_logins(
        load_events(spark, data_dir), load_prefixes(spark, data_dir)
    )
