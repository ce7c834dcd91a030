"""Detect successful logins from locations that are inconsistent with the account's history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authsift.analytics.geo import locate
from authsift.events import filter_attributable, timestamped_successes
from authsift.functions.times import SECOND, elapsed_micros, to_micros
from authsift.operators.running import with_previous
from authsift.operators.skew import Slices
from authsift.session import materialize

EARTH_RADIUS_KM = 6371.0


def detect_impossible_travel(
    events: DataFrame, prefixes: DataFrame, min_km: float = 500, max_kmh: float = 1000
) -> DataFrame:
    """Find an account's consecutive geolocated logins over ``min_km`` apart that imply a speed above ``max_kmh``."""
    event_micros = F.unix_micros("event_time").alias("at")
    deduplicated = (
        filter_attributable(timestamped_successes(events))
        .select("record_id", "username", event_micros, "ip")
        .distinct()
    )
    logins = materialize(_with_known_location(deduplicated, prefixes))
    slices = Slices.of(logins, ["username"], ["at", "record_id"], lead_in=1)
    login_pairs = with_previous(
        logins, slices, ["at", "ip", "country", "lat", "lon"]
    ).select(
        "record_id",
        "username",
        F.timestamp_micros("at").alias("event_time"),
        "ip",
        "country",
        F.col("previous.ip").alias("previous_ip"),
        F.col("previous.country").alias("previous_country"),
        great_circle_km("previous.lat", "previous.lon", "lat", "lon").alias(
            "distance_km"
        ),
        ((F.col("at") - F.col("previous.at")) / SECOND).alias("gap_seconds"),
    )
    distance = F.col("distance_km")
    return login_pairs.filter(
        (distance > min_km) & (distance > F.col("gap_seconds") * max_kmh / 3600)
    )


def detect_new_country_logins(
    events: DataFrame,
    prefixes: DataFrame,
    baseline_period: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each account's first login from every country first seen after its initial ``baseline_period``."""
    logins = filter_attributable(timestamped_successes(events))
    per_ip = logins.groupBy("username", "ip").agg(
        F.min("event_time").alias("first_seen"), F.count("*").alias("logins")
    )
    per_country = (
        _with_known_location(per_ip, prefixes)
        .groupBy("username", "country")
        .agg(
            F.min(F.struct("first_seen", "ip")).alias("first"),
            F.sum("logins").alias("logins"),
        )
        .select("username", "country", "first.*", "logins")
    )
    # Window partitions stay small because each has only one row per country.
    user_window = Window.partitionBy("username").orderBy("first_seen")
    return (
        per_country.withColumns(
            {
                "known_countries": F.rank().over(user_window).cast("long") - 1,
                "since": F.min("first_seen").over(user_window),
            }
        )
        .filter(elapsed_micros("since", "first_seen") >= to_micros(baseline_period))
        .select("username", "country", "first_seen", "ip", "known_countries", "logins")
    )


def great_circle_km(*coordinate_cols: str) -> Column:
    """Compute the great-circle distance in km from latitude, longitude, latitude, longitude columns in degrees.

    Unlike the haversine formula, this stays accurate for antipodal points.
    """
    lat_a, lon_a, lat_b, lon_b = map(F.radians, coordinate_cols)
    east = F.cos(lat_b) * F.sin(lon_b - lon_a)
    cos_term = F.cos(lat_b) * F.cos(lon_b - lon_a)
    north = F.cos(lat_a) * F.sin(lat_b) - F.sin(lat_a) * cos_term
    return EARTH_RADIUS_KM * F.atan2(
        F.hypot(east, north), F.sin(lat_a) * F.sin(lat_b) + F.cos(lat_a) * cos_term
    )


def _with_known_location(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    return (
        locate(df, prefixes)
        .filter("geo_known")
        .select(*df.columns, "country", "lat", "lon")
    )
