"""IP geolocation against an ordered prefix list, using the first match rather than the longest."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from authsift.events import FLAG_KEY, explode_by_flag, failures, fill_null_strings
from authsift.functions.addresses import is_valid_ip
from authsift.operators.prefixes import join_all_prefix_matches, join_first_prefix_match
from authsift.sources.tables import SCHEMAS

UNKNOWN = "Unknown"
UNKNOWN_LOCATION = {
    "country": UNKNOWN,
    "region": UNKNOWN,
    "city": UNKNOWN,
    "lat": 0.0,
    "lon": 0.0,
}
MAX_IP_LENGTH = len("ffff:ffff:ffff:ffff:ffff:ffff:255.255.255.255")

# Fictional locations for the three IP ranges reserved for documentation.
DEMO_PREFIXES = [
    (0, "203.0.113.", "Exampleland", "East Example", "Exville", 34.05, -118.25),
    (1, "198.51.100.", "Testonia", "North Test", "Test City", 51.51, -0.13),
    (2, "192.0.2.", "Mockistan", "Central Mock", "Mock City", 35.68, 139.69),
]


def demo_prefixes(spark: SparkSession) -> DataFrame:
    """Return a sample prefix table for use when no real geolocation data is available."""
    return spark.createDataFrame(DEMO_PREFIXES, SCHEMAS["geo_prefixes"])


def locate(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add location columns for each row's ``ip``. Invalid and unmatched IPs default to 'Unknown' at (0.0, 0.0)."""
    usable_prefixes = _rename_prefix_column(prefixes).filter(
        F.length("prefix") <= MAX_IP_LENGTH
    )
    matched = join_first_prefix_match(
        df, "ip", usable_prefixes.select("list_pos", "prefix", *UNKNOWN_LOCATION)
    )
    is_known = F.col("entry").isNotNull() & is_valid_ip(F.col("ip"))
    location_columns = [
        F.when(is_known, F.col("entry")[name]).otherwise(default).alias(name)
        for name, default in UNKNOWN_LOCATION.items()
    ]
    return matched.select(*df.columns, *location_columns, is_known.alias("geo_known"))


def geolocate_ips(events: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the location of each distinct IP."""
    return locate(fill_null_strings(events).select("ip").distinct(), prefixes)


def geolocate_failures(events: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each failed login with its location."""
    return locate(
        failures(events).select("record_id", "event_time", "username", "ip"), prefixes
    )


def first_attempts(events: DataFrame) -> DataFrame:
    """Return each IP's failure count and the username and time of its earliest failure. Supports streaming input."""
    earliest = F.min(
        F.struct(
            F.col("event_time").isNull().alias("untimed"), "event_time", "username"
        )
    )
    per_ip = (
        failures(events)
        .groupBy("ip")
        .agg(F.count("*").alias("failures"), earliest.alias("earliest"))
    )
    return per_ip.select("ip", "failures", "earliest.username", "earliest.event_time")


def map_points(events: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``first_attempts`` with location columns."""
    return locate(first_attempts(events), prefixes)


def failures_by_location(events: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Roll up failure, distinct IP and distinct account counts at city, region, country and world level."""
    location_columns = ["country", "region", "city"]
    located = locate(failures(events).select("ip", "username"), prefixes).fillna(
        UNKNOWN, location_columns
    )
    # Pre-aggregate to distinct values so fewer rows are exploded into the four rollup levels.
    value_counts = (
        explode_by_flag(located, keep_blank=True)
        .groupBy(*location_columns, *FLAG_KEY)
        .count()
    )

    def build_level(name: str, depth: int) -> Column:
        fields = (
            F.col(column) if index < depth else F.lit("").alias(column)
            for index, column in enumerate(location_columns)
        )
        return F.struct(F.lit(name).alias("place_level"), *fields)

    levels = F.inline(
        F.array(
            *(
                build_level(name, depth)
                for depth, name in enumerate(["world", *location_columns])
            )
        )
    )
    is_ip = F.col("flag_type") == "ip"
    return (
        value_counts.select(levels, *FLAG_KEY, "count")
        .groupBy("place_level", *location_columns, *FLAG_KEY)
        .agg(F.sum("count").alias("count"))
        .groupBy("place_level", *location_columns)
        .agg(
            F.sum(F.when(is_ip, F.col("count"))).alias("failures"),
            F.count_if(is_ip).alias("distinct_ips"),
            F.count_if(~is_ip).alias("distinct_users"),
        )
    )


def audit_prefixes(events: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For each prefix entry, report any earlier entry that shadows it and the traffic it matches and resolves."""
    entries = _rename_prefix_column(prefixes).select("list_pos", "prefix")
    covering_prefixes = (
        join_all_prefix_matches(
            prefixes.select("list_pos", "ip_prefix"), "ip_prefix", entries
        )
        .groupBy("list_pos", "ip_prefix")
        .agg(F.min("entry.list_pos").alias("first_cover"))
    )
    ip_counts = events.groupBy("ip").count().filter(is_valid_ip(F.col("ip")))
    is_first_match = F.col("entry.list_pos") == F.min("entry.list_pos").over(
        Window.partitionBy("ip")
    )
    traffic = (
        join_all_prefix_matches(ip_counts, "ip", entries)
        .withColumn("won", F.when(is_first_match, F.col("count")))
        .groupBy(F.col("prefix").alias("ip_prefix"))
        .agg(
            F.count("*").alias("matching_ips"),
            F.count("won").alias("won_ips"),
            F.sum("won").alias("won_events"),
        )
    )
    is_shadowed = F.col("first_cover") < F.col("list_pos")
    return (
        covering_prefixes.join(traffic, "ip_prefix", "left")
        .fillna(0)
        .select(
            "list_pos",
            "ip_prefix",
            F.when(is_shadowed, F.col("first_cover")).alias("shadowed_by"),
            "matching_ips",
            *(
                F.when(is_shadowed, 0).otherwise(F.col(name)).alias(name)
                for name in ("won_ips", "won_events")
            ),
        )
    )


def _rename_prefix_column(prefixes: DataFrame) -> DataFrame:
    return prefixes.withColumnRenamed("ip_prefix", "prefix")
