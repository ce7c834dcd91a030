"""Detection of attacks that evade the two brute-force rules, and indicators of account compromise."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.analytics.alerts import IP_RULE, Rule, count_alerts_per_key
from authsift.analytics.geo import locate
from authsift.events import (
    LOCKOUT_CODE,
    filter_attributable,
    fill_null_strings,
    is_failure,
    is_success,
    timestamped_events,
    timestamped_failures,
    timestamped_logins,
)
from authsift.functions.times import to_micros, utc_day
from authsift.operators.intervals import with_interval_stats
from authsift.operators.running import running_totals
from authsift.operators.sessions import merge_spans, join_to_sessions
from authsift.operators.skew import Slices
from authsift.session import materialize

TEN_MINUTES = timedelta(minutes=10)


def detect_password_sprays(
    events: DataFrame, min_users: int = 10, max_mean_attempts: int = 2
) -> DataFrame:
    """Find IPs that target many accounts in one day with few attempts per account on average."""
    per_user = (
        filter_attributable(timestamped_failures(events))
        .groupBy(utc_day("event_time").alias("event_day"), "ip", "username")
        .agg(
            F.count("*").alias("tries"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    return (
        per_user.groupBy("event_day", "ip")
        .agg(
            F.sum("tries").alias("failures"),
            F.count("*").alias("users_tried"),
            F.max("tries").alias("max_per_user"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .filter(
            (F.col("users_tried") >= min_users)
            & (F.col("failures") <= F.col("users_tried") * max_mean_attempts)
        )
    )


def detect_distributed_attacks(
    events: DataFrame, min_ips: int = 5, window: timedelta = TEN_MINUTES
) -> DataFrame:
    """Find accounts with failures from at least ``min_ips`` distinct IPs within a sliding window.

    An IP is active from the first failure of a session until ``window`` after the last. A running sum of
    +1 at each interval start and -1 at each end gives the exact distinct IP count in the window.
    """
    event_micros = F.unix_micros("event_time")
    attempts = filter_attributable(timestamped_failures(events)).select(
        "username", "ip", event_micros.alias("start"), event_micros.alias("end")
    )
    active_spans = materialize(
        merge_spans(attempts, ["username", "ip"], to_micros(window))
    )
    increment = F.struct(F.col("start").alias("at"), F.lit(1).alias("change"))
    decrement = F.struct(
        (F.col("end") + (to_micros(window) + 1)).alias("at"), F.lit(-1).alias("change")
    )
    deltas = active_spans.select("username", F.inline(F.array(increment, decrement)))
    net_deltas = deltas.groupBy("username", "at").agg(F.sum("change").alias("change"))
    active_counts = running_totals(
        net_deltas, Slices.of(deltas, ["username"], ["at"]), present=(F.sum, "change")
    )
    peaks = (
        active_counts.filter(F.col("present") >= min_ips)
        .groupBy("username")
        .agg(
            F.timestamp_micros(F.min("at")).alias("first_reached"),
            F.max("present").alias("peak_ips"),
            F.timestamp_micros(F.min(F.struct(-F.col("present"), "at"))["at"]).alias(
                "peak_at"
            ),
        )
    )
    return peaks.join(
        active_spans.groupBy("username").agg(F.count_distinct("ip").alias("total_ips")),
        "username",
    )


def detect_low_and_slow_ips(
    events: DataFrame, rule: Rule = IP_RULE, min_failures: int = 20, min_days: int = 3
) -> DataFrame:
    """Find IPs with repeated failures over several days that never trigger the IP rule."""
    persistent_ips = (
        timestamped_failures(events)
        .filter(F.col("ip") != "")
        .groupBy("ip")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct(utc_day("event_time")).alias("active_days"),
            F.count_distinct("username").alias("users_tried"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .filter(
            (F.col("failures") >= min_failures) & (F.col("active_days") >= min_days)
        )
    )
    return persistent_ips.join(_count_ip_alerts(events, rule), "ip", "left_anti")


def detect_failure_streaks(events: DataFrame, min_failures: int = 5) -> DataFrame:
    """Find successful logins that follow at least ``min_failures`` consecutive failures on the account.

    Failures sort before successes with the same timestamp.
    """
    logins = (
        timestamped_logins(events)
        .filter(F.col("username") != "")
        .select(
            "username",
            "ip",
            F.unix_micros("event_time").alias("at"),
            is_success().cast("int").alias("succeeded"),
        )
        .withColumn("tie", F.hash("ip"))
    )
    succeeded = F.col("succeeded") == 1
    with_next_success = running_totals(
        logins.groupBy(logins.columns).count(),
        Slices.of(logins, ["username"], ["at", "succeeded", "tie"]),
        backwards=True,
        next_success=(F.min, F.when(succeeded, F.col("at"))),
    )
    per_ip = (
        with_next_success.filter(F.col("next_success").isNotNull())
        .groupBy(
            "username", F.timestamp_micros("next_success").alias("success_time"), "ip"
        )
        .agg(
            F.sum(F.when(~succeeded, F.col("count"))).alias("failures"),
            F.min("at").alias("start"),
            F.bool_or(succeeded).alias("got_in"),
        )
    )
    is_failing_ip = F.col("failures").isNotNull() & (F.col("ip") != "")
    return (
        per_ip.groupBy("username", "success_time")
        .agg(
            F.sum("failures").alias("failures"),
            F.timestamp_micros(F.min("start")).alias("streak_start"),
            F.count_if(is_failing_ip).alias("distinct_ips"),
            F.bool_or(is_failing_ip & F.col("got_in")).alias("same_source"),
        )
        .filter(F.col("failures") >= min_failures)
    )


def successes_after_failures(
    successes: DataFrame,
    failures: DataFrame,
    min_failures: int = 5,
    window: timedelta = TEN_MINUTES,
) -> DataFrame:
    """Return the distinct ``successes`` whose account had at least ``min_failures`` failures in the preceding ``window``.

    Each row of ``failures`` counts ``weight`` times. Adds ``recent_failures``, and ``same_ip_failures``
    for those from the same IP as the successful login.
    """
    # Count at two granularities: per account, and per account and IP.
    scope = F.explode(F.array(F.lit(""), F.concat(F.lit("from "), "ip"))).alias("scope")
    keys = ["username", "scope"]
    event_micros = F.unix_micros("event_time")
    failure_intervals = (
        failures.select("username", scope, event_micros.alias("start"), "weight")
        .groupBy(*keys, "start")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("end", F.col("start") + to_micros(window))
    )
    return (
        with_interval_stats(
            successes.select("*", scope, event_micros.alias("at")),
            materialize(failure_intervals),
            keys,
        )
        .groupBy(successes.columns)
        .agg(
            F.max("covering").alias("recent_failures"),
            F.min("covering").alias("same_ip_failures"),
        )
        .filter(F.col("recent_failures") >= min_failures)
    )


def attack_sessions(events: DataFrame, gap: timedelta = TEN_MINUTES) -> DataFrame:
    """Sessionize failures by IP. A session ends after more than ``gap`` of inactivity."""
    failures = (
        timestamped_failures(events)
        .filter(F.col("ip") != "")
        .withColumn("weight", F.lit(1))
    )
    return summarise_sessions(merge_session_spans(failures_to_spans(failures), gap))


def failures_to_spans(failures: DataFrame) -> DataFrame:
    """Convert failures with a ``weight`` column to zero-length sessions in the ``merge_session_spans`` schema."""
    event_micros = F.unix_micros("event_time")
    return failures.select(
        "ip",
        event_micros.alias("start"),
        event_micros.alias("end"),
        "username",
        "weight",
    )


def merge_session_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each IP's sessions that are at most ``gap`` apart. Input and output have one row per session and account."""
    account_activity = spans.select(
        "ip", "username", "weight", F.col("end").alias("at")
    )
    sessionized = join_to_sessions(
        account_activity,
        merge_spans(spans, ["ip"], to_micros(gap)),
        ["ip"],
        to_micros(gap),
    )
    return sessionized.groupBy("ip", "start", "end", "username").agg(
        F.sum("weight").alias("weight")
    )


def summarise_sessions(spans: DataFrame) -> DataFrame:
    session_key = [
        "ip",
        F.timestamp_micros("start").alias("started_at"),
        F.timestamp_micros("end").alias("ended_at"),
    ]
    return spans.groupBy(session_key).agg(
        F.sum("weight").alias("failures"), F.count("*").alias("distinct_user_count")
    )


def lockout_causes(events: DataFrame) -> DataFrame:
    """Match each lockout to the account's latest failure at or before it, breaking ties by the largest IP."""
    is_lockout = F.col("event_id") == LOCKOUT_CODE
    timeline = (
        fill_null_strings(timestamped_events(events).filter(is_lockout | is_failure()))
        .filter(F.col("username") != "")
        .select(
            "username",
            "ip",
            F.unix_micros("event_time").alias("at"),
            is_lockout.alias("locks"),
        )
    )
    per_timestamp = timeline.groupBy("username", "at").agg(
        F.bool_or("locks").alias("locks"),
        F.max(F.when(~F.col("locks"), F.col("ip"))).alias("ip"),
    )
    failure = F.when(F.col("ip").isNotNull(), F.struct("at", "ip"))
    with_last_failure = running_totals(
        per_timestamp, Slices.of(timeline, ["username"], ["at"]), cause=(F.max, failure)
    )
    return with_last_failure.filter("locks").select(
        "username",
        F.timestamp_micros("at").alias("locked_at"),
        F.timestamp_micros("cause.at").alias("last_failure"),
        F.col("cause.ip").alias("last_failure_ip"),
    )


def build_risk_profiles(
    events: DataFrame, prefixes: DataFrame, rule: Rule = IP_RULE
) -> DataFrame:
    """Build one triage row per IP with failed logins.

    ``users_entered`` counts the accounts the IP logged in to at or after its first failure on that account.
    """
    failure_time, success_time = (
        F.when(condition, F.col("event_time"))
        for condition in (is_failure(), is_success())
    )
    per_user = (
        timestamped_logins(events)
        .filter(F.col("ip") != "")
        .groupBy("ip", "username")
        .agg(
            F.count(failure_time).alias("failures"),
            F.count(success_time).alias("successes"),
            F.max(failure_time).alias("last_failure"),
            (F.max(success_time) >= F.min(failure_time)).alias("entered"),
        )
    )
    is_targeted = (F.col("username") != "") & (F.col("failures") > 0)
    per_ip = per_user.groupBy("ip").agg(
        F.sum("failures").alias("failures"),
        F.sum("successes").alias("successes"),
        F.count_if(is_targeted).alias("users_tried"),
        F.count_if(is_targeted & F.col("entered")).alias("users_entered"),
        F.max("last_failure").alias("last_failure"),
    )
    failing_ips = (
        per_ip.filter(F.col("failures") > 0)
        .join(_count_ip_alerts(events, rule), "ip", "left")
        .fillna(0, "ip_alerts")
    )
    return locate(failing_ips, prefixes).select(
        "ip",
        "country",
        "failures",
        "successes",
        (F.col("failures") / (F.col("failures") + F.col("successes"))).alias(
            "failure_share"
        ),
        "users_tried",
        "users_entered",
        "ip_alerts",
        "last_failure",
    )


def _count_ip_alerts(events: DataFrame, rule: Rule) -> DataFrame:
    return count_alerts_per_key(events, (rule,)).select(
        F.col("flag_value").alias("ip"), F.col("alerts").alias("ip_alerts")
    )
