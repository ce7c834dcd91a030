"""The two brute-force rules: too many failed logins from one IP, or on one account."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.events import FLAG_KEY, explode_by_flag, timestamped_failures
from authsift.functions.accounts import account_of
from authsift.functions.addresses import subnet_of
from authsift.functions.times import to_micros
from authsift.operators.bursts import (
    BurstSetting,
    count_bursts,
    expand_copies,
    find_bursts,
)
from authsift.operators.stacking import union
from authsift.session import materialize

ALERT_ORDER = [*FLAG_KEY, "first_seen", "last_seen"]
ALERT_SCHEMA = (
    "flag_type string, flag_value string, first_seen timestamp, last_seen timestamp, count bigint, "
    "sample_ips array<string>, sample_users array<string>"
)


@dataclass(frozen=True)
class Rule:
    """Alert when one value of the column ``flag_type`` has ``threshold`` failures within ``window``."""

    flag_type: str
    threshold: int
    window: timedelta

    @property
    def setting(self) -> BurstSetting:
        return BurstSetting(self.threshold, to_micros(self.window))


IP_RULE = Rule("ip", 5, timedelta(minutes=2))
USER_RULE = Rule("username", 5, timedelta(minutes=10))

AlertRules = tuple[Rule, ...]
DEFAULT_RULES: AlertRules = (IP_RULE, USER_RULE)


def detect_bruteforce(
    events: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per brute-force alert. Each failure counts toward at most one alert per key.

    The sample arrays hold the distinct values across all of the key's failures from ``first_seen`` through
    ``last_seen``. Failures without a timestamp and empty keys are ignored.
    """
    return bursts_to_alerts(
        find_bursts_by_rule(materialize_failures(events, rules), rules), rules
    )


def alert_spans(events: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Return only alert keys and time ranges. Each row represents ``copies`` identical alerts."""
    return find_bursts_by_rule(materialize_failures(events, rules), rules, listed=())


def count_alerts_per_key(
    events: DataFrame, rules: AlertRules = DEFAULT_RULES
) -> DataFrame:
    """Count ``alerts`` per flagged key without building the alert rows."""
    rule_groups = _group_by_threshold(materialize_failures(events, rules), rules)
    counts = union(count_bursts(df, FLAG_KEY, [setting]) for df, setting in rule_groups)
    return counts.select(*FLAG_KEY, F.col("bursts").alias("alerts"))


def subnet_alerts(events: DataFrame, rule: Rule = IP_RULE) -> DataFrame:
    """Apply the IP rule per /24 or /64 subnet to catch attackers who rotate IPs within a subnet."""
    alerts = _detect_alerts_by_key(events, "subnet", subnet_of(F.col("ip")), rule)
    return alerts.select(
        "subnet",
        "first_seen",
        "last_seen",
        F.col("ip").alias("sample_ips"),
        F.col("username").alias("sample_users"),
    )


def account_alerts(events: DataFrame, rule: Rule = USER_RULE) -> DataFrame:
    """Apply the account rule to normalized usernames, ignoring case and domain."""
    alerts = _detect_alerts_by_key(
        events, "account", account_of(F.col("username")), rule
    )
    return alerts.select(
        "account",
        "first_seen",
        "last_seen",
        F.col("username").alias("spellings"),
        F.col("ip").alias("sample_ips"),
    )


def failures_by_flag(events: DataFrame, rules: AlertRules) -> DataFrame:
    """Explode timestamped failures into one row per flag key used by ``rules``."""
    return explode_by_flag(
        timestamped_failures(events), *(rule.flag_type for rule in rules)
    )


def materialize_failures(
    events: DataFrame, rules: AlertRules, *extra_columns: str
) -> DataFrame:
    """Like ``failures_by_flag``, but materialize a projection so a multi-pass burst scan reads ``events`` once."""
    projected = materialize(
        timestamped_failures(events).select(
            "event_time", "username", "ip", *extra_columns
        )
    )
    return explode_by_flag(projected, *(rule.flag_type for rule in rules))


def find_bursts_by_rule(
    failures: DataFrame,
    rules: AlertRules,
    listed: Sequence[str] = ("counterpart",),
    **options
) -> DataFrame:
    """Run ``find_bursts`` with each rule's setting on failures already exploded by flag key."""
    return union(
        find_bursts(df, FLAG_KEY, setting, listed, **options)
        for df, setting in _group_by_threshold(failures, rules)
    )


def bursts_to_alerts(bursts: DataFrame, rules: AlertRules) -> DataFrame:
    """Expand each burst from ``find_bursts_by_rule`` into ``copies`` alert rows."""

    def get_samples(flag_type: str) -> Column:
        return F.when(F.col("flag_type") == flag_type, F.array("flag_value")).otherwise(
            F.col("counterpart")
        )

    return expand_copies(bursts).select(
        *ALERT_ORDER,
        _lookup_by_flag_type({rule.flag_type: rule.threshold for rule in rules}).alias(
            "count"
        ),
        get_samples("ip").alias("sample_ips"),
        get_samples("username").alias("sample_users"),
    )


def rule_window_micros(rules: AlertRules) -> Column:
    """Return the window, in microseconds, of the rule matching each row's ``flag_type``."""
    return _lookup_by_flag_type(
        {rule.flag_type: to_micros(rule.window) for rule in rules}
    )


def _group_by_threshold(
    failures: DataFrame, rules: AlertRules
) -> list[tuple[DataFrame, BurstSetting]]:
    """Return a (failures, setting) pair per pass: one shared pass if all thresholds match, otherwise one per rule."""
    if len({rule.flag_type for rule in rules}) < len(rules):
        raise ValueError("Give at most one rule per flag type.")
    if len({rule.threshold for rule in rules}) == 1:
        return [(failures, BurstSetting(rules[0].threshold, rule_window_micros(rules)))]
    return [
        (failures.filter(F.col("flag_type") == rule.flag_type), rule.setting)
        for rule in rules
    ]


def _lookup_by_flag_type(values: dict[str, int]) -> Column:
    cases = (
        F.when(F.col("flag_type") == flag_type, value)
        for flag_type, value in values.items()
    )
    return F.coalesce(*cases).cast("long")


def _detect_alerts_by_key(
    events: DataFrame, key_name: str, key_expr: Column, rule: Rule
) -> DataFrame:
    keyed_failures = timestamped_failures(events).select(
        "event_time", "username", "ip", key_expr.alias(key_name)
    )
    keyed_failures = materialize(keyed_failures.filter(F.col(key_name) != ""))
    return expand_copies(
        find_bursts(keyed_failures, [key_name], rule.setting, listed=["ip", "username"])
    )
