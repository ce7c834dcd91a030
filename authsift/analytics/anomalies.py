"""Anomaly detection for IPs and accounts, using an isolation forest over failed-login features.

``anomaly_score`` is lower for more anomalous rows and is offset so that the contamination quantile is 0.
``anomaly_flag`` is true when the score is negative.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.analytics.alerts import IP_RULE, Rule, alert_spans
from authsift.analytics.features import (
    ACCOUNT_FEATURES,
    IP_FEATURES,
    account_features,
    daily_ip_features,
    aggregate_features,
    ip_features,
    window_start,
)
from authsift.events import failures, timestamped_failures
from authsift.operators.isolation_forest import (
    ForestSettings,
    fit_and_score,
    score_per_group,
)
from authsift.operators.skew import lookup_join

DEFAULT_WINDOW = timedelta(minutes=60)
DEFAULT_FOREST = ForestSettings(contamination=0.05, seed=42)

# The report and the dashboard's initial view use a longer lookback and higher contamination.
REPORT_ANOMALY_WINDOW = timedelta(minutes=120)
REPORT_FOREST = ForestSettings(contamination=0.1, seed=42)


def score_ips(
    features: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    return fit_and_score(features, ["ip"], IP_FEATURES, settings)[1]


def detect_anomalous_ips(
    events: DataFrame,
    window: timedelta | None = DEFAULT_WINDOW,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Return features, anomaly score and flag for each IP with failures in the ``window`` ending at the latest failure."""
    return score_ips(ip_features(events, window), settings)


def detect_anomalous_accounts(
    events: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    return fit_and_score(
        account_features(events), ["username"], ACCOUNT_FEATURES, settings
    )[1]


def detect_daily_anomalies(
    events: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Score each IP per day, fitting a separate isolation forest for each day."""
    return score_per_group(
        daily_ip_features(events), ["event_day"], ["ip"], IP_FEATURES, settings
    )


def rank_top_anomalies(anomalies: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` most anomalous flagged IPs with their ``rank_no``."""
    top_anomalies = (
        anomalies.filter("anomaly_flag").orderBy("anomaly_score", "ip").limit(top_n)
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("anomaly_score", "ip", *IP_FEATURES))
    )
    ranked = top_anomalies.select(F.posexplode(sorted_rows)).select(
        (F.col("pos") + 1).alias("rank_no"), "col.*"
    )
    return ranked.select("rank_no", "ip", *IP_FEATURES, "anomaly_score")


def flag_failures(events: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Enrich each failed login with its IP's anomaly score and flag. ``scored`` is false if the IP has no score."""
    failed_logins = failures(events).select("record_id", "event_time", "username", "ip")
    return lookup_join(
        failed_logins,
        anomalies.select("ip", "anomaly_score", "anomaly_flag"),
        ["ip"],
        "left",
    ).select(
        *failed_logins.columns,
        F.col("anomaly_score").isNotNull().alias("scored"),
        "anomaly_score",
        F.coalesce("anomaly_flag", F.lit(False)).alias("anomaly_flag"),
    )


def explain_anomalies(
    events: DataFrame,
    window: timedelta | None = DEFAULT_WINDOW,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Break down each flagged IP's deviation from ``typical_score`` into per-feature contributions.

    The three ``*_contribution`` columns sum to that deviation. ``main_feature`` is the most negative contributor.
    """
    model, scored = fit_and_score(
        ip_features(events, window), ["ip"], IP_FEATURES, settings
    )
    contributions = F.col("contributions")
    return model.explain(scored.filter("anomaly_flag")).select(
        "ip",
        *IP_FEATURES,
        "anomaly_score",
        "typical_score",
        *(
            contributions[index].alias(f"{name}_contribution")
            for index, name in enumerate(IP_FEATURES)
        ),
        F.element_at(
            F.lit(IP_FEATURES),
            F.array_position(contributions, F.array_min(contributions)).cast("int"),
        ).alias("main_feature"),
    )


def compare_rules_to_model(
    events: DataFrame,
    rule: Rule = IP_RULE,
    window: timedelta = REPORT_ANOMALY_WINDOW,
    settings: ForestSettings = REPORT_FOREST,
) -> DataFrame:
    """Classify each IP with recent failures as flagged by the IP rule, the model, both or neither."""
    failed_logins = timestamped_failures(events)
    start = window_start(failed_logins, window)
    scored = score_ips(
        aggregate_features(failed_logins.filter(F.col("event_time") >= start), "ip"),
        settings,
    )
    alerts = (
        alert_spans(events, (rule,))
        .filter(F.col("last_seen") >= start)
        .groupBy(F.col("flag_value").alias("ip"))
        .agg(F.sum("copies").alias("recent_alerts"))
    )
    rule_hit = F.col("recent_alerts") > 0
    model_hit = F.col("anomaly_flag")
    verdict = (
        F.when(rule_hit & model_hit, "both")
        .when(rule_hit, "rule_only")
        .when(model_hit, "model_only")
        .otherwise("neither")
    )
    return (
        scored.join(alerts, "ip", "left")
        .fillna(0, "recent_alerts")
        .select(
            "ip",
            *IP_FEATURES,
            "recent_alerts",
            "anomaly_score",
            "anomaly_flag",
            verdict.alias("verdict"),
        )
    )
