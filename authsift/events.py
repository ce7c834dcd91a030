"""The event model: event codes, labels, column lists and common filters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Windows security event IDs for failed logon, successful logon and account lockout.
FAILURE_CODE = 4625
SUCCESS_CODE = 4624
LOCKOUT_CODE = 4740

FAILED_LOGIN = "failed_login"
SUCCESSFUL_LOGIN = "successful_login"
OTHER = "other"

EVENT_FIELDS = ["event_time", "event_id", "event_type", "username", "ip", "status"]
EVENT_COLUMNS = [*EVENT_FIELDS, "raw_event"]
LOGIN_COLUMNS = ["event_time", "event_type", "username", "ip"]

# Composite key identifying an IP or a username: the source column name and its value.
FLAG_KEY = ["flag_type", "flag_value"]
COUNTERPART = {"ip": "username", "username": "ip"}


def is_failure() -> Column:
    return F.col("event_type") == FAILED_LOGIN


def is_success() -> Column:
    return F.col("event_type") == SUCCESSFUL_LOGIN


def fill_null_strings(events: DataFrame) -> DataFrame:
    """Replace null strings with '' so that missing values are consistent across sources."""
    return events.fillna("")


def timestamped_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_time").isNotNull())


def failures(events: DataFrame) -> DataFrame:
    """Return all failed logins, including those with a null timestamp."""
    return fill_null_strings(events.filter(is_failure()))


def timestamped_failures(events: DataFrame) -> DataFrame:
    return failures(timestamped_events(events))


def timestamped_successes(events: DataFrame) -> DataFrame:
    return fill_null_strings(timestamped_events(events).filter(is_success()))


def timestamped_logins(events: DataFrame) -> DataFrame:
    """Return failed and successful logins with a non-null timestamp."""
    return fill_null_strings(
        timestamped_events(events).filter(is_failure() | is_success())
    )


def filter_attributable(events: DataFrame) -> DataFrame:
    """Keep only events that have both an IP and a username."""
    return events.filter((F.col("ip") != "") & (F.col("username") != ""))


def explode_by_flag(
    events: DataFrame, *flag_types: str, keep_blank: bool = False
) -> DataFrame:
    """Explode each event into rows keyed by IP and by username, so both can be processed in one pass.

    Adds ``flag_type``, ``flag_value`` and ``counterpart`` (the username for an IP key, and vice versa).
    """
    flag_structs = [
        F.struct(
            F.lit(flag_type).alias("flag_type"),
            F.col(flag_type).alias("flag_value"),
            F.col(COUNTERPART[flag_type]).alias("counterpart"),
        )
        for flag_type in flag_types or COUNTERPART
    ]
    exploded = events.select("*", F.inline(F.array(*flag_structs)))
    return exploded if keep_blank else exploded.filter(F.col("flag_value") != "")
