"""Parse, truncate and format timestamps in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from authsift.functions.arrays import bind
from authsift.functions.text import full_match

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

HMS_PATTERN = r"\d\d:\d\d:\d\d"
ISO_LOCAL = rf"\d{{4}}-\d\d-\d\d[T ]{HMS_PATTERN}(?:\.\d{{1,9}})?"
OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
RFC_1123 = (
    rf"(?:{'|'.join(WEEKDAYS)}), \d\d (?:{'|'.join(MONTHS)}) \d{{4}} {HMS_PATTERN} GMT"
)
MONTH_FIRST = rf"(\d\d)/(\d\d)/(\d{{4}}) ({HMS_PATTERN})"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def period_index(timestamp: Column | str, period_micros: Column | int) -> Column:
    """Return the index of the ``period_micros``-wide bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    return F.timestamp_micros(period_index(timestamp, period_micros) * period_micros)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def month_number(month_name: Column) -> Column:
    """Map an English month name or three-letter abbreviation to 1-12, or 0 if unrecognized."""
    return F.find_in_set(
        F.initcap(F.substring(month_name, 1, 3)), F.lit(",".join(MONTHS))
    )


def parse_time(text: Column) -> Column:
    """Parse ISO 8601, RFC 1123 or ``MM/dd/yyyy HH:mm:ss``, returning null for other formats and invalid timestamps.

    The time zone defaults to UTC. Fractional seconds are truncated, not rounded, to microseconds.
    """
    iso_local = text.substr(F.lit(1), F.length(text) - 6)
    offset = (
        text.substr(-5, 2).cast("long") * HOUR
        + text.substr(-2, 2).cast("long") * MINUTE
    )
    signed_offset = F.when(text.substr(-6, 1) == "-", -offset).otherwise(offset)
    rfc_as_iso = F.format_string(
        "%s-%d-%s %s",
        text.substr(13, 4),
        month_number(text.substr(9, 3)),
        text.substr(6, 2),
        text.substr(18, 8),
    )
    return null_if_out_of_range(
        F.when(full_match(text, ISO_LOCAL + "Z"), text.try_cast("timestamp"))
        .when(
            full_match(text, ISO_LOCAL + OFFSET),
            F.timestamp_micros(F.unix_micros(parse_as_utc(iso_local)) - signed_offset),
        )
        .when(full_match(text, ISO_LOCAL), parse_as_utc(text))
        .when(full_match(text, RFC_1123), parse_as_utc(rfc_as_iso))
        .when(
            full_match(text, MONTH_FIRST),
            parse_as_utc(F.regexp_replace(text, MONTH_FIRST, "$3-$1-$2 $4")),
        )
    )


def parse_as_utc(iso_local: Column) -> Column:
    """Parse an ISO string without a time zone as UTC, returning null if the date or time is invalid."""
    return F.concat(iso_local, F.lit("Z")).try_cast("timestamp")


def null_if_out_of_range(timestamp: Column) -> Column:
    """Replace timestamps outside the years 1 to 9999 with null, since most consumers cannot represent them."""
    min_timestamp = parse_as_utc(F.lit("0001-01-01 00:00:00"))
    max_timestamp = parse_as_utc(F.lit("9999-12-31 23:59:59.999999"))
    return bind(
        timestamp,
        lambda value: F.when(value.between(min_timestamp, max_timestamp), value),
    )


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ``2026-03-02 07:05:09.250000+00:00``, omitting fractional seconds when zero."""
    day = utc_day(timestamp).cast("string")
    time_of_day = F.pmod(F.unix_micros(timestamp), F.lit(DAY))

    def format_component(unit: int, modulus: int, width: int = 2) -> Column:
        return F.lpad(
            (F.call_function("div", time_of_day, F.lit(unit)) % modulus).cast("string"),
            width,
            "0",
        )

    time_text = F.concat_ws(
        ":",
        format_component(HOUR, 24),
        format_component(MINUTE, 60),
        format_component(SECOND, 60),
    )
    fraction = F.when(time_of_day % SECOND == 0, "").otherwise(
        F.concat(F.lit("."), format_component(1, SECOND, 6))
    )
    return F.concat(day, F.lit(" "), time_text, fraction, F.lit("+00:00"))
