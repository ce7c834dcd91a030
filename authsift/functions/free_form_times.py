"""Parse free-form timestamps entered manually or written by localized exporters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from authsift.functions.arrays import bind
from authsift.functions.text import full_match, default_if_empty
from authsift.functions.times import (
    HOUR,
    MINUTE,
    MONTHS,
    WEEKDAYS,
    parse_as_utc,
    month_number,
    null_if_out_of_range,
)

MONTH_NAME = (
    f"(?:{'|'.join(MONTHS).lower()})(?:uary|ruary|ch|il|e|y|ust|t|tember|ober|ember)?"
)
FILLER = rf"\b(?:(?:{'|'.join(WEEKDAYS).lower()})(?:s|nes|r|rs|ur)?(?:day)?|at|on|of|the)\b|(?<=\d)(?:st|nd|rd|th)\b"
COMPACT_TIMESTAMP = r"\A(\d{4})(\d\d)(\d\d)[t ]?(\d\d)(\d\d)(\d\d)(?!\d)"

# Capture groups: hour, minute, second, fraction, a(m) or p(m), offset sign, offset hours, offset minutes.
TIME_OF_DAY = (
    r"(?:(?<=\d)t|(?<![\d.]))(\d\d?)(?::(\d\d)(?::(\d\d)(?:[.,](\d{1,9}))?)?|(?=\s*[ap]\.?m\b))"
    r"(?:\s*([ap])\.?m\b\.?)?"
    r"(?:\s*(?:z|utc|gmt)\b)?(?:\s*([+-])([01]?\d|2[0-3])(?::?([0-5]\d))?(?!\d))?"
)


def parse_free_form_time(text: Column) -> Column:
    """Parse a full date and an optional time of day in any common order, such as ``Mar 2 2026 at 5:00 pm``.

    Numeric dates are parsed month-first, unless they start with the year or a number above 12.
    The time zone defaults to UTC. Returns null for a missing year, an unrecognized token or a time zone
    name other than UTC or GMT.
    """
    return null_if_out_of_range(
        bind(
            F.regexp_replace(F.lower(text), COMPACT_TIMESTAMP, "$1-$2-$3 $4:$5:$6"),
            _instant,
        )
    )


def _instant(text: Column) -> Column:
    def extract_group(index: int) -> Column:
        return default_if_empty(F.regexp_extract(text, TIME_OF_DAY, index), F.lit("0"))

    hour = extract_group(1).cast("int")
    am_pm = extract_group(5)
    hour = F.when(am_pm == "0", hour).when(
        hour <= 12, hour % 12 + F.when(am_pm == "p", 12).otherwise(0)
    )
    time_text = F.format_string(
        " %d:%s:%s.%s", hour, extract_group(2), extract_group(3), extract_group(4)
    )
    offset = (
        extract_group(7).cast("long") * HOUR + extract_group(8).cast("long") * MINUTE
    )
    signed_offset = F.when(extract_group(6) == "-", -offset).otherwise(offset)

    date_text = F.regexp_replace(F.regexp_replace(text, TIME_OF_DAY, " "), FILLER, " ")
    date = bind(
        F.regexp_extract_all(date_text, F.lit(r"\d+|[^\d\s,./:-]+"), 0), _iso_date
    )
    timestamp = F.timestamp_micros(
        F.unix_micros(parse_as_utc(F.concat(date, time_text))) - signed_offset
    )
    return F.when(F.regexp_count(text, F.lit(TIME_OF_DAY)) <= 1, timestamp)


def _iso_date(words: Column) -> Column:
    first, second, third = (F.get(words, index) for index in range(3))
    digits_pattern = r"\d\d?"
    month_pattern = rf"(?:\d\d?|{MONTH_NAME})"

    def matches_format(*patterns: str) -> Column:
        return full_match(F.array_join(words, " "), " ".join(patterns))

    def format_iso(year: Column, month_token: Column, day: Column) -> Column:
        return F.concat_ws(
            "-",
            year,
            F.coalesce(month_token.try_cast("int"), month_number(month_token)),
            day,
        )

    is_day_first = matches_format(
        digits_pattern, MONTH_NAME, r"\d{4}"
    ) | matches_format(r"(?:1[3-9]|[23]\d)", digits_pattern, r"\d{4}")
    return (
        F.when(
            matches_format(r"\d{4}", month_pattern, digits_pattern),
            format_iso(first, second, third),
        )
        .when(is_day_first, format_iso(third, second, first))
        .when(
            matches_format(month_pattern, digits_pattern, r"\d{4}"),
            format_iso(third, first, second),
        )
    )
