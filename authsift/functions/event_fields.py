"""Derive canonical event fields from raw XML values.

The expressions read the columns that ``authsift.sources.xml_records`` produces.
"""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.events import (
    FAILED_LOGIN,
    FAILURE_CODE,
    OTHER,
    SUCCESS_CODE,
    SUCCESSFUL_LOGIN,
)
from authsift.functions.addresses import clean_ip
from authsift.functions.text import default_if_empty, parse_int
from authsift.functions.times import parse_time

# Lowercase Data element names that exporters use for each field.
ALIASES = {
    "username": ("targetusername", "username", "accountname"),
    "ip": ("ipaddress", "ip"),
    "status": ("status", "result"),
}


def data_value(*names: str) -> Column:
    """Return the value of the last Data element matching any of ``names``, even if empty, or '' if none match."""
    positions = F.array_remove(
        F.array(*(F.array_position("data_names", name) for name in names)), 0
    )
    return F.coalesce(
        F.element_at("data_values", F.array_min(positions).cast("int")), F.lit("")
    )


def canonical_field_name(data_name: Column) -> Column:
    """Map a lowercase Data element name to its canonical field, or 'unused' if it has none."""
    matches = (
        F.when(data_name.isin(*aliases), field) for field, aliases in ALIASES.items()
    )
    return F.coalesce(*matches, F.lit("unused"))


def event_type_from_code(event_id: Column) -> Column:
    """Derive the event type from the event ID alone, ignoring the status field."""
    return _map_event_code(event_id, FAILED_LOGIN, SUCCESSFUL_LOGIN, OTHER)


def default_status(event_id: Column) -> Column:
    """Return the fallback status for an event whose status is missing."""
    return _map_event_code(event_id, "Failure", "Success", "Unknown")


def with_event_fields(records: DataFrame) -> DataFrame:
    """Add the canonical fields to XML records. Only ``event_time`` can be null."""
    return reduce(DataFrame.withColumns, _field_steps(), records)


@cache
def _field_steps() -> list[dict[str, Column]]:
    event_id, ip = F.col("event_id"), F.col("ip")
    return [
        {field: data_value(*aliases) for field, aliases in ALIASES.items()},
        {
            "event_id": F.coalesce(parse_int(F.col("id_text")), F.lit(0)),
            "ip": clean_ip(ip),
        },
        {
            "event_time": parse_time(F.col("time_text")),
            "event_type": event_type_from_code(event_id),
            "username": default_if_empty(F.col("username"), F.col("user_element")),
            "ip": default_if_empty(ip, clean_ip(F.col("ip_element"))),
            "status": default_if_empty(F.col("status"), default_status(event_id)),
        },
    ]


def _map_event_code(
    event_id: Column, failure_label: str, success_label: str, default: str
) -> Column:
    return (
        F.when(event_id == FAILURE_CODE, failure_label)
        .when(event_id == SUCCESS_CODE, success_label)
        .otherwise(default)
    )
