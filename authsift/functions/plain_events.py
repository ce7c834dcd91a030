"""Regex fast path for extracting fields from events simple enough that an XML parser would give the same result."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from authsift.functions.text import full_match, strip

SPACE = r"[ \t\r\n]*+"
# Printable characters, excluding XML special characters.
TEXT = r"""[ -~\x{A0}-\x{D7FF}&&[^<>\&"]]*+"""
SYSTEM_CHILD = rf'<([A-Za-z]++)>{TEXT}</\1>|<TimeCreated SystemTime="{TEXT}" ?/>'
EVENT_DATA_CHILD = rf'<Data Name="[A-Za-z]*+"(?:>{TEXT}</Data>| ?/>)'
PLAIN_EVENT = SPACE.join(
    [
        "<Event>",
        "<System>",
        rf"(?:(?:{SYSTEM_CHILD}){SPACE})*+</System>",
        "<EventData>",
        rf"(?:{EVENT_DATA_CHILD}{SPACE})*+</EventData>",
        "</Event>",
    ]
)


def is_plain_event(event_xml: Column) -> Column:
    """Check whether an event is well-formed and has no comments, entities, namespaces or extra nesting.

    Returns false for null input.
    """
    return F.coalesce(full_match(event_xml, PLAIN_EVENT), F.lit(False))


def plain_element(xml_col: str, name: str) -> Column:
    """Return the trimmed text of the first element matching ``name``, or '' if there is none."""
    return strip(F.regexp_extract(xml_col, f"<{name}>([^<]*)", 1))


def plain_data_value(xml_col: str, name: str) -> Column:
    """Return the trimmed text of the last Data element matching ``name`` (case-insensitive), or '' if there is none."""
    values = F.regexp_extract_all(
        xml_col, F.lit(f'<Data Name="(?i:{name})"(?:>([^<]*))?')
    )
    return strip(F.coalesce(F.try_element_at(values, F.lit(-1)), F.lit("")))
