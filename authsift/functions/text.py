"""String column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, the anchor does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def default_if_empty(text: Column, fallback: Column) -> Column:
    """Return ``text``, or ``fallback`` if it is null or empty."""
    return F.when(text != "", text).otherwise(fallback)


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer, returning null for any other input."""
    return F.when(full_match(text, "[+-]?[0-9]+"), text.try_cast("int"))


def quoted_list(values: Column) -> Column:
    """Format a string array as ``['a', 'b']`` for display. Values are not escaped."""
    return F.when(F.size(values) == 0, "[]").otherwise(
        F.concat(F.lit("['"), F.array_join(values, "', '"), F.lit("']"))
    )
