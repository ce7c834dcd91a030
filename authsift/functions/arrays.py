"""Helpers built on Spark's higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
