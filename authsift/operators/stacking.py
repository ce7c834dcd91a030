"""Helpers for unioning DataFrames."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_into_single_row(*dfs: DataFrame) -> DataFrame:
    """Sum every column of the DataFrames into a single row without a join. Empty inputs sum to 0."""
    unioned = union(dfs)
    return unioned.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in unioned.columns)
    )
