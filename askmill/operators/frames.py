"""Helpers for combining results from several tables into one DataFrame."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def labelled(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend a literal column for each keyword argument."""
    return df.select(*[lit(value).alias(name) for name, value in labels.items()], "*")
