"""Helpers for adding columns and combining DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column behind a predicate pushdown barrier so that filters do not recompute it.

    Catalyst pushes a filter below ``withColumn`` by inlining the expression once per reference,
    which would parse a line many times. It does not push filters through a generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(output_col))


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, with each one's mapping key in a leading ``label_col``."""
    labelled = (
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled)
