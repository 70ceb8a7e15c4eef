"""Exact medians and ranks within groups too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import skew_aware_join
from skyledger.operators.sequences import running_total
from skyledger.session import materialize


def sorted_histogram(
    df: DataFrame, key: str, value_col: str, weight: str | None = None
) -> DataFrame:
    """Count the ``frequency`` of each key and value, range-partitioned into numbered slices.

    ``weight`` names an optional column of row weights. Slices are of similar size regardless of
    skew in the keys and values. Their boundaries come from a sample, so the result is materialized
    to keep them stable across reads.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    histogram = df.groupBy(key, value_col).agg(frequency.alias("frequency"))
    return materialize(
        histogram.repartitionByRange(key, value_col).withColumn(
            "slice", F.spark_partition_id()
        )
    )


def exact_medians(histogram: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return each key's ``row_count`` and its ``lower`` and ``upper`` median.

    The two are equal for an odd count. Spark's ``median`` holds all of a group's distinct values in
    one buffer; this uses cumulative frequencies over a ``sorted_histogram`` instead.
    """
    cumulative = running_total(histogram, [key], "slice", value_col, "frequency")
    total = F.col("grand_total")
    running_count = F.col("running_total")
    median_rows = cumulative.filter(
        (2 * running_count >= total)
        & (2 * (running_count - F.col("frequency")) <= total)
    )
    return median_rows.groupBy(key).agg(
        F.max(total).alias("row_count"),
        F.min(value_col).alias("lower"),
        F.max(value_col).alias("upper"),
    )


def with_rank(df: DataFrame, key: str, value_col: str, rank_col: str) -> DataFrame:
    """Add each row's 1-based rank within its key, by descending ``value_col``.

    Ties share a rank, as in SQL ``RANK``. ``df`` is read twice, so it should be materialized.
    """
    cumulative = running_total(
        sorted_histogram(df, key, value_col), [key], "slice", value_col, "frequency"
    )
    rank = F.col("grand_total") - F.col("running_total") + 1
    return skew_aware_join(
        df, cumulative.select(key, value_col, rank.alias(rank_col)), [key, value_col]
    )
