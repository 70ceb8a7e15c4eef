"""Operators on time-ordered rows that avoid sending all rows of a key to one task.

They process each time block first and then combine the blocks. The second step reads a few rows
per key and block, so it scales with the time range rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import time_bucket

TIME_BLOCK = timedelta(hours=1)


def consecutive_pairs(
    df: DataFrame,
    key: str,
    time_col: str,
    lag_cols: Sequence[str],
    keep: Column,
    block: timedelta = TIME_BLOCK,
) -> DataFrame:
    """Pair each row with the previous row of its key and return the pairs that satisfy ``keep``.

    The struct ``previous`` holds the earlier row's ``time_col`` and ``lag_cols``. Timestamps must
    be unique within a key; the gap between the two rows is unbounded.
    """
    row_struct = F.struct(time_col, *lag_cols)
    block_window = Window.partitionBy(key, "_block").orderBy(time_col)
    paired = df.withColumn("_block", time_bucket(F.col(time_col), block)).withColumns(
        {
            "previous": F.lag(row_struct).over(block_window),
            "_next": F.lead(time_col).over(block_window),
        }
    )
    # A key's block boundary rows share one window partition; matching interior rows stay per block.
    is_boundary = F.col("previous").isNull() | F.col("_next").isNull()
    boundary_window = Window.partitionBy(
        key, F.when(~is_boundary, F.col("_block"))
    ).orderBy(time_col)
    return (
        paired.filter(is_boundary | keep)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(row_struct).over(boundary_window))
        )
        .filter(F.col("previous").isNotNull() & keep)
        .drop("_block", "_next")
    )


def label_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Add a ``run`` id shared by a key's intervals that overlap or are at most ``max_gap`` apart.

    All intervals of a key are sorted in one partition, so pre-aggregate rows to one interval per
    time bucket.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_opens", F.col(start_col) - prev_max_end > F.lit(max_gap)
    )
    return flagged.withColumn("run", F.count_if("_opens").over(window)).drop("_opens")


def merge_runs(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Merge each run from ``label_runs`` into one interval, aggregated with ``agg_exprs``."""
    return (
        label_runs(intervals, keys, start_col, end_col, max_gap)
        .groupBy(*keys, "run")
        .agg(
            F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *agg_exprs
        )
        .drop("run")
    )


def running_total(
    df: DataFrame, keys: Sequence[str], block: str, order_col: str, amount_col: str
) -> DataFrame:
    """Add the inclusive ``running_total`` and the ``grand_total`` of ``amount_col`` per key.

    The column ``block`` partitions a key's rows and must be non-decreasing in ``order_col``. Keys
    and blocks must not be null. ``df`` is read twice, so it should be materialized or cheap to
    recompute.
    """
    key_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*keys, block)
        .agg(F.sum(amount_col).alias("_own"))
        .select(
            *keys,
            block,
            F.sum("_own")
            .over(key_window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1))
            .alias("_before"),
            F.sum("_own").over(key_window).alias("grand_total"),
        )
    )
    # Cast back to the input type so that Spark does not reduce decimal scale to fit a carry digit.
    amount_type = df.schema[amount_col].dataType
    block_offset = F.coalesce(
        F.col("_before").cast(amount_type), F.lit(0).cast(amount_type)
    )
    block_cumsum = (
        F.sum(amount_col)
        .over(Window.partitionBy(*keys, block).orderBy(order_col))
        .cast(amount_type)
    )
    joined = df.join(offsets, [*keys, block])
    return joined.withColumn("running_total", block_offset + block_cumsum).drop(
        "_before"
    )
