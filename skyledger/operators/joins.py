"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_SETTING = "spark.skyledger.broadcastBytes"
_BROADCAST_BYTES = 128 << 20


def broadcast_if_small(lookup: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Scan ``lookup`` to estimate its size and add a broadcast hint if it fits in ``max_bytes``.

    Spark cannot estimate the output size of a join or filter, and learns it only after it has begun
    to shuffle the other side. When that side is large, an extra scan of the lookup is much cheaper.
    """
    if max_bytes is None:
        max_bytes = int(
            lookup.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES))
        )
    row_bytes = _estimate_bytes(F.struct("*"), lookup.schema)
    total_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(lookup) if total_bytes <= max_bytes else lookup


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            payload_bytes = sum(
                _estimate_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType():
            payload_bytes = F.aggregate(
                value,
                F.lit(0).cast("long"),
                lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
            )
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value).cast("long")
        case _:
            return F.lit(16)
    return 16 + F.coalesce(payload_bytes, F.lit(0))


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key aggregate so that a skewed key can be split across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A lookup that was just aggregated by the join key does not, so it is rebalanced first.
    Spark still decides whether to broadcast based on the lookup's size.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each row of ``df`` to the latest ``history`` row with ``valid_from_col <= date_col``.

    Unmatched rows get nulls. Both sides are unioned into one timeline per key to avoid a range
    join. Each must be unique by key and date, so the number of dates bounds every window partition.
    """
    value_cols = [name for name in history.columns if name not in keys]
    changes = history.select(
        *keys,
        F.col(valid_from_col).alias(date_col),
        F.struct(*value_cols).alias("_change"),
    )
    timeline = df.unionByName(
        changes.filter(F.col(date_col).isNotNull()), allowMissingColumns=True
    )
    is_left_row = F.col("_change").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(
        "_in_force", F.last("_change", ignorenulls=True).over(fill_window)
    )
    return filled.filter(is_left_row).select(*df.columns, "_in_force.*")
