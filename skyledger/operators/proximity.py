"""A grid-based proximity self-join of points on multiple axes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize

# Ratio of cell width to search range. At 2, a point is replicated 1.5 times per axis on average.
_CELL_TO_RANGE = 2
# Tolerance for floating-point error. It can only add candidates.
_SLACK = 1e-3


@dataclass(frozen=True)
class Axis:
    """A numeric coordinate with a search range from ``value - behind`` to ``value + ahead``."""

    value: Column
    behind: float
    ahead: float


def nearby_pairs(points: DataFrame, entity_col: str, axes: Sequence[Axis]) -> DataFrame:
    """Return candidate pairs of points with different ``entity_col``, as structs ``a`` and ``b``.

    Every ordered pair in which ``b`` is within range of ``a`` on all axes appears exactly once,
    along with some false positives slightly out of range; the caller applies the exact predicate.

    Each point is indexed in one grid cell and probes the cells that its range overlaps. Probes are
    joined to the other entities in a cell first and only then to those entities' points, so an
    entity's own points in a cell are never paired with each other.
    """
    axis_cols = [f"_axis{i}" for i in range(len(axes))]
    widths = [_CELL_TO_RANGE * (axis.behind + axis.ahead) or 1 for axis in axes]
    scaled_points = materialize(
        points.select(
            F.struct(*points.columns).alias("point"),
            *(
                (axis.value / width).alias(name)
                for axis, width, name in zip(axes, widths, axis_cols)
            ),
        )
    )
    indexed_points = scaled_points.select(
        F.xxhash64(*(F.floor(name) for name in axis_cols)).alias("cell"),
        F.col("point")[entity_col].alias("resident"),
        F.col("point").alias("b"),
    )
    exploded = scaled_points
    for axis, width, name in zip(axes, widths, axis_cols):
        first_cell = F.floor(F.col(name) - (axis.behind / width + _SLACK))
        last_cell = F.floor(F.col(name) + (axis.ahead / width + _SLACK))
        exploded = exploded.withColumn(
            name, F.explode(F.sequence(first_cell, last_cell))
        )
    probes = exploded.select(
        F.xxhash64(*axis_cols).alias("cell"), F.col("point").alias("a")
    )

    # Spark's size estimate ignores the growth from explode; the merge hint prevents a broadcast.
    cell_entities = indexed_points.select("cell", "resident").distinct().hint("merge")
    candidates = probes.join(cell_entities, "cell").filter(
        F.col("a")[entity_col] != F.col("resident")
    )
    return candidates.join(indexed_points, ["cell", "resident"]).select("a", "b")
