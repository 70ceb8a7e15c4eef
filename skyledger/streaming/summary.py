"""Incrementally maintained summaries for non-additive aggregates, such as exact distinct counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.merge import read_matching, replace_groups
from skyledger.session import materialize
from skyledger.sources.changes import ChangeFeed
from skyledger.sources.table import Progress, Table


class IncrementalSummary:
    """Store each batch's partial aggregates and recompute only the affected groups.

    ``aggregate_fn`` combines all partial aggregates of the groups, identified by ``group_keys``, into
    summary rows. ``cluster_by`` is the group key with the best locality per batch, usually a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_keys: Sequence[str],
        cluster_by: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._groups = group_keys
        self._summarise = aggregate_fn
        self._parts = Table(spark, f"{path}/parts", cluster_by=cluster_by)
        self._summary = Table(spark, f"{path}/summary", cluster_by=cluster_by)

    def add(self, partials_df: DataFrame, progress: Progress) -> None:
        self._parts.append(partials_df, progress)
        ChangeFeed("parts", self._parts, self._summary).consume(self._recompute)

    def read(self) -> DataFrame:
        return self._summary.read()

    def _recompute(self, new_partials_df: DataFrame, progress: Progress) -> None:
        if self._summary.version == 0:
            self._summary.append(self._summarise(new_partials_df), progress)
            return
        affected_keys_df = materialize(new_partials_df.select(*self._groups).distinct())
        summary_df = self._summarise(read_matching(self._parts, affected_keys_df))
        replace_groups(self._summary, affected_keys_df, summary_df, progress)
