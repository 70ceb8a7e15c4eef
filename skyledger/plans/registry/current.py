"""A table with the current registration of each tail number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.merge import upsert
from skyledger.sources.table import Table

UNCHANGED = "unchanged"
INSERTED = "inserted"
UPDATED = "updated"


class CurrentRegistrations:
    """The latest record per ``n_number`` by action date, with ties going to the latest source line.

    ``start`` and ``merge`` take master rows with lineage columns. ``merge_action`` records whether
    a tail number has been inserted, updated or left unchanged since the initial load.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path, cluster_by="n_number")

    def start(self, snapshot: DataFrame) -> None:
        self._table.replace(
            _get_latest_registrations(_with_merge_action(snapshot, UNCHANGED))
        )

    def merge(self, changes: DataFrame) -> None:
        """Upsert the changes by tail number. The merge is idempotent."""
        upsert(
            self._table,
            _with_merge_action(changes, INSERTED),
            ["n_number"],
            _get_latest_registrations,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("filename", "line_number")


def _with_merge_action(rows: DataFrame, action: str) -> DataFrame:
    return rows.filter(F.col("n_number").isNotNull()).withColumn(
        "merge_action", F.lit(action)
    )


def _get_latest_registrations(rows: DataFrame) -> DataFrame:
    value_columns = [
        name for name in rows.columns if name not in ("n_number", "merge_action")
    ]
    sort_key = F.struct("last_action_date", "filename", "line_number")
    action = F.when(
        F.min("merge_action") == F.max("merge_action"), F.min("merge_action")
    )
    latest_records = rows.groupBy("n_number").agg(
        F.max_by(F.struct(*value_columns), sort_key).alias("winner"),
        action.otherwise(UPDATED).alias("merge_action"),
    )
    return latest_records.select("n_number", "winner.*", "merge_action")
