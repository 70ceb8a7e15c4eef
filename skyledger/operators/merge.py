"""Row-level upserts, inserts and deletes on a stored table.

Each operator finds the files containing the affected keys, skipping files that cannot match
(see ``Layout.near``), and rewrites only those files in one commit. An operation whose ``progress``
has already been applied is a no-op, so replaying a batch is idempotent.
Key comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.session import materialize
from skyledger.sources.table import STORED_FILE, Progress, Table


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    progress: Progress | None = None,
) -> None:
    """Upsert ``changes`` into the table.

    ``combine`` reduces the rows of each key and preserves its input columns. If its result does
    not depend on how the input is split, the table is independent of batching and arrival order.
    """
    if table.has_applied(progress):
        return
    if not table.has_data():
        table.append(combine(changes), progress)
        return
    changes = materialize(combine(changes))
    files = _find_matching_files(table, changes.select(*keys))
    if files:
        changes = combine(table.read_files(files).unionByName(changes))
    table.swap_files(files, changes, progress)


def insert_new(table: Table, rows: DataFrame, progress: Progress | None = None) -> None:
    """Deduplicate ``rows`` and append those not already in the table."""
    if table.has_applied(progress):
        return
    rows = rows.distinct()
    if table.has_data():
        rows = materialize(rows)
        rows = _filter_by_keys(
            rows, table.locate(near=rows).drop(STORED_FILE), "left_anti"
        )
    table.append(rows, progress)


def replace_groups(
    table: Table, groups: DataFrame, rows: DataFrame, progress: Progress | None = None
) -> None:
    """Replace all stored rows that match a key in ``groups`` with ``rows``."""
    if table.has_applied(progress):
        return
    files = _find_matching_files(table, groups)
    unmatched = _filter_by_keys(table.read_files(files), groups, "left_anti")
    table.swap_files(files, unmatched.unionByName(rows), progress)


def delete_matching(table: Table, keys_df: DataFrame) -> None:
    """Delete the stored rows that match a key in ``keys_df``. Nothing is written if none match."""
    keys_df = materialize(keys_df.distinct())
    files = _find_matching_files(table, keys_df)
    if files:
        table.swap_files(
            files, _filter_by_keys(table.read_files(files), keys_df, "left_anti")
        )


def read_matching(table: Table, keys_df: DataFrame) -> DataFrame:
    """Read the stored rows that match a key in ``keys_df``."""
    return _filter_by_keys(table.locate(near=keys_df), keys_df, "left_semi").drop(
        STORED_FILE
    )


def read_since(table: Table, timestamps: DataFrame) -> DataFrame:
    """Read a time-clustered table from the minimum of the first ``timestamps`` column onward."""
    earliest = timestamps.agg(F.min(timestamps[0]).cast("string")).first()[0]
    return table.read_between(
        F.lit(earliest).cast("timestamp_ntz"), timestamp_literal(datetime.max)
    )


def _find_matching_files(table: Table, keys_df: DataFrame) -> list[str]:
    matches = _filter_by_keys(table.locate(near=keys_df), keys_df, "left_semi")
    return [file for (file,) in matches.select(STORED_FILE).distinct().collect()]


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_condition = " AND ".join(
        f"kept.`{name}` <=> wanted.`{name}`" for name in keys_df.columns
    )
    return df.alias("kept").join(keys_df.alias("wanted"), F.expr(join_condition), how)
