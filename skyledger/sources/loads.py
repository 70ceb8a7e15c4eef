"""Exactly-once ingestion of source files into tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import islice

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import epoch_micros, from_epoch_micros
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.merge import replace_groups
from skyledger.session import materialize
from skyledger.sources import outcomes
from skyledger.sources.changes import ChangeFeed
from skyledger.sources.outcomes import (
    OUTCOME,
    filter_accepted,
    file_ledger,
    filter_rejected,
    fail_on_rejected,
)
from skyledger.sources.stage import FILES_PER_BATCH, FileSizes, Stage
from skyledger.sources.table import STORED_FILE, Table

FileReader = Callable[[FileSizes], DataFrame]


class LoadTarget:
    """Loaded rows, quarantined records and a ledger of their source files.

    Loaded and quarantined rows are partitions of the same write, so each file is read once and
    committed to both atomically. The ledger is derived from those writes, so a failure before the
    ledger update is harmless. Multiple loads may share a target if they run sequentially. With
    ``strict``, a rejected record or unreadable file fails the load and aborts the current commit.
    ``on_change`` is called after files are ingested.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        strict: bool = False,
        on_change: Callable[[], None] = lambda: None,
    ) -> None:
        self.path = path
        self.records = Table(spark, f"{path}/records", partition_by=OUTCOME)
        self._ledger = ChangeFeed(
            "records", self.records, Table(spark, f"{path}/ledger")
        )
        self._strict, self._on_change = strict, on_change

    def rows(self) -> DataFrame:
        return filter_accepted(self.records.read())

    def quarantine(self) -> DataFrame:
        return filter_rejected(self.records.read())

    def ledger(self, near: DataFrame | None = None) -> DataFrame:
        """Return record counts by outcome for each ingested file, or at least those in ``near``.

        ``file_state`` is read, reloaded, unreadable or passed_over. ``file_version`` is the file's
        modification time at ingestion.
        """
        if self._ledger.target.version == 0:
            return file_ledger(self.records.read())
        stored_df = self._ledger.target.locate(near).drop(STORED_FILE)
        if self._ledger.is_behind():
            return stored_df.union(file_ledger(self._ledger.pending()))
        return stored_df

    def not_taken(self, files: DataFrame) -> DataFrame:
        """Return the rows whose ``filename`` is not in the ledger."""
        if not self.records.has_data():
            return files
        files = materialize(files)
        return files.join(
            self.ledger(near=files.select("filename")), "filename", "left_anti"
        )

    def load_new(
        self,
        stage: Stage,
        listing_df: DataFrame,
        reader: FileReader,
        files_per_commit: int = FILES_PER_BATCH,
    ) -> None:
        """Load the staged files in ``listing_df`` that have not been ingested yet.

        ``reader`` parses files into records with an ``outcome``. Ingested files are never reopened.
        Large loads commit in batches, holding only one batch of filenames in memory at a time.
        Loading in filename order keeps adjacent dates in the same Parquet files.
        """
        initial_version = expected_version = self.records.version

        def append(records: DataFrame) -> None:
            if self.records.version != expected_version:
                raise RuntimeError(f"another load is filling {self.path}")
            self.records.append(records)

        self._ledger.append(file_ledger)
        for files in _iter_sorted_file_batches(
            stage, self.not_taken(listing_df), files_per_commit
        ):
            self._take(stage, files, reader, outcomes.READ, append)
            expected_version = self.records.version
            self._ledger.append(file_ledger)
        if expected_version == 0:
            self._take(stage, [], reader, outcomes.READ, self._create)
        if self.records.version != initial_version:
            self._on_change()

    def reload_rewritten(
        self,
        stage: Stage,
        notifications: DataFrame,
        reader: FileReader,
        update_downstream: Callable[[DataFrame], None],
    ) -> None:
        """Run ``reloading`` and pass any reloaded filenames to ``update_downstream``."""
        with self.reloading(stage, notifications, reader) as filenames:
            if filenames is not None:
                update_downstream(filenames)

    @contextmanager
    def reloading(
        self, stage: Stage, notifications: DataFrame, reader: FileReader
    ) -> Iterator[DataFrame | None]:
        """Replace all records of each file that was overwritten after ingestion.

        A file qualifies if it has a notification (``filename``, ``event_time``) newer than its
        ingested version and its modification time differs from that version. Yields the filenames,
        or None, so the ``with`` block can update downstream tables. The reload is recorded in the
        ledger only after the block completes, so an interrupted run is finished by the next one.
        """
        self._ledger.append(file_ledger)
        newer_notifications = (
            self._file_records()
            .join(notifications, "filename")
            .filter("event_time > file_version")
        )
        candidate_files = materialize(
            newer_notifications.select("filename", "file_version").distinct()
        )
        existing_files = stage.find(candidate_files).join(candidate_files, "filename")
        modified_files = existing_files.filter(_file_version() != F.col("file_version"))
        for files in _iter_sorted_file_batches(stage, modified_files, FILES_PER_BATCH):
            filenames = self._file_table(files, {}).select("filename")
            self._take(
                stage,
                files,
                reader,
                outcomes.RELOADED,
                partial(replace_groups, self.records, filenames),
            )

        reloaded_files = self._file_records().filter(
            F.col("file_state") != outcomes.READ
        )
        pending_files = reloaded_files.join(
            self.ledger(), ["filename", "file_version"], "left_anti"
        )
        filenames = materialize(pending_files.select("filename"))
        if filenames.isEmpty():
            yield None
        else:
            yield filenames
            replace_groups(
                self._ledger.target, filenames, file_ledger(self.records_of(filenames))
            )
            self._on_change()

    def records_of(self, filenames: DataFrame) -> DataFrame:
        """Return the stored records for the given source files."""
        pruned_df = self.records.locate(near=filenames).drop(STORED_FILE)
        return pruned_df.join(broadcast_if_small(filenames), "filename", "left_semi")

    def _create(self, empty_df: DataFrame) -> None:
        self.records.create(empty_df.schema)

    def _file_records(self) -> DataFrame:
        return self.records.read().filter(outcomes.has_outcome(outcomes.FILE))

    def _take(
        self,
        stage: Stage,
        files: list[Row],
        reader: FileReader,
        state: str,
        commit: Callable[[DataFrame], None],
    ) -> None:
        """Commit the files' records. On failure, flag unreadable files and retry, unless strict."""
        states = {
            row.filename: outcomes.PASSED_OVER if row.passed_over else state
            for row in files
        }

        def get_files_to_read() -> FileSizes:
            return {
                row.filename: row.size_bytes
                for row in files
                if states[row.filename] == state
            }

        def read_and_commit() -> None:
            records = (
                fail_on_rejected(reader(get_files_to_read()))
                if self._strict
                else reader(get_files_to_read())
            )
            commit(
                records.unionByName(
                    self._file_table(files, states), allowMissingColumns=True
                )
            )

        try:
            read_and_commit()
        except (PySparkException, Py4JJavaError):
            if self._strict or not (
                unreadable_files := stage.unreadable(get_files_to_read())
            ):
                raise
            states |= dict.fromkeys(unreadable_files, outcomes.UNREADABLE)
            read_and_commit()

    def _file_table(self, files: list[Row], states: dict[str, str]) -> DataFrame:
        columns = {
            "filename": pa.array([row.filename for row in files], pa.string()),
            "file_state": pa.array(
                [states.get(row.filename) for row in files], pa.string()
            ),
            "file_version": pa.array([row.micros for row in files], pa.int64()),
        }
        derived_columns = {
            "file_version": from_epoch_micros(F.col("file_version")),
            OUTCOME: F.lit(outcomes.FILE),
        }
        df = self.records.spark.createDataFrame(pa.table(columns))
        return df.coalesce(1).withColumns(derived_columns)


def _file_version() -> Column:
    """Truncate the file modification time to milliseconds, the precision limit of some listings."""
    micros = epoch_micros(F.col("file_last_modified"))
    return from_epoch_micros(micros - F.pmod(micros, F.lit(1000)))


def _iter_sorted_file_batches(
    stage: Stage, listing_df: DataFrame, batch_size: int
) -> Iterator[list[Row]]:
    derived_columns = {
        "micros": epoch_micros(_file_version()),
        "passed_over": stage.is_passed_over(),
    }
    files = (
        listing_df.withColumns(derived_columns).orderBy("filename").toLocalIterator()
    )
    while batch := list(islice(files, batch_size)):
        yield batch
