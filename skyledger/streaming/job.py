"""Shared micro-batch runner for the streaming jobs.

Feed files can arrive days late and results must still be exact, which rules out a watermark, and
without one Spark's state store would grow unbounded. The jobs therefore keep their state in stored
tables: each batch is aggregated and merged into the affected files, in a commit that also records
the batch ID and checkpoint ID. These IDs are used to detect and skip a batch replayed after a crash,
and a table rejects batches from any other checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.session import scratch_scope
from skyledger.sources.filesystem import Location
from skyledger.sources.table import STREAM_PREFIX, Progress


@dataclass(frozen=True)
class StreamJob:
    """A stream, its micro-batch handler, and a function to ``read`` the current result.

    The checkpoint is stored under ``path``. To resume a job, recreate it with the same path.
    Set ``looks_around`` if the handler discovers work outside its stream, so that ``catch_up`` calls
    it even when there is no new batch.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, Progress], None]
    read: Callable[[], DataFrame]
    path: str
    every: str = "1 minute"
    looks_around: bool = False

    def catch_up(self) -> None:
        """Process all available data, then stop. The job's tables exist once this returns."""
        commits_dir = self._checkpoint().child("commits")
        previous_commit = commits_dir.last_name("[0-9]*") if self.looks_around else None
        self._writer().trigger(availableNow=True).start().awaitTermination()
        if commits_dir.last_name("[0-9]*") == previous_commit:
            with scratch_scope():
                self.apply(
                    self.stream.sparkSession.createDataFrame([], self.stream.schema), {}
                )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start a long-running query that polls for new data at the trigger interval."""
        return (
            self._writer()
            .trigger(processingTime=trigger_interval or self.every)
            .start()
        )

    def _checkpoint(self) -> Location:
        return Location(self.stream.sparkSession, f"{self.path}/checkpoint")

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.option(
            "checkpointLocation", self._checkpoint().uri
        )
        return writer.foreachBatch(self._apply_batch)

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        checkpoint_id = json.loads(self._checkpoint().child("metadata").read_text())[
            "id"
        ]
        with scratch_scope():
            self.apply(batch_df, {STREAM_PREFIX + checkpoint_id: batch_id})
