"""An exactly-once consumer of new rows in the flat feed's raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.feeds.raw import with_hexid
from skyledger.sources.changes import ChangeFeed
from skyledger.sources.loads import LoadTarget
from skyledger.sources.outcomes import filter_accepted
from skyledger.sources.table import Progress, Table


class RawConsumer:
    """Change feed consumer that stores its offset and a log of each batch's rows at ``path``."""

    def __init__(self, flat_raw: LoadTarget, path: str) -> None:
        self._log = Table(flat_raw.records.spark, path)
        self._changes = ChangeFeed("flat_raw", flat_raw.records, self._log)

    def is_tracking(self) -> bool:
        return self._log.position(self._changes.name) is not None

    def start_tracking(self) -> None:
        """Start tracking changes, skipping rows already in the raw table."""
        self._log.create(_to_log_rows(self._changes.source.read(), 0).schema)
        self._changes.start_now()

    def pending(self) -> DataFrame:
        """Return the raw rows in the next batch without consuming them."""
        return filter_accepted(self._changes.pending())

    def take(self) -> None:
        """Log pending rows under the next ``take_number`` and advance the offset in one commit."""
        batch_progress = {"takes": (self._log.position("takes") or 0) + 1}

        def log_batch(records: DataFrame, progress: Progress) -> None:
            self._log.append(
                _to_log_rows(records, batch_progress["takes"]),
                {**progress, **batch_progress},
            )

        self._changes.consume(log_batch)
        if not self._log.has_applied(batch_progress):
            self._log.mark(batch_progress)

    def taken(self) -> DataFrame:
        return self._log.read()


def _to_log_rows(records: DataFrame, batch_number: int) -> DataFrame:
    batch_number_col = F.lit(batch_number).cast("long").alias("take_number")
    return with_hexid(filter_accepted(records)).drop("v").select(batch_number_col, "*")
