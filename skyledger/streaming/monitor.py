"""End-to-end alert monitoring: run scheduled checks, record history and write to the outbox."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import (
    EPOCH,
    epoch_micros,
    timestamp_literal,
    to_utc_ntz,
    utc_now,
)
from skyledger.plans.alerts.checks import Alert, check_history, readings_per_check
from skyledger.plans.alerts.messages import Destination, outgoing_messages
from skyledger.sources.table import Progress, Table
from skyledger.streaming.job import StreamJob

# Progress key for the history and outbox tables; its value is the last check number they cover.
_CHECKS = "checks"


class AlertMonitor:
    """An alert that runs from ``armed_at`` (by default its first start) up to ``until``, if given.

    Readings must arrive in insertion order. Each counts toward the checks whose window contains it.
    A check is finalized once a reading inserted after it arrives: it is appended to the history,
    whether or not it fired, and its messages to the outbox. Both tables are append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        alert: Alert,
        destinations: Sequence[Destination],
        armed_at: datetime | None = None,
        until: datetime | None = None,
    ) -> None:
        self.path = path
        self.alert = alert
        self.destinations = destinations
        self.armed_at = armed_at or utc_now()
        self.until = until or datetime.max
        self.history, self.outbox, self._counts = (
            Table(spark, f"{path}/{name}", cluster_by="scheduled_time")
            for name in ("history", "outbox", "counts")
        )

    def job(
        self, readings_df: DataFrame, delivered_within: timedelta | None = None
    ) -> StreamJob:
        """Build the monitoring job for a stream of readings.

        ``delivered_within`` is a guaranteed maximum delay between insertion and delivery. If set,
        processing time also finalizes checks, so a running job records them even when idle.
        """
        if delivered_within is not None:
            heartbeat_df = (
                readings_df.sparkSession.readStream.format("rate")
                .option("numPartitions", 1)
                .load()
            )
            cutoff_time = to_utc_ntz(F.col("timestamp")) - F.lit(delivered_within)
            readings_df = readings_df.unionByName(
                heartbeat_df.select(cutoff_time.alias("inserted_at")), True
            )
        return StreamJob(readings_df, self._apply, self.history.read, self.path)

    def close_through(self, cutoff_time: datetime) -> None:
        """Finalize checks up to ``cutoff_time``. All readings inserted by then must have been read."""
        last_check = self.alert.check_number(min(cutoff_time, self.until))
        start_time = self._first_open_check(self.history)
        if self.history.version and self.alert.check_time(last_check) < start_time:
            return
        last_check = max(
            last_check, self.alert.check_number(start_time - timedelta.resolution)
        )
        time_range = timestamp_literal(start_time), timestamp_literal(
            self.alert.check_time(last_check)
        )
        totals = (F.sum(name).alias(name) for name in ("rows_seen", "breach_count"))
        counts_df = (
            self._counts.read_between(*time_range)
            .groupBy("scheduled_time")
            .agg(*totals)
        )

        is_pending = F.col("scheduled_time") >= timestamp_literal(
            self._first_open_check(self.outbox)
        )
        fired_df = counts_df.filter(is_pending & (F.col("breach_count") > 0))
        self.outbox.append(
            outgoing_messages(fired_df, self.alert, self.destinations),
            {_CHECKS: last_check},
        )

        messages_by_check = self.outbox.read_between(*time_range).groupBy(
            "scheduled_time"
        )
        messages_by_check = messages_by_check.agg(F.count("*").alias("message_count"))
        counts_df = counts_df.join(messages_by_check, "scheduled_time", "left")
        checks_df = check_history(
            counts_df, self.alert, start_time, self.alert.check_time(last_check)
        )
        self.history.append(checks_df.fillna(0), {_CHECKS: last_check})

    def checks_between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the recorded checks in a time range, newest first. Defaults to the last hour."""
        end = end or utc_now()
        checks_df = self.history.read_between(
            timestamp_literal(start or end - timedelta(hours=1)), timestamp_literal(end)
        )
        return checks_df.orderBy(F.desc("scheduled_time"))

    def _apply(self, batch_df: DataFrame, progress: Progress) -> None:
        self._counts.append(readings_per_check(batch_df, self.alert), progress)
        latest_micros = batch_df.agg(epoch_micros(F.max("inserted_at"))).first()[0]
        # Exclude the latest timestamp, since more readings with that timestamp may still arrive.
        self.close_through(EPOCH + timedelta(microseconds=(latest_micros or 0) - 1))

    def _first_open_check(self, table: Table) -> datetime:
        last_check = table.position(_CHECKS)
        return (
            self.armed_at
            if last_check is None
            else self.alert.check_time(last_check + 1)
        )
