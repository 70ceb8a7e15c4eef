"""A periodic threshold alert, evaluated from timestamps in the data rather than the wall clock.

A check at time T covers the readings measured between the previous check and T, inclusive, that
were inserted by T. A reading's own timestamps therefore determine its checks, so all checks in any
time range can be computed in one aggregation, in batch or streaming mode.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import day_of, floor_time, timestamp_literal
from skyledger.operators.joins import skew_aware_join
from skyledger.operators.sequences import merge_runs

TRIGGERED = "TRIGGERED"
CONDITION_FALSE = "CONDITION_FALSE"


@dataclass(frozen=True)
class Alert:
    """An alert checked at every multiple of ``period`` that fires on a value above ``threshold``.

    Without ``overlap``, a reading exactly at a check's time is excluded from the next check.
    """

    name: str = "MONITORED_ALERT"
    threshold: int = 100
    period: timedelta = timedelta(minutes=1)
    overlap: bool = True

    def is_breach(self) -> Column:
        return F.col("value") > self.threshold

    def first_check(self) -> Column:
        """Return the time of the first check at or after a reading's timestamp."""
        event_time = F.col("record_timestamp")
        is_on_boundary = floor_time(event_time, self.period) == event_time
        return F.when(is_on_boundary, event_time).otherwise(self._next_check())

    def last_check(self) -> Column:
        """Return the time of the last check whose window includes a reading."""
        return self._next_check() if self.overlap else self.first_check()

    def check_number(self, timestamp: datetime) -> int:
        """Return the index of the last check at or before ``timestamp``, counting from year 1."""
        return (timestamp - datetime.min) // self.period

    def check_time(self, number: int) -> datetime:
        return datetime.min + number * self.period

    def _next_check(self) -> Column:
        return floor_time(F.col("record_timestamp"), self.period) + F.lit(self.period)


def breaches_by_check(readings: DataFrame, alert: Alert) -> DataFrame:
    """Return one row per breach and check that covers it, for ``fired_checks`` to aggregate."""
    assigned = _assign_readings_to_checks(
        readings.filter(alert.is_breach()), alert.first_check(), alert.last_check()
    )
    return assigned.select(
        "scheduled_time",
        F.lit(1).alias("breach_count"),
        F.col("value").alias("max_value"),
    )


def readings_per_check(readings: DataFrame, alert: Alert) -> DataFrame:
    """Count the readings and breaches covered by each check."""
    assigned = _assign_readings_to_checks(
        readings, alert.first_check(), alert.last_check()
    )
    return assigned.groupBy("scheduled_time").agg(
        F.count("*").alias("rows_seen"),
        F.count_if(alert.is_breach()).alias("breach_count"),
    )


def fired_checks(sightings: DataFrame) -> DataFrame:
    """Aggregate the output of ``breaches_by_check``, or of this function, to one row per check."""
    return sightings.groupBy("scheduled_time").agg(
        F.sum("breach_count").alias("breach_count"),
        F.max("max_value").alias("max_value"),
    )


def check_history(
    fired: DataFrame, alert: Alert, start: datetime, end: datetime
) -> DataFrame:
    """Return every check from ``start`` to ``end`` with its ``state``, left-joined to ``fired``."""
    start += -(start - datetime.min) % alert.period
    schedule = fired.sparkSession.range(
        max((end - start) // alert.period + 1, 0)
    ).select(
        (timestamp_literal(start) + F.col("id") * F.lit(alert.period)).alias(
            "scheduled_time"
        )
    )
    state = F.when(F.col("breach_count") > 0, TRIGGERED).otherwise(CONDITION_FALSE)
    checks = schedule.join(fired, "scheduled_time", "left")
    return checks.select("scheduled_time", state.alias("state"), *fired.columns[1:])


def checks_with_catch_up(
    readings: DataFrame, alert: Alert, outage_start: time, outage_end: time
) -> DataFrame:
    """Return the fired checks, assuming those in ``[outage_start, outage_end)`` fail every day.

    The check at ``outage_end`` covers everything since the last successful one (``range_start``).
    Both times must align with the alert's schedule; the outage may span midnight.
    """
    day = timedelta(days=1)
    offset = datetime.combine(datetime.min, outage_start) - datetime.min
    duration = (
        datetime.combine(datetime.min, outage_end) - datetime.min - offset
    ) % day

    def get_outage_end(check_time: Column) -> Column:
        """Return the end of the latest outage that began at or before ``check_time``."""
        return floor_time(check_time - F.lit(offset), day) + F.lit(offset + duration)

    first_check, last_check = (
        F.greatest(c, get_outage_end(c))
        for c in (alert.first_check(), alert.last_check())
    )
    assigned = _assign_readings_to_checks(
        readings.filter(alert.is_breach()), first_check, last_check
    )
    check_time = F.col("scheduled_time")
    lookback = F.when(
        check_time == get_outage_end(check_time), F.lit(duration + alert.period)
    )
    return assigned.groupBy(check_time).agg(
        (check_time - lookback.otherwise(F.lit(alert.period))).alias("range_start"),
        F.count("*").alias("breach_count"),
    )


def incidents(fired: DataFrame, alert: Alert) -> DataFrame:
    """Merge consecutive fired checks into incidents.

    Runs are merged within each day first; only those adjoining midnight are merged across days.
    """
    first_check = F.col("first_check")
    last_check = F.col("last_check")
    period = F.lit(alert.period)
    agg_exprs = [
        F.sum("check_count").alias("check_count"),
        F.sum("breach_count").alias("breach_count"),
        F.max("max_value").alias("max_value"),
    ]
    check_time = F.col("scheduled_time")
    runs = fired.withColumns(
        {"first_check": check_time, "last_check": check_time, "check_count": F.lit(1)}
    )
    is_within_day = day_of(first_check - period) == day_of(last_check + period)
    for partition_key in (
        day_of(first_check),
        F.when(is_within_day, day_of(first_check)),
    ):
        keyed_runs = runs.withColumn("lane", partition_key)
        runs = merge_runs(
            keyed_runs, ["lane"], "first_check", "last_check", alert.period, agg_exprs
        )
    return runs.drop("lane")


def missed_breaches(readings: DataFrame, alert: Alert) -> DataFrame:
    """Return undetected breaches, with the reason and whether their last check fired anyway."""
    last_check = F.col("last_check")
    reason = F.when(last_check.isNull(), "no_timestamp").when(
        F.col("inserted_at") > last_check, "late"
    )
    breaches = readings.filter(alert.is_breach()).withColumn(
        "last_check", alert.last_check()
    )
    fired = breaches_by_check(readings, alert).select(
        F.col("scheduled_time").alias("last_check"), F.lit(True).alias("fired")
    )
    missed = skew_aware_join(
        breaches.filter(reason.isNotNull()), fired.distinct(), "last_check", "left"
    )
    return missed.select(
        *readings.columns,
        reason.alias("reason"),
        last_check,
        F.when(last_check.isNotNull(), F.col("fired").isNotNull()).alias("check_fired"),
    )


def _assign_readings_to_checks(readings: DataFrame, *check_times: Column) -> DataFrame:
    """Explode each reading to one row per distinct check time at or after its ``inserted_at``."""
    exploded = readings.withColumn(
        "scheduled_time", F.explode(F.array_distinct(F.array(*check_times)))
    )
    return exploded.filter(F.col("inserted_at") <= F.col("scheduled_time"))
