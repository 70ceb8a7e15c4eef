"""Alert jobs and reports over a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal, utc_now
from skyledger.plans.alerts import checks, outliers
from skyledger.plans.alerts.checks import Alert
from skyledger.session import new_scratch_path
from skyledger.sources.inputs import read_input
from skyledger.sources.table import Table

DEFAULT_ALERT = Alert()


def read_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "monitored_values")


def read_fired_checks(spark: SparkSession, data_dir: str, alert: Alert) -> DataFrame:
    return checks.fired_checks(
        checks.breaches_by_check(read_values(spark, data_dir), alert)
    )


def alert_history(
    spark: SparkSession,
    data_dir: str,
    alert: Alert = DEFAULT_ALERT,
    armed_at: datetime | None = None,
    as_of: datetime | None = None,
    look_back: timedelta = timedelta(hours=1),
    path: str | None = None,
) -> DataFrame:
    """Update the check history through ``as_of`` and return recent checks, newest first.

    The update is incremental: only unrecorded checks are evaluated, using only their readings.
    ``as_of`` defaults to now. A new history starts at ``armed_at``, which defaults to the start
    of the ``look_back`` window.
    """
    as_of = as_of or utc_now()
    history = Table(
        spark, path or new_scratch_path(spark, "history"), cluster_by="scheduled_time"
    )
    start_time = armed_at or as_of - look_back
    if (last_check_number := history.position("checks")) is not None:
        start_time = alert.check_time(last_check_number + 1)
    in_range = F.col("record_timestamp").between(
        timestamp_literal(start_time - alert.period), timestamp_literal(as_of)
    )
    breaches = checks.breaches_by_check(
        read_values(spark, data_dir).filter(in_range), alert
    )
    new_checks = checks.check_history(
        checks.fired_checks(breaches), alert, start_time, as_of
    )
    history.append(
        new_checks.select("scheduled_time", "state"),
        {"checks": alert.check_number(as_of)},
    )
    recent_checks = history.read_between(
        timestamp_literal(as_of - look_back), timestamp_literal(as_of)
    )
    return recent_checks.orderBy(F.desc("scheduled_time"))


def alert_catch_up(
    spark: SparkSession,
    data_dir: str,
    alert: Alert = DEFAULT_ALERT,
    down: time = time(2, 0),
    back: time = time(2, 30),
) -> DataFrame:
    """Evaluate the alert across a daily outage, with one catch-up check covering the downtime."""
    return checks.checks_with_catch_up(read_values(spark, data_dir), alert, down, back)


def alert_incidents(
    spark: SparkSession, data_dir: str, alert: Alert = DEFAULT_ALERT
) -> DataFrame:
    """Collapse consecutive fired checks into incidents, so that a long breach is reported once."""
    return checks.incidents(read_fired_checks(spark, data_dir, alert), alert)


def alert_missed_breaches(
    spark: SparkSession, data_dir: str, alert: Alert = DEFAULT_ALERT
) -> DataFrame:
    """List breaches that went undetected because they arrived late or had no timestamp."""
    return checks.missed_breaches(read_values(spark, data_dir), alert)


def monitored_values_insert(
    spark: SparkSession,
    data_dir: str,
    readings: Sequence[tuple[int, int]] = ((1, 1), (2, 101)),
    path: str | None = None,
) -> DataFrame:
    """Write the monitored table and insert the given (id, value) rows, e.g. to test an alert."""
    table = Table(spark, path or new_scratch_path(spark, "monitored_values"))
    table.replace(read_values(spark, data_dir).drop("inserted_at"))
    table.insert_values(readings, columns=["id", "value"])
    return table.read()


def monitored_value_outliers(
    spark: SparkSession,
    data_dir: str,
    watch_from: date = date(2024, 3, 9),
    min_readings: int = 20,
    max_spreads: int = 5,
) -> DataFrame:
    """Compute a baseline for each source and flag outliers among later readings."""
    values = read_values(spark, data_dir)
    return outliers.detect_outliers(values, watch_from, min_readings, max_spreads)
