"""Reports that depend on the current date, pinned to dates within the sample data's range."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.alerts import queries as alerts
from skyledger.plans.weather import queries as weather

MONITORED_WEEK = datetime(2024, 3, 4), datetime(2024, 3, 11)


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store checks for the week of 4 March 2024 and return the last hour's checks, newest first."""
    armed_at, as_of = MONITORED_WEEK
    return alerts.alert_history(spark, data_dir, armed_at=armed_at, as_of=as_of)


def weather_last_march(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one location's daily temperatures for the previous March, as of 1 June 2023."""
    return weather.weather_last_march(spark, data_dir, as_of=date(2023, 6, 1))
