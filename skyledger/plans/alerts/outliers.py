"""Outlier detection against per-source baselines, for anomalies a fixed threshold would miss."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.operators.joins import skew_aware_join
from skyledger.operators.order_statistics import exact_medians, sorted_histogram
from skyledger.session import materialize


def compute_baselines(readings: DataFrame, min_readings: int) -> DataFrame:
    """Compute each source's median (``baseline``) and median absolute deviation (``spread``).

    ``spread`` is at least 1. Unlike the mean and standard deviation, both are robust to spikes in
    the history.
    """
    median = (F.col("lower").cast("decimal(22,1)") + F.col("upper")) / 2
    value_histogram = sorted_histogram(readings, "id", "value")
    baselines = materialize(
        exact_medians(value_histogram, "id", "value")
        .filter(F.col("row_count") >= min_readings)
        .select("id", median.cast("decimal(21,1)").alias("baseline"))
    )
    abs_deviation = F.abs(F.col("value") - F.col("baseline"))
    deviations = value_histogram.join(baselines, "id").withColumn(
        "deviation", abs_deviation
    )
    deviation_histogram = sorted_histogram(
        deviations, "id", "deviation", weight="frequency"
    )
    spreads = exact_medians(deviation_histogram, "id", "deviation").select(
        "id", F.greatest(median, F.lit(1)).cast("decimal(23,2)").alias("spread")
    )
    return baselines.join(spreads, "id")


def detect_outliers(
    df: DataFrame, start_date: date, min_readings: int, spread_multiplier: int
) -> DataFrame:
    """Return readings more than ``spread_multiplier * spread`` from their source's baseline.

    Baselines are computed from readings before ``start_date`` and applied from that date onward.
    """
    readings = df.select("id", "record_timestamp", "value").dropna()
    is_history = F.col("record_timestamp") < timestamp_literal(start_date)
    baselines = compute_baselines(readings.filter(is_history), min_readings)
    baseline = F.col("baseline")
    spread = F.col("spread")
    return (
        skew_aware_join(readings.filter(~is_history), baselines, "id")
        .filter(F.abs(F.col("value") - baseline) > spread_multiplier * spread)
        .select(*readings.columns, baseline.cast("double"), spread.cast("double"))
    )
