"""Flight legs and movement events derived from each aircraft's time-ordered track points."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import great_circle_km
from skyledger.functions.times import seconds_between, time_bucket
from skyledger.operators.sequences import consecutive_pairs, label_runs
from skyledger.plans.tracks.points import filter_located_points


def split_into_legs(points: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionise tracks into flight legs, splitting at reception gaps longer than ``max_gap``.

    Such a gap cannot occur within a time bucket of width ``max_gap``, so each bucket is
    pre-aggregated and only the resulting segments are sorted per aircraft.
    """
    record_ts = F.col("record_ts")
    flight = F.col("aircraft_flight")
    position = F.when(F.col("lat").isNotNull(), F.struct(record_ts, "lat", "lon"))
    point_segments = points.select(
        "aircraft_hex",
        time_bucket(record_ts, max_gap).alias("slot"),
        record_ts.alias("start_ts"),
        record_ts.alias("end_ts"),
        F.lit(1).alias("point_count"),
        F.when(flight.isNotNull(), F.struct(record_ts, flight)).alias("first_flight"),
        F.col("aircraft_alt_baro").alias("max_alt_baro"),
        F.col("aircraft_gs").alias("max_gs"),
        F.lit(0.0).alias("distance_km"),
        position.alias("first_fix"),
        position.alias("last_fix"),
    )
    segments = _merge_segments(point_segments, "slot")
    runs = label_runs(segments, ["aircraft_hex"], "start_ts", "end_ts", max_gap)
    return _merge_segments(runs, "run").select(
        "aircraft_hex",
        "start_ts",
        "end_ts",
        "point_count",
        "first_flight.aircraft_flight",
        "max_alt_baro",
        "max_gs",
        "distance_km",
    )


def with_leg_start(points: DataFrame, max_gap: timedelta) -> DataFrame:
    """Add the ``start_ts`` of each point's flight leg. Expects materialized ``points``."""
    bucketed = points.withColumn("slot", time_bucket(F.col("record_ts"), max_gap))
    segments = bucketed.groupBy("aircraft_hex", "slot").agg(
        F.min("record_ts").alias("first"), F.max("record_ts").alias("last")
    )
    start_ts = F.min("first").over(Window.partitionBy("aircraft_hex", "run"))
    runs = label_runs(segments, ["aircraft_hex"], "first", "last", max_gap)
    leg_starts = runs.select("aircraft_hex", "slot", start_ts.alias("start_ts"))
    return bucketed.join(leg_starts, ["aircraft_hex", "slot"]).drop("slot")


def detect_state_changes(points: DataFrame, within: timedelta) -> DataFrame:
    """Detect takeoffs and landings: consecutive air and ground points at most ``within`` apart."""
    state = F.col("air_ground")
    previous = F.col("previous")
    has_changed_state = (state != previous["air_ground"]) & (
        _elapsed_time() <= F.lit(within)
    )
    return _pair_consecutive_points(
        points.filter(state.isin("A", "G")), ["air_ground"], has_changed_state
    ).select(
        "aircraft_hex",
        "record_ts",
        F.when(state == "A", "takeoff").otherwise("landing").alias("movement"),
        previous["record_ts"].alias("previous_ts"),
        "feed",
        "aircraft_flight",
    )


def detect_feed_changes(points: DataFrame, within: timedelta) -> DataFrame:
    """Detect transits: consecutive points from different feeds at most ``within`` apart."""
    left_ts = F.col("previous.record_ts")
    arrived_ts = F.col("record_ts")
    has_changed_feed = (F.col("feed") != F.col("previous.feed")) & (
        _elapsed_time() <= F.lit(within)
    )
    return _pair_consecutive_points(points, ["feed"], has_changed_feed).select(
        "aircraft_hex",
        left_ts.alias("left_ts"),
        arrived_ts.alias("arrived_ts"),
        F.col("previous.feed").alias("from_feed"),
        F.col("feed").alias("to_feed"),
        seconds_between(left_ts, arrived_ts).alias("transit_seconds"),
    )


def detect_speed_violations(points: DataFrame, max_speed_kmh: float) -> DataFrame:
    """Return points whose implied speed from the previous position exceeds ``max_speed_kmh``."""
    distance = great_circle_km(F.col("previous"), F.struct("lat", "lon"))
    hours = seconds_between(F.col("previous.record_ts"), F.col("record_ts")) / 3600
    return _pair_consecutive_points(
        filter_located_points(points), ["lat", "lon"], distance / hours > max_speed_kmh
    ).select(
        "aircraft_hex",
        "record_ts",
        F.col("previous.record_ts").alias("previous_ts"),
        distance.alias("distance_km"),
        (distance / hours).alias("speed_kmh"),
    )


def _pair_consecutive_points(
    points: DataFrame, lag_columns: list[str], condition: Column
) -> DataFrame:
    return consecutive_pairs(
        points, "aircraft_hex", "record_ts", lag_columns, condition
    )


def _elapsed_time() -> Column:
    return F.col("record_ts") - F.col("previous.record_ts")


def _merge_segments(segments: DataFrame, group_column: str) -> DataFrame:
    """Merge the track segments in each group into one, including the distance between them."""
    preceding_window = (
        Window.partitionBy("aircraft_hex", group_column)
        .orderBy("start_ts", "end_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous = segments.withColumn(
        "came_from", F.last("last_fix", ignorenulls=True).over(preceding_window)
    )
    gap_km = F.coalesce(
        great_circle_km(F.col("came_from"), F.col("first_fix")), F.lit(0.0)
    )
    return with_previous.groupBy("aircraft_hex", group_column).agg(
        *(
            F.min(name).alias(name)
            for name in ("start_ts", "first_flight", "first_fix")
        ),
        *(
            F.max(name).alias(name)
            for name in ("end_ts", "last_fix", "max_alt_baro", "max_gs")
        ),
        F.sum("point_count").alias("point_count"),
        F.sum(F.col("distance_km") + gap_km).alias("distance_km"),
    )
