"""Streaming tables built from observations (see ``plans.feeds.conform.observations``)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import normalize_id
from skyledger.functions.times import (
    EPOCH,
    day_of,
    floor_time,
    timestamp_literal,
    time_bucket,
)
from skyledger.operators.merge import insert_new, read_since, replace_groups, upsert
from skyledger.operators.sequences import merge_runs
from skyledger.plans.feeds.conform import POSITION_COLUMNS
from skyledger.plans.ownership.fleets import registered_names
from skyledger.plans.tracks.points import PRECEDENCE_COLUMNS, select_candidate_points
from skyledger.session import materialize
from skyledger.sources.changes import ChangeFeed
from skyledger.sources.table import Progress, Table
from skyledger.streaming.job import StreamJob
from skyledger.streaming.summary import IncrementalSummary

# Transponder codes for unlawful interference, radio failure and general emergency.
EMERGENCY_SQUAWKS = (7500, 7600, 7700)


def distinct_positions(observations: DataFrame, path: str) -> StreamJob:
    """Deduplicate and store observations, with no cutoff for late-arriving rows or duplicates."""
    table = Table(observations.sparkSession, path, cluster_by="record_ts")
    stream = observations.dropna(subset=["aircraft_hex", "record_ts"]).select(
        *POSITION_COLUMNS
    )

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        insert_new(table, batch, progress)

    return StreamJob(
        stream.drop("filename", "file_row_number"), process_batch, table.read, path
    )


def aircraft_state(observations: DataFrame, path: str) -> StreamJob:
    """Upsert each aircraft's first-seen timestamp and latest point.

    Late-arriving points never overwrite newer ones.
    """
    table = Table(observations.sparkSession, path, cluster_by="aircraft_hex")
    event_time = F.col("record_ts")
    value_cols = ("aircraft_flight", "lat", "lon", "aircraft_alt_baro", "air_ground")
    # Ordering by age makes min(point) the latest point, with the same tie-breakers as track points.
    age = (timestamp_literal(EPOCH) - event_time).cast("decimal(18,6)").alias("age")
    stream = select_candidate_points(observations).select(
        "aircraft_hex",
        event_time.alias("first_seen"),
        event_time.alias("last_seen"),
        F.struct(age, *PRECEDENCE_COLUMNS, *value_cols).alias("point"),
    )

    def merge_state(df: DataFrame) -> DataFrame:
        return df.groupBy("aircraft_hex").agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("point").alias("point"),
        )

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        upsert(table, batch, ["aircraft_hex"], merge_state, progress)

    def read_state() -> DataFrame:
        point_fields = (f"point.{name}" for name in ("feed", *value_cols))
        return table.read().select(
            "aircraft_hex", "first_seen", "last_seen", *point_fields
        )

    return StreamJob(stream, process_batch, read_state, path)


def hourly_traffic(observations: DataFrame, path: str) -> StreamJob:
    """Aggregate traffic per feed and hour. Late-arriving files update only the affected hours."""
    group_keys = ["feed", "hour_start"]
    stream = observations.filter(F.col("record_ts").isNotNull()).select(
        "feed",
        floor_time(F.col("record_ts"), timedelta(hours=1)).alias("hour_start"),
        "aircraft_hex",
        "air_ground",
        "aircraft_alt_baro",
    )

    def merge_partial_aggs(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy(*group_keys).agg(
            F.sum("positions").alias("position_count"),
            F.sum("airborne").alias("airborne_count"),
            F.count_distinct("aircraft_hex").alias("aircraft_count"),
            F.max("highest").alias("max_alt_baro"),
        )

    summary = IncrementalSummary(
        stream.sparkSession, path, group_keys, "hour_start", merge_partial_aggs
    )

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        partial_aggs = batch.groupBy(*group_keys, "aircraft_hex").agg(
            F.count("*").alias("positions"),
            F.count_if(F.col("air_ground") == "A").alias("airborne"),
            F.max("aircraft_alt_baro").alias("highest"),
        )
        summary.add(partial_aggs, progress)

    return StreamJob(stream, process_batch, summary.read, path)


def owner_activity(observations: DataFrame, master: DataFrame, path: str) -> StreamJob:
    """Maintain daily position and aircraft counts for each owner.

    Registered names are snapshotted when the job is first created, so every batch joins against
    the same lookup table, even after a restart.
    """
    spark = observations.sparkSession
    group_keys = ["name", "day"]
    owner_lookup = Table(spark, f"{path}/registered_names")
    if owner_lookup.version == 0:
        owner_lookup.replace(registered_names(master))

    def merge_partial_aggs(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy(*group_keys).agg(
            F.sum("positions").alias("position_count"),
            F.count_distinct("aircraft_hex").alias("aircraft_count"),
            F.min("earliest").alias("first_seen"),
            F.max("latest").alias("last_seen"),
        )

    summary = IncrementalSummary(spark, path, group_keys, "day", merge_partial_aggs)

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        daily_activity = batch.groupBy(
            "aircraft_hex", day_of(F.col("record_ts")).alias("day")
        ).agg(
            F.count("*").alias("positions"),
            F.min("record_ts").alias("earliest"),
            F.max("record_ts").alias("latest"),
        )
        summary.add(daily_activity.join(owner_lookup.read(), "aircraft_hex"), progress)

    stream = observations.select("aircraft_hex", "record_ts").dropna()
    return StreamJob(stream, process_batch, summary.read, path)


def emergency_episodes(
    observations: DataFrame, path: str, session_gap: timedelta
) -> StreamJob:
    """Sessionize emergency reports into episodes per aircraft and squawk code.

    A gap of at least ``session_gap`` starts a new episode. Deduplicated reports are merged with
    the stored episodes as time intervals, so a late report can extend an episode or merge two
    without rereading older reports. Episodes that ended well before a batch's earliest report
    are also skipped.
    """
    spark = observations.sparkSession
    keys = ["aircraft_hex", "aircraft_squawk"]
    time_col = "record_ts"
    reports = Table(spark, f"{path}/reports", cluster_by=time_col)
    episodes = Table(spark, f"{path}/episodes", cluster_by="end_ts")
    stream = (
        observations.filter(F.col("aircraft_squawk").isin(*EMERGENCY_SQUAWKS))
        .withColumn("aircraft_hex", normalize_id(F.col("aircraft_hex")))
        .select(*keys, time_col)
        .dropna()
    )

    def merge_intervals(intervals: DataFrame) -> DataFrame:
        aggregations = [F.sum("report_count").alias("report_count")]
        max_gap = session_gap - timedelta.resolution
        return merge_runs(intervals, keys, "start_ts", "end_ts", max_gap, aggregations)

    def update_episodes(new_reports: DataFrame, progress: Progress) -> None:
        intervals = new_reports.groupBy(
            *keys, time_bucket(F.col(time_col), session_gap).alias("slot")
        ).agg(
            F.min(time_col).alias("start_ts"),
            F.max(time_col).alias("end_ts"),
            F.count("*").alias("report_count"),
        )
        intervals = materialize(intervals.drop("slot"))
        if not episodes.has_data():
            episodes.append(merge_intervals(intervals), progress)
            return
        time_bounds = intervals.groupBy(*keys).agg(
            (F.min("start_ts") - F.lit(session_gap)).alias("earliest"),
            (F.max("end_ts") + F.lit(session_gap)).alias("latest"),
        )
        candidates = read_since(episodes, time_bounds.select("earliest")).join(
            time_bounds, keys
        )
        affected = candidates.filter("end_ts > earliest AND start_ts < latest").drop(
            "earliest", "latest"
        )
        affected = materialize(affected)
        merged = merge_intervals(affected.unionByName(intervals))
        replace_groups(episodes, affected.select(*keys, "end_ts"), merged, progress)

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        insert_new(reports, batch, progress)
        ChangeFeed("reports", reports, episodes).consume(update_episodes)

    return StreamJob(stream, process_batch, episodes.read, path)
