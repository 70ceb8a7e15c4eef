"""Fleet composition and activity by owner.

Positions are pre-aggregated to one row per aircraft and period before joining to the registry.
This keeps the joins small and avoids skew from aircraft that report far more often than others.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import (
    day_of,
    timestamp_literal,
    month_of,
    seconds_between,
)
from skyledger.operators.joins import as_of_join, skew_aware_join
from skyledger.operators.ranking import first_per_key, top_per_key
from skyledger.plans.ownership.enrich import aircraft_details, with_details
from skyledger.plans.registry.tables import Registry, latest_line_order


def registered_names(master: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``aircraft_hex`` and owner ``name``."""
    pairs = master.select(F.col("mode_s_hex_code").alias("aircraft_hex"), "name")
    return pairs.dropna().distinct()


def fleet_sizes(positions: DataFrame, master: DataFrame) -> DataFrame:
    """Count distinct aircraft per owner and year."""
    counts = _count_positions_by_owner(
        positions, master, F.year("record_ts").cast("long").alias("year")
    )
    return counts.groupBy("name", "year").agg(F.count("*").alias("aircraft_count"))


def daily_owner_counts(positions: DataFrame, master: DataFrame) -> DataFrame:
    """Count distinct owners per day with traffic. Days with only unregistered aircraft get 0."""
    counts = _count_positions_by_owner(
        positions, master, day_of(F.col("record_ts")).alias("day"), "left"
    )
    return counts.groupBy("day").agg(F.count_distinct("name").alias("owner_count"))


def owners_seen_on(positions: DataFrame, master: DataFrame, day: date) -> DataFrame:
    """Return aircraft and position counts for each owner with aircraft observed on ``day``."""
    record_ts = F.col("record_ts")
    day_positions = positions.filter(
        (record_ts >= timestamp_literal(day))
        & (record_ts < timestamp_literal(day + timedelta(days=1)))
    )
    return (
        _count_positions_by_owner(day_positions, master, day_of(record_ts).alias("day"))
        .groupBy("day", "name")
        .agg(
            F.count("*").alias("aircraft_count"), F.sum("count").alias("position_count")
        )
    )


def top_owners(positions: DataFrame, master: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` owners, ranked by aircraft count and then position count."""
    owners = (
        _count_positions_by_owner(
            positions, master, month_of(F.col("record_ts")).alias("month")
        )
        .groupBy("month", "name")
        .agg(
            F.count("*").alias("aircraft_count"), F.sum("count").alias("position_count")
        )
    )
    order_by = [F.desc("aircraft_count"), F.desc("position_count"), "name"]
    return top_per_key(owners, ["month"], order_by, top_n, "owner_rank").select(
        "month",
        F.col("owner_rank").cast("long"),
        "name",
        "aircraft_count",
        "position_count",
    )


def fleet_changes(
    positions: DataFrame, master: DataFrame, earlier_year: int, later_year: int
) -> DataFrame:
    """Count each owner's aircraft flown in both years, only the later and only the earlier."""
    year = F.year("record_ts")
    aircraft = (
        positions.filter(year.isin(earlier_year, later_year))
        .groupBy("aircraft_hex")
        .agg(
            F.bool_or(year == earlier_year).alias("before"),
            F.bool_or(year == later_year).alias("after"),
        )
    )
    in_earlier_year = F.col("before")
    in_later_year = F.col("after")
    owner_aircraft = skew_aware_join(registered_names(master), aircraft, "aircraft_hex")
    return owner_aircraft.groupBy("name").agg(
        F.count_if(in_earlier_year & in_later_year).alias("kept_count"),
        F.count_if(~in_earlier_year).alias("added_count"),
        F.count_if(~in_later_year).alias("dropped_count"),
    )


def fleet_mix(positions: DataFrame, registry: Registry) -> DataFrame:
    """Roll up enriched row, aircraft and owner counts by model, by manufacturer and in total."""
    row_count = F.col("count")
    horsepower = F.col("horsepower")
    level = F.get(
        F.lit(["model", "mfr", "total"]), F.grouping("mfr") + F.grouping("model")
    )
    mean_horsepower = F.sum(horsepower.cast("double") * row_count) / F.sum(
        F.when(horsepower.isNotNull(), row_count)
    )
    # Spark's rollup omits the grand total for empty input, so add a zero-count placeholder row.
    placeholder = positions.sparkSession.sql("SELECT CAST(NULL AS string), 0")
    summary = (
        positions.groupBy("aircraft_hex")
        .count()
        .union(placeholder)
        .transform(with_details, aircraft_details(registry))
        .rollup("mfr", "model")
        .agg(
            level.alias("level"),
            F.sum(row_count).alias("row_count"),
            F.count_distinct("aircraft_hex").alias("aircraft_count"),
            F.count_distinct("name").alias("owner_count"),
            F.max("no_seats").alias("max_seats"),
            mean_horsepower.alias("mean_horsepower"),
        )
        .filter("row_count > 0 OR level = 'total'")
    )
    return summary.select("level", *summary.drop("level").columns)


def find_unregistered_aircraft(points: DataFrame, master: DataFrame) -> DataFrame:
    """Find aircraft in the track points with no registration, matching case-insensitively."""
    registered = master.select(
        F.upper("mode_s_hex_code").alias("aircraft_hex")
    ).distinct()
    flight = F.when(
        F.col("aircraft_flight").isNotNull(), F.struct("record_ts", "aircraft_flight")
    )
    unregistered = skew_aware_join(points, registered, "aircraft_hex", "left_anti")
    return unregistered.groupBy("aircraft_hex").agg(
        F.count("*").alias("point_count"),
        F.count_distinct(day_of(F.col("record_ts"))).alias("day_count"),
        F.min("record_ts").alias("first_seen"),
        F.max("record_ts").alias("last_seen"),
        F.max(flight)["aircraft_flight"].alias("last_flight"),
    )


def registrations_as_of(points: DataFrame, master: DataFrame) -> DataFrame:
    """Return each aircraft's latest registration and its status as of each day it was observed."""
    daily_counts = points.groupBy(
        "aircraft_hex", day_of(F.col("record_ts")).alias("day")
    ).agg(F.count("*").alias("point_count"))
    status = (
        F.when(F.col("cert_issue_date").isNull(), "none")
        .when(F.col("expiration_date") < F.col("day"), "expired")
        .otherwise("valid")
    )
    return _with_registration(daily_counts, master).withColumn("status", status)


def flight_hours(legs: DataFrame, master: DataFrame) -> DataFrame:
    """Sum flights and hours per owner and month, using the owner as of each flight's start date."""
    start_ts = F.col("start_ts")
    daily_totals = legs.groupBy("aircraft_hex", day_of(start_ts).alias("day")).agg(
        F.count("*").alias("flights"),
        F.sum(seconds_between(start_ts, F.col("end_ts"))).alias("seconds"),
    )
    return (
        _with_registration(daily_totals, master)
        .filter(F.col("name").isNotNull())
        .groupBy("name", month_of(F.col("day")).alias("month"))
        .agg(
            F.count_distinct("aircraft_hex").alias("aircraft_count"),
            F.sum("flights").alias("flight_count"),
            (F.sum("seconds") / 3600).alias("tracked_hours"),
        )
    )


def _with_registration(aircraft_days: DataFrame, master: DataFrame) -> DataFrame:
    """Join the latest registration as of each day, breaking issue date ties by master lineage."""
    keyed = master.withColumn("aircraft_hex", F.upper("mode_s_hex_code"))
    deduplicated = first_per_key(
        keyed, ["aircraft_hex", "cert_issue_date"], latest_line_order()
    )
    history = deduplicated.select(
        "aircraft_hex", "name", "cert_issue_date", "expiration_date"
    )
    return as_of_join(
        aircraft_days, history, ["aircraft_hex"], "day", "cert_issue_date"
    )


def _count_positions_by_owner(
    positions: DataFrame, master: DataFrame, period: Column, how: str = "inner"
) -> DataFrame:
    """Return one row per period, aircraft and owner, with the aircraft's position ``count``."""
    counts = (
        positions.filter(F.col("record_ts").isNotNull())
        .groupBy(period, "aircraft_hex")
        .count()
    )
    return counts.join(registered_names(master), "aircraft_hex", how)
