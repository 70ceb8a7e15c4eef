"""Ownership queries over a directory of input tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.feeds.conform import conform, union_feeds
from skyledger.plans.feeds.queries import read_feeds, read_positions, read_sightings
from skyledger.plans.ownership import fleets, summaries
from skyledger.plans.registry.queries import read_master, read_registry
from skyledger.plans.registry.tables import Registry
from skyledger.plans.tracks.queries import flight_legs, track_points
from skyledger.session import run_concurrently, new_scratch_path
from skyledger.sources.json_text import prefilter_lines
from skyledger.sources.table import Table


def owner_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct aircraft that each owner flew in each year."""
    return fleets.fleet_sizes(
        read_sightings(spark, data_dir), read_master(spark, data_dir)
    )


def owners_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct owners whose aircraft were seen on each day."""
    return fleets.daily_owner_counts(
        read_sightings(spark, data_dir), read_master(spark, data_dir)
    )


def owners_on_day(
    spark: SparkSession, data_dir: str, day: date = date(2020, 12, 25)
) -> DataFrame:
    """List the owners who flew on the given day, with their aircraft counts."""
    return fleets.owners_seen_on(
        read_sightings(spark, data_dir), read_master(spark, data_dir), day
    )


def top_owners_per_month(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Rank the owners who flew the most aircraft in each month."""
    return fleets.top_owners(
        read_sightings(spark, data_dir), read_master(spark, data_dir), top
    )


def owner_fleet_changes(
    spark: SparkSession, data_dir: str, earlier_year: int = 2021, later_year: int = 2022
) -> DataFrame:
    """Count the aircraft that each owner kept, added and dropped between two years."""
    positions = read_sightings(spark, data_dir)
    master = read_master(spark, data_dir)
    return fleets.fleet_changes(positions, master, earlier_year, later_year)


def fleet_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by manufacturer and model, with manufacturer subtotals and a grand total."""
    return fleets.fleet_mix(
        read_sightings(spark, data_dir), read_registry(spark, data_dir)
    )


def unregistered_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed aircraft that have no match in the registry."""
    return fleets.find_unregistered_aircraft(
        track_points(spark, data_dir), read_master(spark, data_dir)
    )


def registration_at_flight_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each aircraft's registrant and registration validity as of each day it flew."""
    points = track_points(spark, data_dir)
    master = read_master(spark, data_dir)
    return fleets.registrations_as_of(points, master)


def owner_flight_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each owner's flights and tracked hours by month, accounting for ownership changes."""
    return fleets.flight_hours(
        flight_legs(spark, data_dir), read_master(spark, data_dir)
    )


def approx_distinct_aircraft(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store daily HyperLogLog sketches and estimate distinct aircraft per day, month and year."""
    sketch_table = Table(spark, path or new_scratch_path(spark, "aircraft_sketches"))
    sketch_table.replace(summaries.daily_sketches(read_sightings(spark, data_dir)))
    return summaries.aircraft_estimates(sketch_table.read())


def frequent_aircraft(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hex ids that dominate a feed, such as stuck or shared transponders."""
    return summaries.heavy_hitter_ids(read_sightings(spark, data_dir), min_share)
