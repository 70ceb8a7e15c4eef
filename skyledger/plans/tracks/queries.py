"""Track analyses over a directory of input tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.sequences import TIME_BLOCK
from skyledger.plans.feeds.layout import FEEDS
from skyledger.plans.feeds.queries import read_observations
from skyledger.plans.tracks import airspace, corridors, models, movements
from skyledger.plans.tracks.points import build_points
from skyledger.sources.inputs import input_bytes

LEG_GAP = timedelta(minutes=30)

_FEED_BYTES_PER_TASK = 4 << 20


def read_blocked_points(
    spark: SparkSession, data_dir: str, block: timedelta = TIME_BLOCK
) -> DataFrame:
    """Read track points partitioned by aircraft and time bucket.

    The partition count scales with input size. Spark would otherwise size partitions by compressed
    bytes, and sorting the points needs many times that much memory.
    """
    total_bytes = sum(
        input_bytes(spark, data_dir, f"{feed.name}_feed_lines") for feed in FEEDS
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // _FEED_BYTES_PER_TASK + 1
    )
    return build_points(read_observations(spark, data_dir), block, num_partitions)


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clean tracks from both feeds, with one point per aircraft and timestamp."""
    return build_points(read_observations(spark, data_dir))


def flight_legs(
    spark: SparkSession, data_dir: str, max_gap: timedelta = LEG_GAP
) -> DataFrame:
    """Split tracks into flight legs at reception gaps, with duration, altitude and distance."""
    return movements.split_into_legs(
        read_blocked_points(spark, data_dir, max_gap), max_gap
    )


def takeoffs_and_landings(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Detect takeoffs and landings from changes between the air and ground states."""
    return movements.detect_state_changes(read_blocked_points(spark, data_dir), within)


def cross_feed_transits(
    spark: SparkSession, data_dir: str, within: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Find aircraft that left one receiver's range and next appeared at the other."""
    return movements.detect_feed_changes(read_blocked_points(spark, data_dir), within)


def position_jumps(
    spark: SparkSession, data_dir: str, max_speed_kmh: float = 2000.0
) -> DataFrame:
    """Flag impossible jumps, which indicate bad positions or aircraft sharing a hex id."""
    return movements.detect_speed_violations(
        read_blocked_points(spark, data_dir), max_speed_kmh
    )


def traffic_density_grid(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: int = 16,
    band_feet: int = 5000,
) -> DataFrame:
    """Aggregate traffic counts and mean speed by grid cell and altitude band."""
    return airspace.compute_density(
        track_points(spark, data_dir), cells_per_degree, band_feet
    )


def busy_airspace_regions(
    spark: SparkSession,
    data_dir: str,
    cells_per_degree: int = 64,
    min_aircraft: int = 3,
) -> DataFrame:
    """Group adjacent busy grid cells into connected regions of airspace."""
    return airspace.find_busy_regions(
        track_points(spark, data_dir), cells_per_degree, min_aircraft
    )


def close_encounters(
    spark: SparkSession,
    data_dir: str,
    max_time: timedelta = timedelta(seconds=10),
    max_feet: int = 500,
    max_km: float = 1.0,
) -> DataFrame:
    """Find pairs of airborne aircraft within the time, altitude and distance thresholds."""
    return airspace.find_encounters(
        track_points(spark, data_dir), max_time, max_feet, max_km
    )


def route_corridors(
    spark: SparkSession, data_dir: str, field_km: float = 10.0, min_share: float = 0.5
) -> DataFrame:
    """Learn common corridors and match each flight to the one it follows, if any."""
    visits = corridors.build_cell_visits(
        track_points(spark, data_dir), LEG_GAP, field_km
    )
    return corridors.match_flights(visits, corridors.learn(visits), min_share)


def corridor_map(
    spark: SparkSession, data_dir: str, field_km: float = 10.0
) -> DataFrame:
    """List each learnt corridor's cells with their position, course and traffic, for plotting."""
    visits = corridors.build_cell_visits(
        track_points(spark, data_dir), LEG_GAP, field_km
    )
    return corridors.to_map_cells(corridors.learn(visits))


def air_ground_classifier(
    spark: SparkSession, data_dir: str, test_from: date = date(2021, 12, 1)
) -> DataFrame:
    """Train an air/ground classifier to predict the state where a feed omits it."""
    return models.classify_air_ground(track_points(spark, data_dir), test_from)


def altitude_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing geometric (GNSS) altitudes from barometric ones."""
    return models.impute_altitudes(track_points(spark, data_dir))


def flight_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster flights into typical profiles by duration, altitude and speed."""
    return models.cluster_profiles(flight_legs(spark, data_dir), clusters)
