"""Airspace usage analytics: traffic density and close encounters between aircraft."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import cartesian_km, great_circle_km
from skyledger.functions.times import EPOCH, day_of, timestamp_literal, seconds_between
from skyledger.operators.components import connected_components, with_component
from skyledger.operators.joins import skew_aware_join
from skyledger.operators.proximity import Axis, nearby_pairs
from skyledger.plans.tracks.points import filter_located_points
from skyledger.session import materialize

# Clamp invalid altitudes to this limit; beyond it, a double cannot distinguish adjacent grid cells.
_ALTITUDE_LIMIT = 1e12


def compute_density(
    points: DataFrame, cells_per_degree: int, band_feet: int
) -> DataFrame:
    """Compute point count, distinct aircraft and mean speed per grid cell and altitude band."""
    band = F.floor(F.col("aircraft_alt_baro").cast("decimal(19,0)") / band_feet).cast(
        "long"
    )
    return (
        filter_located_points(points)
        .groupBy(*_grid_cell_columns(cells_per_degree), band.alias("altitude_band"))
        .agg(
            F.count("*").alias("point_count"),
            F.count_distinct("aircraft_hex").alias("aircraft_count"),
            F.avg("aircraft_gs").alias("mean_gs"),
        )
    )


def find_busy_regions(
    points: DataFrame, cells_per_degree: int, min_aircraft: int
) -> DataFrame:
    """Return cells with at least ``min_aircraft`` aircraft, labelled by connected region."""
    # Cell ids are row-major. Rows are padded by one degree at each end to prevent wraparound.
    half_row_width = 181 * cells_per_degree
    row_width = 2 * half_row_width
    busy_cells = materialize(
        filter_located_points(points)
        .groupBy(*_grid_cell_columns(cells_per_degree))
        .agg(F.count_distinct("aircraft_hex").alias("aircraft_count"))
        .filter(F.col("aircraft_count") >= min_aircraft)
        .withColumn(
            "cell", F.col("lat_cell") * row_width + F.col("lon_cell") + half_row_width
        )
    )
    forward_neighbours = F.array(
        *(
            F.col("cell") + offset
            for offset in (1, row_width - 1, row_width, row_width + 1)
        )
    )
    candidate_edges = busy_cells.select(
        F.col("cell").alias("origin"), F.explode(forward_neighbours).alias("cell")
    )
    edges = candidate_edges.join(busy_cells, "cell", "left_semi")
    cells = with_component(busy_cells, "cell", connected_components(edges), "region")
    region_sizes = cells.groupBy("region").agg(F.count("*").alias("region_cells"))
    return skew_aware_join(cells, region_sizes, "region").select(
        "lat_cell",
        "lon_cell",
        "aircraft_count",
        F.floor(F.col("region") / row_width).alias("region_lat_cell"),
        (F.pmod("region", F.lit(row_width)) - half_row_width).alias("region_lon_cell"),
        "region_cells",
    )


def find_encounters(
    points: DataFrame, max_time: timedelta, max_feet: int, max_km: float
) -> DataFrame:
    """Aggregate airborne point pairs within all three thresholds, per aircraft pair and day."""
    airborne = (
        filter_located_points(points)
        .filter((F.col("air_ground") == "A") & F.col("aircraft_alt_baro").isNotNull())
        .select(
            "aircraft_hex",
            "record_ts",
            "lat",
            "lon",
            F.col("aircraft_alt_baro").alias("feet"),
        )
    )
    clamped_altitude = F.greatest(
        F.least("feet", F.lit(_ALTITUDE_LIMIT)), F.lit(-_ALTITUDE_LIMIT)
    )
    axes = [
        Axis(
            seconds_between(timestamp_literal(EPOCH), F.col("record_ts")),
            0,
            max_time.total_seconds(),
        ),
        Axis(clamped_altitude, max_feet, max_feet),
        *(Axis(axis, max_km, max_km) for axis in cartesian_km(F.struct("lat", "lon"))),
    ]
    a, b = F.col("a"), F.col("b")
    time_diff = b["record_ts"] - a["record_ts"]
    # Match only from the earlier point to the later one, so each pair is counted once.
    tie_breaker = F.when(
        a["record_ts"] == b["record_ts"], a["aircraft_hex"] < b["aircraft_hex"]
    )
    close_pairs = nearby_pairs(airborne, "aircraft_hex", axes).filter(
        tie_breaker.otherwise(a["record_ts"] < b["record_ts"])
        & (time_diff <= F.lit(max_time))
        & F.try_subtract(a["feet"], b["feet"]).between(-max_feet, max_feet)
        & (great_circle_km(a, b) <= max_km)
    )
    return close_pairs.groupBy(
        F.least(a["aircraft_hex"], b["aircraft_hex"]).alias("hex_a"),
        F.greatest(a["aircraft_hex"], b["aircraft_hex"]).alias("hex_b"),
        day_of(a["record_ts"]).alias("day"),
    ).agg(
        F.count("*").alias("pair_count"),
        F.min(a["record_ts"]).alias("first_ts"),
        F.min(great_circle_km(a, b)).alias("min_distance_km"),
    )


def aggregate_daily_traffic(points: DataFrame) -> DataFrame:
    """Count points and distinct aircraft per feed and day."""
    return points.groupBy("feed", day_of(F.col("record_ts")).alias("day")).agg(
        F.count("*").alias("point_count"),
        F.count_distinct("aircraft_hex").alias("aircraft_count"),
    )


def _grid_cell_columns(cells_per_degree: int) -> list[Column]:
    return [
        F.floor(F.col(axis) * cells_per_degree).alias(f"{axis}_cell")
        for axis in ("lat", "lon")
    ]
