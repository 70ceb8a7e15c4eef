"""Learn common flight corridors from tracks alone, without an airspace chart.

Tracks are rasterised onto a grid keyed by position and course sector, which separates crossing and
opposing traffic. The area around the airfield is excluded because all of its flights cross it. A
cell is a corridor candidate if it has significantly more traffic than the cells on either side of
its course, so uniform traffic yields no candidates regardless of density. Adjacent candidates are
connected if they share a course sector, or if enough flights turn from one into the other. The
connected components are the corridors. They may curve, and their number is not fixed and may be
zero. Flights are only aggregated, never compared pairwise.
"""

from __future__ import annotations

import math
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import bearing_degrees, great_circle_km
from skyledger.functions.times import seconds_between
from skyledger.operators.components import connected_components, with_component
from skyledger.operators.joins import skew_aware_join
from skyledger.operators.sequences import consecutive_pairs
from skyledger.plans.tracks.movements import with_leg_start
from skyledger.plans.tracks.points import filter_located_points
from skyledger.session import materialize

CELLS_PER_DEGREE = 32
COURSE_SECTORS = 8
# Spacing of interpolated positions along a track segment, about a third of a cell.
INTERPOLATION_STEP_KM = 1.0
# Segments above this speed indicate a bad position fix and are dropped.
MAX_SPEED_KMH = 2000
# Offsets, in cells to the left and right, used to measure a cell's baseline traffic.
LATERAL_OFFSETS = (2, 3, 4)
# Two cells are connected if this share of the less busy cell's flights turn between them.
TURNING_SHARE = 0.3

_FLIGHT_KEY = ["aircraft_hex", "start_ts"]
_TRAFFIC_KEY = ["feed", "kind"]
_CELL_KEY = [*_TRAFFIC_KEY, "lat_cell", "lon_cell", "sector"]


def build_cell_visits(
    points: DataFrame, leg_gap: timedelta, field_km: float = 10.0
) -> DataFrame:
    """Materialize one row per flight and ``cell`` crossed while airborne.

    Positions within ``field_km`` of the flight's own takeoff or landing are excluded. ``kind`` is
    derived from the first and last air/ground states: departure, arrival, local or overflight. A
    flight with no valid segment gets a single row with a null cell.
    """
    columns = ("aircraft_hex", "record_ts", "feed", "lat", "lon", "air_ground")
    materialized_points = materialize(points.select(*columns))
    leg_points = materialize(with_leg_start(materialized_points, leg_gap))
    flights = materialize(_summarise_flights(leg_points))
    join_keys = [*_FLIGHT_KEY, "feed"]
    positions = _interpolate_positions(
        filter_located_points(leg_points).filter(~F.col("air_ground").eqNullSafe("G"))
    ).join(flights, join_keys)
    is_near_airfield = F.exists(
        "fields", lambda airfield: great_circle_km(airfield, F.col("dot")) < field_km
    )
    cell_columns = (
        F.expr(f"floor(dot.{axis} * {CELLS_PER_DEGREE}) AS {axis}_cell")
        for axis in ("lat", "lon")
    )
    visited_cells = (
        positions.filter(~is_near_airfield)
        .select(*join_keys, *cell_columns, "sector")
        .distinct()
    )
    cell_id = F.when(F.col("sector").isNotNull(), F.xxhash64(*_CELL_KEY))
    return materialize(
        flights.drop("fields")
        .join(visited_cells, join_keys, "left")
        .withColumn("cell", cell_id)
    )


def learn(
    visits: DataFrame,
    min_contrast: float = 2.0,
    min_share: float = 0.02,
    min_flights: int = 5,
    min_cells: int = 4,
) -> DataFrame:
    """Return the corridor cells with their ``flights`` count and ``corridor`` id.

    A cell's flight count must reach ``min_contrast`` times its lateral baseline, plus
    ``min_flights``, plus three standard deviations of Poisson noise. It must also reach
    ``min_share`` of its receiver's flights of that kind, so new corridors do not appear just
    because more history has been collected. Components with fewer than ``min_cells`` cells are
    dropped as incidental crossings.
    """
    valid_visits = visits.dropna()
    cells = materialize(
        valid_visits.groupBy("cell", *_CELL_KEY).agg(F.count("*").alias("flights"))
    )
    traffic_totals = valid_visits.groupBy(*_TRAFFIC_KEY).agg(
        F.count_distinct(*_FLIGHT_KEY).alias("traffic")
    )
    # Safe to broadcast: the totals have at most four rows per receiver.
    busy_cells = cells.filter(F.col("flights") >= min_flights).join(
        F.broadcast(traffic_totals), _TRAFFIC_KEY
    )
    busy_cells = busy_cells.filter(F.col("flights") >= F.col("traffic") * min_share)
    threshold = F.col("beside") * min_contrast + 3 * F.sqrt("beside") + min_flights
    candidates = busy_cells.join(
        _compute_lateral_traffic(busy_cells, cells), "cell"
    ).filter(F.col("flights") >= threshold)
    candidates = materialize(candidates.select(*cells.columns))

    origin = F.col("cell").alias("origin")
    straight_edges = candidates.select(origin, _neighbour_cells(turn=0)).join(
        candidates, "cell", "left_semi"
    )
    candidate_visits = visits.join(candidates.select("cell", "flights"), "cell")
    turn_edges = (
        candidate_visits.select(
            *_FLIGHT_KEY,
            F.col("flights").alias("before"),
            origin,
            _neighbour_cells(turn=1),
        )
        .join(candidate_visits, [*_FLIGHT_KEY, "cell"])
        .groupBy("origin", "cell", F.least("before", "flights").alias("fewer"))
        .count()
        .filter(F.col("count") >= F.col("fewer") * TURNING_SHARE)
    )
    components = connected_components(
        straight_edges.unionByName(turn_edges.select("origin", "cell"))
    )
    corridor_cells = with_component(candidates, "cell", components, "corridor")
    valid_corridors = (
        corridor_cells.groupBy("corridor").count().filter(F.col("count") >= min_cells)
    )
    return materialize(
        skew_aware_join(corridor_cells, valid_corridors, "corridor", "left_semi")
    )


def match_flights(
    visits: DataFrame, corridors: DataFrame, min_share: float = 0.5
) -> DataFrame:
    """Return the matching corridor and its busiest cell for each flight and feed.

    A flight matches if at least ``min_share`` of its cells are in or adjacent to the corridor, in
    the same course sector. ``share_in_corridor`` is the share for the best-fitting corridor, even
    below that threshold. ``off_corridor`` flags unmatched flights and is null if the flight has no
    usable track.
    """
    busiest_corridor = F.max(F.struct("flights", "corridor"))["corridor"].alias(
        "corridor"
    )
    buffered_corridors = (
        corridors.select("flights", "corridor", _neighbour_cells(0))
        .groupBy("cell")
        .agg(busiest_corridor)
    )
    overlaps = (
        skew_aware_join(visits, buffered_corridors, "cell", "left")
        .groupBy(*_FLIGHT_KEY, *_TRAFFIC_KEY, "corridor")
        .agg(F.count("cell").alias("count"))
    )
    cells_crossed = F.sum("count")
    best_match = F.max(
        F.when(F.col("corridor").isNotNull(), F.struct("count", "corridor"))
    )
    share = F.try_divide(F.coalesce(best_match["count"], F.lit(0)), cells_crossed)
    flights = overlaps.groupBy(*_FLIGHT_KEY, *_TRAFFIC_KEY).agg(
        cells_crossed.alias("cells_crossed"),
        F.when(share >= min_share, best_match["corridor"]).alias("corridor"),
        share.alias("share_in_corridor"),
        (share < min_share).alias("off_corridor"),
    )
    busiest_cell = F.max(F.struct("flights", "lat", "lon", "course"))
    location_columns = (
        busiest_cell[name].alias(f"corridor_{name}")
        for name in ("lat", "lon", "course")
    )
    locations = to_map_cells(corridors).groupBy("corridor").agg(*location_columns)
    enriched = skew_aware_join(flights, locations, "corridor", "left")
    return enriched.select(*flights.columns, *locations.columns[1:])


def to_map_cells(corridors: DataFrame) -> DataFrame:
    """Convert each corridor cell to its centre coordinates and course in degrees."""
    return corridors.select(
        *_TRAFFIC_KEY,
        "corridor",
        *(
            ((F.col(f"{axis}_cell") + 0.5) / CELLS_PER_DEGREE).alias(axis)
            for axis in ("lat", "lon")
        ),
        (F.col("sector") * 360 / COURSE_SECTORS).alias("course"),
        "flights",
    )


def _compute_lateral_traffic(busy_cells: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute ``beside`` per cell: the median flight count of lateral cells on a similar course.

    Adjacent sectors are included; otherwise uniform radial traffic would produce a false peak in
    the middle of each sector.
    """

    def build_offsets_sql(sector: int) -> str:
        course = 2 * math.pi * sector / COURSE_SECTORS
        signed_distances = (
            side * distance for side in (-1, 1) for distance in LATERAL_OFFSETS
        )
        offsets = (
            (round(-n * math.sin(course)), round(n * math.cos(course)))
            for n in signed_distances
        )
        return f"array({', '.join(f'struct{offset}' for offset in offsets)})"

    offsets_sql = f"array({', '.join(map(build_offsets_sql, range(COURSE_SECTORS)))})[int(sector)]"
    lateral_key_sql = (
        f"lat_cell + north, lon_cell + east, pmod(sector + turn, {COURSE_SECTORS})"
    )
    return (
        busy_cells.selectExpr("*", f"posexplode({offsets_sql}) AS (side, step)")
        .selectExpr(
            "*",
            "step.col1 AS north",
            "step.col2 AS east",
            "explode(array(-1, 0, 1)) turn",
        )
        .selectExpr(
            "cell AS origin", "side", f"xxhash64(feed, kind, {lateral_key_sql}) AS cell"
        )
        .join(cells, "cell", "left")
        .groupBy(F.col("origin").alias("cell"), "side")
        .agg(F.coalesce(F.max("flights"), F.lit(0)).alias("flights"))
        .groupBy("cell")
        .agg(F.median("flights").alias("beside"))
    )


def _summarise_flights(leg_points: DataFrame) -> DataFrame:
    state = F.col("air_ground")
    record_ts = F.col("record_ts")
    ground_ts = F.when(state == "G", record_ts)
    known_state_ts = F.when(state.isin("A", "G"), record_ts)
    has_takeoff = F.min(ground_ts) == F.min(known_state_ts)
    has_landing = F.max(ground_ts) == F.max(known_state_ts)
    kind = (
        F.when(has_takeoff & has_landing, "local")
        .when(has_takeoff, "departure")
        .when(has_landing, "arrival")
        .otherwise("overflight")
    )
    position = F.when(F.col("lat").isNotNull(), F.struct(record_ts, "lat", "lon"))
    airfields = F.array_compact(
        F.array(
            F.when(has_takeoff, F.min(position)), F.when(has_landing, F.max(position))
        )
    )
    return leg_points.groupBy(*_FLIGHT_KEY, "feed").agg(
        kind.alias("kind"), airfields.alias("fields")
    )


def _interpolate_positions(points: DataFrame) -> DataFrame:
    """Interpolate positions along each plausible segment to fill gaps in sparse tracks."""
    current = F.struct("lat", "lon")
    previous = F.col("previous")
    distance_km = great_circle_km(previous, current)
    max_distance_km = (
        seconds_between(previous["record_ts"], F.col("record_ts"))
        * MAX_SPEED_KMH
        / 3600
    )
    is_valid_segment = (
        (previous["start_ts"] == F.col("start_ts"))
        & (distance_km > 0)
        & (distance_km <= max_distance_km)
    )
    segments = consecutive_pairs(
        points,
        "aircraft_hex",
        "record_ts",
        ["lat", "lon", "start_ts"],
        is_valid_segment,
    )
    sector = (
        F.floor(bearing_degrees(previous, current) * COURSE_SECTORS / 360 + 0.5)
        % COURSE_SECTORS
    )
    fraction = F.col("dot") / F.col("dots")
    lat = F.col("lat") + fraction * (previous["lat"] - F.col("lat"))
    lon = _wrap_degrees(
        F.col("lon") + fraction * _wrap_degrees(previous["lon"] - F.col("lon"))
    )
    position = F.struct(lat.alias("lat"), lon.alias("lon"))
    return (
        segments.withColumns(
            {"sector": sector, "dots": F.ceil(distance_km / INTERPOLATION_STEP_KM)}
        )
        .withColumn("dot", F.explode(F.sequence(F.lit(0), F.col("dots") - 1)))
        .select(*_FLIGHT_KEY, "feed", "sector", position.alias("dot"))
    )


def _neighbour_cells(turn: int) -> Column:
    """Explode the cell ids of the 3x3 neighbourhood, with the course ``turn`` sectors clockwise."""
    cell_exprs = (
        f"xxhash64(feed, kind, lat_cell + {north}, lon_cell + {east},"
        f" (sector + {turn}) % {COURSE_SECTORS})"
        for north, east in product((-1, 0, 1), repeat=2)
    )
    return F.explode(F.array(*map(F.expr, cell_exprs))).alias("cell")


def _wrap_degrees(degrees: Column) -> Column:
    return F.pmod(degrees + 180, F.lit(360)) - 180
