import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from skyledger.plans.feeds.conform import union_feeds, observations
from skyledger.plans.feeds.layout import FLAT, NESTED
from skyledger.plans.tracks import airspace, corridors, movements, queries
from skyledger.plans.tracks.points import build_points
from skyledger.sources.inputs import input_bytes
from tests.builders import (
    POINTS_SCHEMA,
    add_input,
    timestamp_at,
    collect_row_counts,
    epoch_at,
    get_executed_plan,
    make_df,
    lines,
    make_point,
    collect_rows,
)
from tests.comparison import data_dir

KM_PER_DEGREE = 6371 * math.pi / 180


def test_deduplication_keeps_first_full_row_per_aircraft_and_timestamp(spark):
    flat_records = [
        {"hexid": " a1", "clock": epoch_at(0), "lat": 91, "lon": 1, "ident": " "},
        {
            "hexid": "A1",
            "clock": epoch_at(0),
            "lat": 1,
            "lon": 1,
            "ident": "LATER LINE",
        },
        {"hexid": " ", "clock": epoch_at(0)},
        {"hexid": "A1"},
    ]
    aircraft = [
        {"hex": "a1", "lat": "-90", "lon": 12.345, "flight": "q1 "},
        {"hex": "A1"},
    ]
    nested_records = [
        {"now": epoch_at(seconds), "aircraft": aircraft} for seconds in (0, 1)
    ]
    feeds = {
        NESTED: lines(spark, nested_records, filename="a"),
        FLAT: lines(spark, flat_records, filename="b"),
    }
    assert Counter(
        row[:6] for row in collect_rows(build_points(union_feeds(observations, feeds)))
    ) == {
        ("A1", timestamp_at(0), "flat", None, None, None): 1,
        ("A1", timestamp_at(1), "nested", "Q1", -90.0, 12.345): 1,
    }


def test_legs_span_null_coordinates_and_split_when_gap_is_exceeded(spark):
    points = [
        make_point("A", 0, lat=0.0, lon=0.0),
        make_point("A", 1800, aircraft_flight="FIRST"),
        make_point("A", 3600, aircraft_flight="ALSO", aircraft_gs=9),
        make_point("A", 3601, lat=1.0, lon=0.0),
        make_point("A", 3602, lat=0.5, lon=0.0),
        make_point("A", 5402.000001, lat=50.0, lon=0.0),
    ]
    legs_df = movements.split_into_legs(
        make_df(spark, points, POINTS_SCHEMA), timedelta(minutes=30)
    )
    assert collect_rows(legs_df.orderBy("start_ts")) == [
        (
            "A",
            timestamp_at(0),
            timestamp_at(3602),
            5,
            "FIRST",
            None,
            9,
            pytest.approx(1.5 * KM_PER_DEGREE),
        ),
        (
            "A",
            timestamp_at(5402.000001),
            timestamp_at(5402.000001),
            1,
            None,
            None,
            None,
            0.0,
        ),
    ]


def test_state_changes_ignore_unknown_states(spark):
    states = {0: "G", 100: "g", 200: None, 300: "A", 601: "G", 602: "A", 603: "G"}
    points_df = make_df(
        spark,
        [make_point("A", s, air_ground=state) for s, state in states.items()],
        POINTS_SCHEMA,
    )
    changes_df = movements.detect_state_changes(points_df, timedelta(minutes=5))
    assert collect_row_counts(changes_df, "previous_ts", "movement") == Counter(
        [
            (timestamp_at(0), "takeoff"),
            (timestamp_at(601), "takeoff"),
            (timestamp_at(602), "landing"),
        ]
    )


def test_grid_cells_and_altitude_bands_floor_negative_values(spark):
    points_df = make_df(
        spark,
        [make_point("A", 0, lat=-0.01, lon=0.0625, aircraft_alt_baro=-1)],
        POINTS_SCHEMA,
    )
    assert collect_rows(airspace.compute_density(points_df, 16, 5000)) == [
        (-1, 1, -1, 1, 1, None)
    ]


def test_regions_connect_diagonally_but_not_across_antimeridian(spark):
    cells = [(-1, 5), (0, 4), (1, 5), (1, 7), (9, 180), (9, -180), (10, -180)]
    points = [
        make_point(hex_id, 0, lat=lat, lon=lon) for lat, lon in cells for hex_id in "AB"
    ]
    low_traffic_point = make_point("A", 0, lat=1, lon=6)
    regions_df = airspace.find_busy_regions(
        make_df(spark, [*points, low_traffic_point], POINTS_SCHEMA), 1, 2
    )
    assert collect_row_counts(
        regions_df, "region_lat_cell", "region_lon_cell", "region_cells"
    ) == {
        (-1, 5, 3): 3,
        (1, 7, 1): 1,
        (9, 180, 1): 1,
        (9, -180, 2): 2,
    }


def distance_km(a: dict, b: dict) -> float:
    def to_unit_vector(point):
        lat = math.radians(point["lat"])
        lon = math.radians(point["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)


def test_encounters_match_brute_force_at_midnight_pole_and_antimeridian(spark):
    rng = random.Random(7)
    coords = [(rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(200)]
    coords += [
        (rng.uniform(0, 0.02), rng.uniform(-0.01, 0.01) % 360 - 180) for _ in coords
    ]
    altitudes = [-250, 0, 250, 500, 751, 2**63 - 1, 2**63 - 500, -(2**63)]
    points = [
        make_point(f"H{n % 9}", 77_380 + n // 9, lat=lat, lon=lon, air_ground="A")
        | {"aircraft_alt_baro": rng.choice(altitudes)}
        for n, (lat, lon) in enumerate(rng.sample(coords, len(coords)))
    ]
    expected = Counter(
        (*sorted([a["aircraft_hex"], b["aircraft_hex"]]), a["record_ts"].date())
        for a, b in combinations(points, 2)
        if a["aircraft_hex"] != b["aircraft_hex"]
        and b["record_ts"] - a["record_ts"] <= timedelta(seconds=10)
        and abs(a["aircraft_alt_baro"] - b["aircraft_alt_baro"]) <= 500
        and distance_km(a, b) <= 1
    )
    encounters_df = airspace.find_encounters(
        make_df(spark, points, POINTS_SCHEMA), timedelta(seconds=10), 500, 1.0
    )
    assert {row[:3]: row[3] for row in collect_rows(encounters_df)} == expected
    assert len({day for *_, day in expected}) == 2


def make_flight_points(hex_id, waypoints, rng, first_state="A", last_state="A"):
    """Interpolate points linearly between waypoints, with a random offset of up to about 0.5 km."""
    lat_offset = rng.uniform(-0.004, 0.004)
    lon_offset = rng.uniform(-0.004, 0.004)
    steps = rng.randint(3, 12)
    coords = [
        (
            a[0] + (b[0] - a[0]) * n / steps + lat_offset,
            a[1] + (b[1] - a[1]) * n / steps + lon_offset,
        )
        for a, b in zip(waypoints, waypoints[1:])
        for n in range(steps)
    ]
    states = [first_state, *"A" * (len(coords) - 2), last_state]
    return [
        make_point(hex_id, 180 * n, lat=lat, lon=lon, air_ground=state)
        for n, ((lat, lon), state) in enumerate(zip(coords, states))
    ]


def test_learns_synthetic_corridors_and_matches_holdout_flights(spark):
    rng = random.Random(8)
    routes = {
        "turn": ([(10, 20), (10.3, 20), (10.5, 20.2), (10.5, 20.5)], "G", "A"),
        "final": ([(9.5, 20), (10, 20)], "A", "G"),
        "east": ([(10.2, 19.5), (10.2, 20.5)], "A", "A"),
        "west": ([(10.2, 20.5), (10.2, 19.5)], "A", "A"),
    }
    points = [
        point
        for name, (waypoints, first_state, last_state) in routes.items()
        for label in [*range(25), *(f"new{n}" for n in range(5))]
        for point in make_flight_points(
            f"{name} {label}", waypoints, rng, first_state, last_state
        )
    ]
    points += make_flight_points("stray across", [(9.9, 20.1), (10.6, 20.1)], rng)
    points += make_flight_points("stray elsewhere", [(12, 22), (12.5, 22.5)], rng)
    points += [
        make_point("east 0", 61, lat=-60.0, lon=0.0),
        make_point("east 1", 61),
        make_point("single", 0),
    ]

    visits_df = corridors.build_cell_visits(
        make_df(spark, points, POINTS_SCHEMA), timedelta(minutes=30)
    )
    corridors_df = corridors.learn(visits_df.filter("aircraft_hex NOT LIKE '%new%'"))
    flights = corridors.match_flights(visits_df, corridors_df).collect()

    match_counts = Counter(
        (f.aircraft_hex.split()[0], f.kind, f.off_corridor, f.corridor) for f in flights
    )
    assert {key[:3]: count for key, count in match_counts.items()} == {
        ("turn", "departure", False): 30,
        ("final", "arrival", False): 30,
        ("east", "overflight", False): 30,
        ("west", "overflight", False): 30,
        ("stray", "overflight", True): 2,
        ("single", "overflight", None): 1,
    }
    assert len({key[3] for key in match_counts}) == 5
    assert max(f.cells_crossed for f in flights) < 50, "a bad fix must not be drawn"


def make_outbound_route(bearing_deg, start=0.0, end=0.6):
    """Return the endpoints of a straight route leaving a synthetic airport on the given bearing."""
    bearing_rad = math.radians(bearing_deg)
    return [
        (40 + r * math.cos(bearing_rad), -104 + 1.3 * r * math.sin(bearing_rad))
        for r in (start, end)
    ]


def learn_and_match_corridors(spark, points):
    visits_df = corridors.build_cell_visits(
        make_df(spark, points, POINTS_SCHEMA), timedelta(minutes=30)
    )
    corridors_df = corridors.learn(visits_df.filter("aircraft_hex NOT LIKE '%new%'"))
    return corridors_df, corridors.match_flights(visits_df, corridors_df).collect()


def test_airport_routes_with_skewed_traffic_get_separate_corridors(spark):
    rng, points = random.Random(9), []
    flights_per_route = {
        "out0": 150,
        "out70": 60,
        "out160": 30,
        "out250": 20,
        "in110": 90,
        "in290": 25,
    }
    for name, count in flights_per_route.items():
        waypoints = make_outbound_route(int(name.lstrip("outin")))
        flight_args = (
            (waypoints, rng, "G", "A")
            if name.startswith("out")
            else (waypoints[::-1], rng, "A", "G")
        )
        for label in [*range(count), *(f"new{n}" for n in range(20))]:
            points += make_flight_points(f"{name} {label}", *flight_args)
    for n in range(60):
        points += make_flight_points(
            f"random {n}", make_outbound_route(rng.uniform(0, 360)), rng, "G", "A"
        )
    points += make_flight_points(
        "clipping",
        [*make_outbound_route(0, end=0.2), make_outbound_route(320, end=0.9)[1]],
        rng,
        "G",
    )

    corridors_df, flights = learn_and_match_corridors(spark, points)
    holdout_counts = Counter(
        (f.aircraft_hex.split()[0], f.corridor) for f in flights if "new" in f[0]
    )
    corridor_by_route = dict(
        pair for pair, count in holdout_counts.items() if count >= 18
    )
    assert corridor_by_route.keys() == flights_per_route.keys()
    assert sorted(zip(corridor_by_route.values())) == sorted(
        collect_row_counts(corridors_df, "corridor")
    )
    (partial_match,) = (f for f in flights if f.aircraft_hex == "clipping")
    assert partial_match.off_corridor and partial_match.share_in_corridor > 0


@pytest.mark.parametrize("count", [80, 1500])
def test_uniformly_distributed_departures_produce_no_corridor(spark, count):
    rng = random.Random(count)
    tracks = (
        make_flight_points(str(n), make_outbound_route(rng.uniform(0, 360)), rng, "G")
        for n in range(count)
    )
    corridors_df, flights = learn_and_match_corridors(
        spark, [point for track in tracks for point in track]
    )
    assert corridors_df.isEmpty() and all(f.off_corridor for f in flights)


@pytest.mark.parametrize("query", [queries.flight_legs, queries.position_jumps])
def test_plan_shuffles_points_once_and_aggregates_once(spark, query):
    assert (
        get_executed_plan(query(spark, data_dir("sf0.001"))).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_sort_partition_count_scales_with_input_size(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        queries, "input_bytes", lambda *_: parallelism * (4 << 20), raising=False
    )
    plan = get_executed_plan(queries.flight_legs(spark, data_dir("sf0.001")))
    assert f", {2 * parallelism + 1}), REPARTITION_BY_NUM" in plan


def test_input_bytes_sums_all_file_sizes(spark, tmp_path):
    for _ in range(2):
        add_input(tmp_path, "flat_feed_lines", [])
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("*/*"))
    assert input_bytes(spark, str(tmp_path), "flat_feed_lines") == total_bytes > 0
