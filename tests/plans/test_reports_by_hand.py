"""Test reports on a small synthetic dataset against manually calculated results."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from skyledger.catalog import REPORTS
from tests.builders import (
    add_input,
    timestamp_at,
    collect_row_counts,
    make_csv_line,
    epoch_at,
    make_line_rows,
    collect_rows,
)

SECONDS_PER_YEAR = 365 * 86_400
MARCH_2021 = date(2021, 3, 1)
MARCH_2022 = date(2022, 3, 1)
FILE_2021 = "flat-0001/year=2021/month=03/day=14/a"
FILE_2022 = "flat-0001/year=2022/month=03/day=14/b"
SNAPSHOT_FILE = "nest-0001/2021/03/14/c"


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Write the input tables and return a function that runs a report by name.

    ANN owns A1 and A2, and BOB owns B1. X9 is not registered.
    """
    input_dir = tmp_path_factory.mktemp("tables")

    def make_observation(hex_id, seconds, **extra_fields):
        return {"hexid": hex_id, "clock": int(epoch_at(seconds))} | extra_fields

    records_2021 = [
        make_observation("A1", 0, lat=0, lon=0),
        make_observation("A1", 60, lat=1, lon=0),
        "junk",
        make_observation("A1", 1800),
    ]
    records_2021 += [
        make_observation("A2", 5),
        make_observation("x9", 7, ident="Q1"),
        make_observation("X9", 9),
    ]
    records_2022 = [
        make_observation("A1", SECONDS_PER_YEAR),
        make_observation("B1", SECONDS_PER_YEAR, lat="5"),
    ]
    flat_rows = make_line_rows(records_2021, FILE_2021) + make_line_rows(
        records_2022, FILE_2022, timestamp_at(SECONDS_PER_YEAR)
    )
    add_input(input_dir, "flat_feed_lines", flat_rows)
    snapshot = {"now": int(epoch_at(9000)), "aircraft": [{"hex": "A1"}]}
    add_input(input_dir, "nested_feed_lines", make_line_rows([snapshot], SNAPSHOT_FILE))

    def make_master_line(name, hex_id, model_code, engine_code):
        join_keys = {
            "mode_s_hex_code": hex_id,
            "mfr_mdl_code": model_code,
            "eng_mfr_mdl": engine_code,
        }
        return make_csv_line("master", name=name, cert_issue_date=20200101, **join_keys)

    master_lines = [
        make_master_line("ANN", "A1", "M1", 7),
        make_master_line("ANN", "A2", "M2", 8),
    ]
    master_lines += [
        make_master_line("BOB", "B1", "LOST", 7),
        *[make_master_line("IDLE", "C1", "M1", 7)] * 2,
    ]
    add_input(
        input_dir, "registry_master_lines", make_line_rows(["header", *master_lines])
    )
    model_lines = ["header", "M1,MAKER,ONE,,,,,,4", "M2,MAKER,TWO,,,,,,9"]
    add_input(input_dir, "registry_model_lines", make_line_rows(model_lines))
    add_input(
        input_dir, "registry_engine_lines", make_line_rows(["header", "007,,,,100"])
    )

    events = [
        ("created", FILE_2021),
        ("deleted", FILE_2022),
        ("created", "flat-0001/coming"),
    ]
    add_input(
        input_dir,
        "storage_events",
        [(n, timestamp_at(n), *row, None) for n, row in enumerate(events)],
    )
    add_input(input_dir, "order_detail_files", [])
    add_input(
        input_dir,
        "warehouse_metering",
        [(timestamp_at(0), timestamp_at(1), 5, "W", *map(Decimal, (3, 2, 1)))] * 2,
    )
    add_input(
        input_dir,
        "service_usage",
        [("S", n, timestamp_at(0), timestamp_at(1), Decimal(n)) for n in (1, 4)],
    )
    daily_temps = [(1, 1.0, 3.0), (1, 1.0, 3.0), (2, 9.0, 3.0), (5, None, None)]
    weather_rows = [
        ("Z", "US", date(2021, 1, day), low, 2.0, high)
        for day, low, high in daily_temps
    ]
    add_input(input_dir, "weather_history", weather_rows)
    return lambda name, **options: REPORTS[name](spark, str(input_dir), **options)


def test_frequent_aircraft_min_share_is_inclusive(report):
    result_df = report("frequent_aircraft", min_share=0.5)
    assert collect_row_counts(result_df) == Counter(
        [("flat", "A1", 4, 8), ("nested", "A1", 1, 1)]
    )


def test_position_jumps_flags_one_degree_of_latitude_per_minute(report):
    expected_km = pytest.approx(111.195, abs=1e-3)
    expected_kmh = pytest.approx(6671.7, abs=0.1)
    assert collect_rows(report("position_jumps")) == [
        ("A1", timestamp_at(60), timestamp_at(0), expected_km, expected_kmh)
    ]
