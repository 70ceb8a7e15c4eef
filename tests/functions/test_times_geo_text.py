import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.functions import geo, text, times
from tests.builders import timestamp_at, collect_rows


def evaluate_column(spark, column):
    return collect_rows(spark.range(1), column)[0][0]


def make_position(lat, lon):
    return F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon"))


@pytest.mark.parametrize(
    "time",
    [timestamp_at(59.999999), datetime(1969, 12, 31, 23, 59, 59, 5), datetime.max],
)
def test_floor_time_truncates_to_minute(spark, time):
    truncated = evaluate_column(
        spark, times.floor_time(times.timestamp_literal(time), timedelta(minutes=1))
    )
    assert truncated == time.replace(second=0, microsecond=0)


def test_elapsed_time_ignores_daylight_saving(spark):
    elapsed = times.seconds_between(
        times.timestamp_literal(timestamp_at(-3600)),
        times.timestamp_literal(timestamp_at(3600.25)),
    )
    assert evaluate_column(spark, elapsed) == 7200.25


def test_time_bucket_rejects_fractional_second_width(spark):
    with pytest.raises(ValueError):
        times.time_bucket(
            times.timestamp_literal(timestamp_at(0)), timedelta(milliseconds=1500)
        )


def test_distance_and_bearing_across_antimeridian(spark):
    west = make_position(0.0, 179.5)
    east = make_position(0.0, -179.5)
    assert evaluate_column(spark, geo.great_circle_km(west, east)) == pytest.approx(
        6371 * math.pi / 180
    )
    assert evaluate_column(spark, geo.bearing_degrees(west, east)) == pytest.approx(90)
    antipodal_km = geo.great_circle_km(
        make_position(12.0, 10.0), make_position(-12.0, -170.0)
    )
    assert evaluate_column(spark, antipodal_km) == pytest.approx(6371 * math.pi)


def test_normalize_id_trims_spaces_but_not_other_whitespace(spark):
    assert evaluate_column(spark, text.normalize_id(F.lit(" a0b1  "))) == "A0B1 "
    assert evaluate_column(spark, text.normalize_id(F.lit("  "))) is None


def test_match_key_normalizes_spelling_variants(spark):
    key = text.match_key(
        F.lit(" Sørén's  Air,  Incorporated."), {"INCORPORATED": "INC"}
    )
    assert evaluate_column(spark, key) == "SORENS AIR INC"
