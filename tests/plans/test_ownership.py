import math

import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.plans.ownership import fleets, summaries
from skyledger.plans.registry.tables import Registry
from tests.builders import (
    POINTS_SCHEMA,
    T0,
    timestamp_at,
    make_df,
    make_point,
    make_registry_df,
    collect_rows,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture(scope="module")
def registry(spark):
    tables = {
        "master": [
            {
                "mode_s_hex_code": "A1",
                "name": "FIRST",
                "mfr_mdl_code": "M",
                "eng_mfr_mdl": "0401",
            },
            {
                "mode_s_hex_code": "A1",
                "name": "SECOND",
                "mfr_mdl_code": "?",
                "eng_mfr_mdl": 7,
            },
            {"name": "NO HEX"},
        ],
        "model": [{"code": "M", "mfr": "MAKER"}, {"mfr": "NO CODE"}],
        "engine": [
            {"code": code, "horsepower": power}
            for code, power in {
                "00401": 1,
                "401": 2,
                "X401": 3,
                "401.2": 4,
                "7": 5,
            }.items()
        ],
    }
    return Registry(
        **{name: make_registry_df(spark, name, rows) for name, rows in tables.items()}
    )


def test_day_includes_start_midnight_and_excludes_next_midnight(spark, registry):
    midnight = SECONDS_PER_DAY - 9000
    positions = make_df(
        spark,
        [make_point("A1", midnight - 1e-6), make_point("B2", midnight)],
        POINTS_SCHEMA,
    )
    today = timestamp_at(0).date()
    tomorrow = timestamp_at(SECONDS_PER_DAY).date()
    counts = fleets.daily_owner_counts(positions, registry.master)
    assert dict(collect_rows(counts)) == {today: 2, tomorrow: 0}
    assert fleets.owners_seen_on(positions, registry.master, today).count() == 2


def test_registrations_as_of_selects_latest_issued(spark):
    fields = ("mode_s_hex_code", "name", "cert_issue_date", "expiration_date")
    master = [
        ("A1", "EARLIER LINE", 20210315, None),
        ("a1", "SELLER", 20210315, 20210315),
        ("A1", "BUYER", 20210317, None),
        ("A1", "UNDATED", None, None),
    ]
    result = fleets.registrations_as_of(
        make_df(
            spark,
            [make_point("A1", day * SECONDS_PER_DAY) for day in range(4)],
            POINTS_SCHEMA,
        ),
        make_registry_df(spark, "master", [dict(zip(fields, row)) for row in master]),
    )
    assert collect_rows(result.orderBy("day"), "name", "status") == [
        (None, "none"),
        ("SELLER", "valid"),
        ("SELLER", "expired"),
        ("BUYER", "valid"),
    ]


def test_sketch_stays_small_at_high_cardinality(spark):
    positions = spark.range(300_000).select(
        F.hex("id").alias("aircraft_hex"), timestamp_literal(T0).alias("record_ts")
    )
    sketches = summaries.daily_sketches(positions)
    assert len(sketches.first().sketch) < 17_000
    estimate = summaries.aircraft_estimates(sketches).first().aircraft_estimate
    assert estimate == pytest.approx(300_000, rel=0.03)
