import random
from collections import Counter
from datetime import date, datetime, time, timedelta
from itertools import pairwise

import pytest

from skyledger.plans.alerts import checks, outliers, queries
from skyledger.plans.alerts.checks import Alert
from skyledger.plans.alerts.messages import standard_destinations
from skyledger.sources.inputs import SCHEMAS
from tests.builders import (
    T0,
    add_input,
    timestamp_at,
    collect_row_counts,
    make_df,
    collect_rows,
)

ALERT = Alert()
MINUTE = timedelta(minutes=1)


def make_readings_df(spark, rows):
    return make_df(spark, rows, SCHEMAS["monitored_values"])


def get_fired_checks(spark, rows):
    return checks.fired_checks(
        checks.breaches_by_check(make_readings_df(spark, rows), ALERT)
    )


def test_reading_on_window_boundary_is_included_in_both_checks(spark):
    rows = [
        (1, 101, timestamp_at(60), timestamp_at(60)),
        (1, 102, timestamp_at(60), timestamp_at(61)),
        (1, 100, timestamp_at(200), timestamp_at(200)),
        (1, 999, None, timestamp_at(0)),
        (1, 999, timestamp_at(301), timestamp_at(360.000001)),
    ]
    assert collect_row_counts(get_fired_checks(spark, rows)) == {
        (timestamp_at(60), 1, 101): 1,
        (timestamp_at(120), 2, 102): 1,
    }
    missed = checks.missed_breaches(make_readings_df(spark, rows), ALERT)
    assert collect_row_counts(missed, "reason", "last_check", "check_fired") == Counter(
        [("no_timestamp", None, None), ("late", timestamp_at(360), False)]
    )


def test_each_reading_maps_to_one_check_without_overlap(spark):
    readings = make_readings_df(
        spark,
        [
            (1, 101, timestamp_at(300), timestamp_at(0)),
            (1, 102, timestamp_at(301), timestamp_at(0)),
        ],
    )
    breaches = checks.breaches_by_check(
        readings, Alert(period=5 * MINUTE, overlap=False)
    )
    assert collect_rows(breaches, "scheduled_time", "max_value") == [
        (timestamp_at(300), 101),
        (timestamp_at(600), 102),
    ]


@pytest.mark.parametrize(
    ("down", "back"), [(time(2), time(2, 30)), (time(23, 50), time(0, 20))]
)
def test_outage_catch_up_matches_sequential_checks(spark, down, back):
    rng = random.Random(9)
    event_times = [timestamp_at(30 * rng.randrange(-400, 40)) for _ in range(500)]
    rows = [
        (1, 101, t, t + timedelta(seconds=30 * rng.randrange(-1, 6)))
        for t in event_times
    ]

    def is_in_outage(time_of_day):
        return (
            down <= time_of_day < back
            if down < back
            else not back <= time_of_day < down
        )

    successful_checks = [
        t for n in range(-260, 60) if not is_in_outage((t := T0 + n * MINUTE).time())
    ]
    expected = {
        (check_time, start, count): 1
        for start, check_time in pairwise(successful_checks)
        if (
            count := sum(
                start <= t <= check_time and arrived_at <= check_time
                for _, _, t, arrived_at in rows
            )
        )
    }
    assert (
        collect_row_counts(
            checks.checks_with_catch_up(
                make_readings_df(spark, rows), ALERT, down, back
            )
        )
        == expected
    )


def test_incidents_span_days_and_end_at_first_check_without_breach(spark):
    midnight = datetime(2024, 3, 5)
    runs = [(-9, -5), (-3, 2900), (2902, 2902), (4000, 4319), (4321, 4322)]
    breach_times = [
        midnight + (n - 0.5) * MINUTE for a, b in runs for n in range(a, b + 1)
    ]
    incidents = checks.incidents(
        get_fired_checks(spark, [(1, 101, t, t) for t in breach_times]), ALERT
    )
    assert collect_row_counts(incidents, "first_check", "check_count") == Counter(
        (midnight + a * MINUTE, b - a + 1) for a, b in runs
    )


def test_history_includes_untriggered_checks_and_sorts_newest_first(spark, tmp_path):
    add_input(
        tmp_path, "monitored_values", [(1, 101, timestamp_at(90), timestamp_at(91))]
    )
    history = queries.alert_history(
        spark, str(tmp_path), armed_at=timestamp_at(1), as_of=timestamp_at(200)
    )
    assert collect_rows(history) == [
        (timestamp_at(180), "CONDITION_FALSE"),
        (timestamp_at(120), "TRIGGERED"),
        (timestamp_at(60), "CONDITION_FALSE"),
    ]


def test_messages_are_compact_json_envelopes():
    assert [
        destination.message() for destination in standard_destinations(Alert("HOT", 7))
    ] == [
        '{"text/plain":"Monitored values over 7"}',
        '{"text/html":"<p>Monitored values over 7</p>"}',
        '{"application/json":"[{\\"alertname\\":\\"HOT\\"}]"}',
    ]


def test_outliers_require_source_baseline_and_strictly_exceed_threshold(spark):
    history = {1: [10, 13, 20, 2**63 - 1], 2: [5, 5, 5, 5], 3: [0, 0, 0]}
    new_values = {1: [41, 42, -8, -9, -(2**63)], 2: [10, 11], 3: [999], None: [999]}
    rows = [
        (source, value, timestamp_at(seconds), T0)
        for seconds, values_by_source in [(0, history), (86_400, new_values)]
        for source, values in values_by_source.items()
        for value in values
    ]
    result = outliers.detect_outliers(
        make_readings_df(spark, rows), date(2021, 3, 15), 4, 5
    )
    assert collect_row_counts(result, "value", "baseline", "spread") == Counter(
        [(42, 16.5, 5.0), (-9, 16.5, 5.0), (-(2**63), 16.5, 5.0), (11, 5.0, 1.0)]
    )
