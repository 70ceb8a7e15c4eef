"""Each job processes an initial batch, then a late batch with a crash injected at every commit."""

from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.plans.alerts.checks import Alert
from skyledger.plans.alerts.messages import standard_destinations
from skyledger.sources.inputs import stream_input
from skyledger.sql_files import load_sql
from skyledger.streaming import queries
from skyledger.streaming.monitor import AlertMonitor
from tests.builders import (
    add_input,
    timestamp_at,
    collect_row_counts,
    make_csv_line,
    epoch_at,
    make_line_rows,
    collect_rows,
)
from tests.comparison import assert_same_rows, data_dir, run_sql


@pytest.fixture
def follow(spark, tmp_path, despite_crashes):
    def run(make_job, table, first_batch, late_batch, empty_table=None):
        def create_job():
            return make_job(spark, str(tmp_path), str(tmp_path / "job"))

        if empty_table:
            add_input(tmp_path, empty_table, [])
        add_input(tmp_path, table, first_batch)
        create_job().catch_up()
        add_input(tmp_path, table, late_batch)
        assert despite_crashes(lambda: create_job().catch_up()) >= 2
        return create_job().read()

    return run


def make_flat_feed_lines(filename, *observations):
    """Build flat feed lines from (hex id, seconds, extra fields) tuples.

    Also appends a record with no timestamp and a malformed line.
    """
    documents = [
        {"hexid": hex_id, "clock": epoch_at(seconds), **fields}
        for hex_id, seconds, fields in observations
    ]
    return make_line_rows(
        [*documents, {"hexid": "NO TIME", "squawk": 7700}, "junk"], filename
    )


def test_deduplicates_positions_regardless_of_lateness(follow):
    first_batch = make_flat_feed_lines(
        "a", ("A", 10**7, {"gs": 1}), ("A", 10**7, {"gs": "1.2"}), ("A", 5, {})
    )
    late_batch = make_flat_feed_lines(
        "b", ("A", 5, {}), ("A", 5, {"gs": 2}), ("A", 0, {})
    )
    positions_df = follow(
        queries.stream_distinct_positions, "flat_feed_lines", first_batch, late_batch
    )
    assert collect_row_counts(positions_df, "record_ts", "aircraft_gs") == Counter(
        [
            (timestamp_at(10**7), 1),
            (timestamp_at(5), None),
            (timestamp_at(5), 2),
            (timestamp_at(0), None),
        ]
    )


def test_late_position_updates_first_seen_or_wins_tiebreak(follow):
    first_batch = make_flat_feed_lines("m", ("A", 50, {}), ("B", 50, {"baro_alt": 1}))
    late_batch = make_flat_feed_lines(
        "a", ("a ", 10, {"baro_alt": 9}), ("B", 50, {"baro_alt": 2}), ("C", 1, {})
    )
    make_job = queries.stream_aircraft_state
    state_df = follow(
        make_job, "flat_feed_lines", first_batch, late_batch, "nested_feed_lines"
    )
    assert collect_row_counts(
        state_df, "aircraft_hex", "first_seen", "last_seen", "aircraft_alt_baro"
    ) == Counter(
        [
            ("A", timestamp_at(10), timestamp_at(50), None),
            ("B", timestamp_at(50), timestamp_at(50), 2),
            ("C", timestamp_at(1), timestamp_at(1), None),
        ]
    )


def test_late_file_updates_hourly_traffic_by_event_time(follow):
    first_batch = make_flat_feed_lines(
        "a", ("A", 0, {"air_ground": "A"}), ("A", 1800, {})
    )
    late_batch = make_flat_feed_lines(
        "b", ("A", 1, {}), ("a", 1799, {"baro_alt": 7}), (None, 2, {})
    )
    make_job = queries.stream_hourly_traffic
    hourly_df = follow(
        make_job, "flat_feed_lines", first_batch, late_batch, "nested_feed_lines"
    )
    assert collect_row_counts(hourly_df) == {
        ("flat", timestamp_at(-1800), 4, 1, 2, 7): 1,
        ("flat", timestamp_at(1800), 1, 0, 1, None): 1,
    }


def test_owner_activity_counts_distinct_aircraft_across_batches(follow, tmp_path):
    master_lines = [
        make_csv_line("master", name="OWNER", mode_s_hex_code=code) for code in "AAB"
    ]
    add_input(
        tmp_path, "registry_master_lines", make_line_rows(["header", *master_lines])
    )
    first_batch = make_flat_feed_lines("a", ("A", 50, {}), ("UNKNOWN", 1, {}))
    late_batch = make_flat_feed_lines("b", ("A", 10, {}), ("B", 20, {}))
    activity_df = follow(
        queries.stream_owner_activity, "flat_feed_lines", first_batch, late_batch
    )
    assert collect_row_counts(activity_df) == {
        ("OWNER", timestamp_at(0).date(), 3, 2, timestamp_at(10), timestamp_at(50)): 1
    }


def test_late_report_merges_two_emergency_episodes(follow):
    def make_snapshot_lines(filename, *reports):
        documents = [
            {"now": epoch_at(seconds), "aircraft": [{"hex": "a", "squawk": squawk}]}
            for seconds, squawk in reports
        ]
        return make_line_rows(documents, filename)

    first_batch = make_snapshot_lines(
        "a", (0, 7700), (100, 7700), (1100, 7700), (1700, 7700), (50, 1200)
    )
    late_batch = make_snapshot_lines(
        "b", (600, "7700"), (100, 7700), (50, 7700), (60, 7600)
    )
    make_job = queries.stream_emergency_episodes
    assert collect_row_counts(
        follow(
            make_job, "nested_feed_lines", first_batch, late_batch, "flat_feed_lines"
        )
    ) == {
        ("A", 7700, timestamp_at(0), timestamp_at(1100), 5): 1,
        ("A", 7700, timestamp_at(1700), timestamp_at(1700), 1): 1,
        ("A", 7600, timestamp_at(60), timestamp_at(60), 1): 1,
    }


FIRST_READINGS = [
    (1, 101, timestamp_at(9000), timestamp_at(9001)),
    (1, 150, timestamp_at(30), timestamp_at(31)),
]
LATE_READINGS = [
    (None, 120, timestamp_at(40), timestamp_at(60)),
    (1, 999, timestamp_at(40), timestamp_at(61)),
    (1, 101, timestamp_at(70), timestamp_at(70)),
]


def test_check_is_recorded_once_with_all_breaches(follow):
    fired_df = follow(
        queries.threshold_alert, "monitored_values", FIRST_READINGS, LATE_READINGS
    )
    assert collect_row_counts(fired_df) == Counter(
        [
            (timestamp_at(60), 2, 150),
            (timestamp_at(120), 1, 101),
            (timestamp_at(9060), 1, 101),
        ]
    )


def test_table_rejects_batches_from_another_checkpoint(spark, tmp_path):
    add_input(tmp_path, "monitored_values", FIRST_READINGS)
    job = queries.threshold_alert(spark, str(tmp_path), str(tmp_path / "job"))
    job.catch_up()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        replace(job, path=str(tmp_path / "elsewhere")).catch_up()


def test_monitor_records_each_check_once_whether_or_not_it_fires(
    spark, follow, tmp_path
):
    def make_monitor():
        destinations = standard_destinations(Alert())
        return AlertMonitor(
            spark,
            str(tmp_path / "job"),
            Alert(),
            destinations,
            timestamp_at(-1),
            timestamp_at(300),
        )

    first_batch = [
        (1, 101, timestamp_at(30), timestamp_at(31)),
        (1, 5, timestamp_at(60), timestamp_at(60)),
        (1, None, timestamp_at(100), timestamp_at(120)),
    ]
    late_batch = [
        (1, 200, timestamp_at(110), timestamp_at(120)),
        (1, 999, timestamp_at(40), timestamp_at(121)),
        (1, 1, timestamp_at(290), timestamp_at(299)),
    ]
    history_df = follow(
        lambda *_: make_monitor().job(
            stream_input(spark, str(tmp_path), "monitored_values")
        ),
        *("monitored_values", first_batch, late_batch),
    )
    untriggered_checks = [
        (timestamp_at(seconds), "CONDITION_FALSE", 0, 0, 0) for seconds in (0, 180, 240)
    ]
    triggered_checks = [
        (timestamp_at(60), "TRIGGERED", 2, 1, 3),
        (timestamp_at(120), "TRIGGERED", 3, 1, 3),
    ]
    assert collect_row_counts(history_df) == Counter(
        untriggered_checks + triggered_checks
    )
    make_monitor().close_through(timestamp_at(9999))
    assert collect_rows(
        make_monitor().checks_between(timestamp_at(240), timestamp_at(9999)),
        "rows_seen",
    ) == [(1,), (0,)]
    assert (
        make_monitor().outbox.read().count() == 6
        and make_monitor().checks_between().isEmpty()
    )


def test_running_monitor_records_checks_while_stream_is_idle(spark, tmp_path):
    add_input(tmp_path, "monitored_values", [])
    alert = Alert(period=timedelta(seconds=1))
    monitor = AlertMonitor(
        spark, str(tmp_path / "job"), alert, standard_destinations(alert)
    )
    values_df = stream_input(spark, str(tmp_path), "monitored_values")
    query = monitor.job(values_df, delivered_within=timedelta(0)).start("1 second")
    try:
        assert any(
            query.awaitTermination(1) or monitor.history.has_data() for _ in range(90)
        )
    finally:
        query.stop()
    assert collect_row_counts(monitor.checks_between(), "state").keys() == {
        ("CONDITION_FALSE",)
    }


def test_single_file_table_can_be_streamed(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    job = queries.threshold_alert(spark, input_dir, str(tmp_path))
    job.catch_up()
    assert_same_rows(job.read(), run_sql(input_dir, load_sql("fired_checks")))


def test_outbox_has_no_duplicate_notifications_per_check(follow):
    outbox_df = follow(
        queries.notification_outbox, "monitored_values", FIRST_READINGS, LATE_READINGS
    )
    assert collect_row_counts(outbox_df, "scheduled_time") == {
        (timestamp_at(60),): 3,
        (timestamp_at(120),): 3,
        (timestamp_at(9060),): 3,
    }


def make_usage_rows(*rows):
    return [
        (name, 1, datetime(2023, 1, day), None, Decimal(amount))
        for name, day, amount in rows
    ]


def test_usage_below_all_thresholds_accumulates_across_batches(follow):
    first_batch = make_usage_rows(("S", 9, 7))
    late_batch = make_usage_rows(("S", 2, 7))
    make_job = queries.stream_budget_alerts
    alerts_df = follow(
        make_job, "service_usage", first_batch, late_batch, "warehouse_metering"
    )
    assert collect_row_counts(alerts_df) == {("S", 10, datetime(2023, 1, 9), 42): 1}


def test_late_usage_backdates_budget_alert_and_refund_retracts_alert(follow):
    first_batch = make_usage_rows(
        ("S", 9, 70), ("REFUNDED", 9, 20), ("UNTOUCHED", 9, "13.333333334")
    )
    late_batch = make_usage_rows(
        ("S", 2, 7), ("S", 2, 7), ("REFUNDED", 1, -10), ("SHORT", 1, "13.333333333")
    )
    make_job = queries.stream_budget_alerts
    alerts_df = follow(
        make_job, "service_usage", first_batch, late_batch, "warehouse_metering"
    )
    assert collect_row_counts(alerts_df) == {
        ("S", 10, datetime(2023, 1, 2), 42): 1,
        ("S", 50, datetime(2023, 1, 9), 252): 1,
        ("UNTOUCHED", 10, datetime(2023, 1, 9), Decimal("40.000000002")): 1,
    }
