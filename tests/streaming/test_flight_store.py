"""End-to-end flight store tests with ongoing file arrivals and injected job crashes."""

from collections import Counter

import pytest

from skyledger.plans.feeds.layout import FLAT
from skyledger.plans.store.flight_store import FlightStore
from skyledger.sources.inputs import SCHEMAS
from tests.builders import (
    timestamp_at,
    collect_row_counts,
    epoch_at,
    make_df,
    to_json_lines,
    write_file,
)


def make_sightings_jsonl(*hex_ids):
    return to_json_lines(
        *(
            {"hexid": hex_id, "clock": epoch_at(n * 10**7)}
            for n, hex_id in enumerate(hex_ids)
        )
    )


@pytest.fixture
def landing(tmp_path):
    for table_name in ("master", "model", "engine"):
        write_file(tmp_path, f"in/{table_name}/a.txt", "header\n")
    write_file(tmp_path, "in/flat/a", make_sightings_jsonl("A", "B") + "junk\n")
    write_file(tmp_path, "in/nested/n", to_json_lines({"aircraft": [{"hex": "N"}]}))
    return tmp_path / "in"


@pytest.fixture
def store(spark, landing):
    return FlightStore(spark, str(landing), str(landing.parent / "store"))


def test_reloads_only_modified_files_with_new_created_event(
    spark, store, landing, despite_crashes
):
    write_file(landing, "flat/quiet", make_sightings_jsonl("Q"))
    store.load_all()
    write_file(landing, "flat/a", make_sightings_jsonl("Z"), timestamp_at(100))
    write_file(
        landing, "flat/quiet", make_sightings_jsonl("UNANNOUNCED"), timestamp_at(100)
    )
    events = [(101, "created", "a"), (0, "created", "quiet"), (200, "deleted", "quiet")]
    rows = [
        (1, timestamp_at(s), event_type, name, None)
        for s, event_type, name in [*events, (5, "created", "n")]
    ]
    events_df = make_df(spark, rows, SCHEMAS["storage_events"])

    assert despite_crashes(lambda: store.reload_rewritten(events_df)) == 8
    assert despite_crashes(lambda: store.reload_rewritten(events_df)) == 0
    assert collect_row_counts(
        store.positions_with_reloads(), "aircraft_hex", "reloaded"
    ) == Counter([("Z", True), ("Q", False), ("N", False)])
    assert store.quarantine().isEmpty() and store.raw[FLAT].rows().count() == 2


def test_reloading_both_feeds_rewrites_positions_once(
    spark, store, landing, despite_crashes
):
    store.load_all()
    store.insert_new_positions()
    initial_version = store.positions.version
    write_file(landing, "flat/a", make_sightings_jsonl("Z"), timestamp_at(100))
    write_file(
        landing,
        "nested/n",
        to_json_lines({"aircraft": [{"hex": "M"}]}),
        timestamp_at(100),
    )
    rows = [
        (n, timestamp_at(101), "created", name, None) for n, name in enumerate("an")
    ]
    events_df = make_df(spark, rows, SCHEMAS["storage_events"])

    despite_crashes(lambda: store.reload_rewritten(events_df))
    assert store.positions.version == initial_version + 1
    assert collect_row_counts(
        store.positions_with_reloads(), "aircraft_hex", "reloaded"
    ) == Counter([("Z", True), ("M", True)])
