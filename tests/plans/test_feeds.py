import json
from collections import Counter
from datetime import date, timedelta

from skyledger.plans.feeds import audit, queries, raw
from skyledger.plans.feeds.conform import conform, union_feeds
from skyledger.plans.feeds.layout import FLAT, NESTED
from skyledger.plans.feeds.takes import RawConsumer
from skyledger.sources.inputs import SCHEMAS
from skyledger.sources.loads import LoadTarget
from skyledger.sources.stage import Stage
from skyledger.sql_files import load_sql
from tests.builders import (
    timestamp_at,
    collect_row_counts,
    epoch_at,
    get_executed_plan,
    make_df,
    to_json_lines,
    make_line_rows,
    lines,
    collect_rows,
    write_file,
)
from tests.comparison import data_dir, run_sql

VALID_DATE_PATH = "flat-0001/year=2021/month=12/day=07/a.json"
UNDATED = "flat-0001/year=2021/month=02/day=30/b.json"


def test_conform_parses_flat_documents_into_typed_positions(spark):
    document = {
        "gs": "73",
        "heading": 349.5,
        "baro_alt": "n/a",
        "squawk": "0421",
        "gps_alt": 1e3,
        "lon": -104.5,
        "ident": " q1 ",
        "hexid": 123,
        "clock": epoch_at(0.5),
        "lat": "39.57",
        "air_ground": "g",
        "GS": 1,
    }
    assert collect_rows(
        conform(FLAT, lines(spark, [document, "junk", {}], filename="f"))
    ) == [
        (
            73,
            350,
            None,
            421,
            1000,
            -105,
            " q1 ",
            "123",
            timestamp_at(0.5),
            40,
            "g",
            "f",
            1,
        ),
        (*[None] * 11, "f", 3),
    ]


def test_scientific_notation_is_parsed_only_for_json_numbers(spark):
    texts = [
        '{"gs": "1.0E3", "heading": 1.0E3, "clock": "1.6E9", "hexid": "1.0E3"}',
        '{"gs": "1e3", "heading": 12E345, "clock": 1.615689E9, "hexid": 12E345}',
    ]
    columns = ("aircraft_gs", "aircraft_nav_heading", "record_ts", "aircraft_hex")
    assert collect_rows(conform(FLAT, lines(spark, texts)), *columns) == [
        (None, 1000, None, "1.0E3"),
        (None, None, timestamp_at(0), "12E345"),
    ]


def test_nested_feed_derives_air_ground_from_altitude(spark):
    altitudes = ["ground", "GROUND", 1200, "-25", 0, 0.4, None]
    snapshot = {
        "now": epoch_at(0),
        "aircraft": [*({"alt_baro": a} for a in altitudes), None],
    }
    empty_snapshots = [{"aircraft": []}, {"aircraft": None}, {"aircraft": "none"}, {}]
    result = conform(NESTED, lines(spark, [snapshot, *empty_snapshots]))

    assert collect_row_counts(result, "record_ts", "file_row_number") == {
        (timestamp_at(0), 1): 8
    }
    assert collect_rows(result, "aircraft_alt_baro", "air_ground") == [
        *[(0, "G"), (None, None), (1200, "A"), (-25, "A"), (0, None), (0, "A")],
        *[(None, None)] * 2,
    ]


def test_json_is_parsed_once_regardless_of_filters(spark):
    positions = conform(FLAT, queries.read_lines(spark, data_dir("sf0.001"), FLAT))
    filtered = positions.filter(
        "aircraft_gs > 9 AND record_ts > '2021' AND aircraft_hex != 'x'"
    )
    plan = get_executed_plan(filtered.select("aircraft_lat"))
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<line_text:string>" in plan


def test_bulk_load_quarantines_malformed_lines_and_loads_each_file_once(
    spark, tmp_path
):
    stage = Stage(spark, str(tmp_path / "in"))
    target = LoadTarget(spark, str(tmp_path / "raw"))
    write_file(
        tmp_path / "in",
        VALID_DATE_PATH,
        to_json_lines({"hexid": "a "}, "", '{"cut', {"hexid": None}),
    )
    write_file(tmp_path / "in", "flat-0001/junk.json", to_json_lines("junk"))
    raw.bulk_load(FLAT, stage, target)
    raw.bulk_load(FLAT, stage, target)
    assert target.records.version == 1
    write_file(tmp_path / "in", UNDATED, to_json_lines({}))
    raw.bulk_load(FLAT, stage, target)

    assert collect_row_counts(raw.with_hexid(target.rows()).drop("v")) == {
        (VALID_DATE_PATH, 1, date(2021, 12, 7), "a "): 1,
        (VALID_DATE_PATH, 4, date(2021, 12, 7), None): 1,
        (UNDATED, 1, None, None): 1,
    }
    assert collect_row_counts(target.quarantine(), "file_row_number", "v") == {
        (3, '{"cut'): 1,
        (1, "junk"): 1,
    }
    assert collect_row_counts(
        target.ledger().drop("file_state", "file_version")
    ) == Counter(
        [
            (VALID_DATE_PATH, 2, 1, 1),
            (UNDATED, 1, 0, 0),
            ("flat-0001/junk.json", 0, 0, 1),
        ]
    )


def test_ledger_records_files_regardless_of_name_size_or_corruption(spark, tmp_path):
    for name in ("good.json", "_x.json", "12:30.json", "a.partial", "cut.json.gz"):
        write_file(tmp_path / "in", name, to_json_lines({}))
    write_file(tmp_path / "in", "empty.json", "")
    # Simulate a corrupt file with an invalid gzip stream.
    (tmp_path / "in/cut.json.gz").write_bytes(b"\x1f\x8b but then text")
    stage = Stage(spark, str(tmp_path / "in"), pass_over=r"\.partial$")
    target = LoadTarget(spark, str(tmp_path / "raw"))
    for _ in range(2):
        raw.bulk_load(FLAT, stage, target)
    assert collect_row_counts(
        target.ledger(), "filename", "loaded_rows", "file_state"
    ) == Counter(
        [(name, 1, "read") for name in ("good.json", "_x.json", "12:30.json")]
        + [("empty.json", 0, "read"), ("a.partial", 0, "passed_over")]
        + [("cut.json.gz", 0, "unreadable")]
    )


def test_date_filter_prunes_unrelated_partition_directories(spark):
    matching_paths = [
        "flat-0001/",
        "flat-0001/year=2021/",
        VALID_DATE_PATH[:-6],
        VALID_DATE_PATH,
    ]
    pruned_paths = [
        "flat-0001/year=2020/",
        "flat-0001/year=2021/month=11/",
        VALID_DATE_PATH[:-8] + "8/",
    ]
    df = make_df(spark, zip(matching_paths + pruned_paths), "filename string")
    assert collect_rows(df.filter(FLAT.leads_to(date(2021, 12, 7)))) == list(
        zip(matching_paths)
    )


def test_consumer_reads_only_rows_loaded_since_last_batch(spark, tmp_path):
    stage = Stage(spark, str(tmp_path / "in"))
    target = LoadTarget(spark, str(tmp_path / "raw"))

    def load(hex_id):
        write_file(tmp_path / "in", f"{hex_id}.json", to_json_lines({"hexid": hex_id}))
        raw.bulk_load(FLAT, stage, target)
        return RawConsumer(target, str(tmp_path / "consumer"))

    load("before").start_tracking()
    consumer = load("first")
    consumer.start_tracking()
    assert consumer.pending().count() == consumer.pending().count() == 1
    consumer.take()
    consumer.take()
    load("third").take()
    assert collect_row_counts(consumer.taken(), "take_number", "hexid") == {
        (1, "first"): 1,
        (3, "third"): 1,
    }


def test_duplicate_files_require_identical_lines_in_same_order(spark):
    line_rows = [
        *make_line_rows(["a", "", "b"], "z original", timestamp_at(0)),
        *make_line_rows(["a", "", "b"], "copy", timestamp_at(1)),
        *make_line_rows(["b", "", "a"], "reordered"),
        *make_line_rows(["a", "", "b", ""], "longer"),
        *make_line_rows(["a", " ", "b"], "padded"),
    ]
    flat_lines = make_df(spark, line_rows, SCHEMAS["flat_feed_lines"])
    feeds = {FLAT: flat_lines, NESTED: lines(spark, ["a", "", "b"])}
    duplicates = audit.find_duplicate_files(union_feeds(lambda _, df: df, feeds))
    assert collect_rows(duplicates) == [("flat", "copy", "z original", 3)]


def test_records_are_late_only_when_delay_exceeds_threshold(spark):
    documents = [{"clock": epoch_at(seconds)} for seconds in (0, -0.5, 4000)]
    report = audit.lateness_by_day(
        FLAT, lines(spark, documents, landed=timestamp_at(3600)), timedelta(hours=1)
    )
    assert collect_rows(report) == [(timestamp_at(0).date(), 3, 1, 3, 0, 3600.5)]


def test_each_value_has_exactly_one_conversion_outcome(spark):
    altitudes = [None, "", "ground", 1.0, "1.50", 1e-7, 1e30]
    snapshot = {"aircraft": [*({"alt_baro": a} for a in altitudes), 5]}
    losses = audit.conversion_losses(NESTED, lines(spark, [snapshot]))
    assert ("aircraft_alt_baro", 2, 2, 2, 2) in collect_rows(losses)


def test_preview_is_subset_of_raw_view(spark):
    input_dir = data_dir("sf0.01")
    documents = run_sql(input_dir, load_sql("feed_documents"))
    positions = run_sql(input_dir, load_sql("conform_flat_feed"))
    view_rows = documents.join(
        positions, ["filename", "file_row_number"], join_type="inner"
    ).to_pylist()
    expected = {(row["filename"], row["file_row_number"]): row for row in view_rows}

    preview = collect_rows(queries.raw_view_preview(spark, input_dir))
    assert len(preview) == 1000
    for filename, row_number, record_dt, recorded_ts, text in preview:
        row = expected.pop((filename, row_number))
        assert (record_dt, recorded_ts) == (row["record_dt"], row["record_ts"])
        assert json.loads(text) == json.loads(row["v"])
