"""End-to-end tests for the CLI commands."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from skyledger.catalog import REPORTS, STREAMS, parse_settings
from skyledger.cli import main
from skyledger.plans.feeds.layout import FLAT
from skyledger.plans.store.flight_store import FlightStore
from skyledger.sources.table import Table
from tests.builders import (
    T0,
    add_input,
    collect_row_counts,
    make_csv_line,
    epoch_at,
    to_json_lines,
    collect_rows,
    write_file,
)
from tests.comparison import data_dir


def test_flight_store_lifecycle(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    master_line = make_csv_line(
        "master", name="OWNER  ", mode_s_hex_code=" A1 ", mfr_mdl_code="M"
    )
    files = {
        "flat/flat-0001/a.json": to_json_lines(
            {"hexid": "A1", "clock": epoch_at(0)}, "", "junk"
        ),
        "nested/nest-0001/a.json": to_json_lines(
            {"aircraft": [{"hex": "A1"}, {"hex": "B2"}]}
        ),
        "master/master.txt.gz": to_json_lines(
            "header", master_line, make_csv_line("master", county="x")
        ),
        "model/models.txt.gz": "header\nM,MAKER\n",
        "engine/engines.txt.gz": "header\n",
    }
    for name, text in files.items():
        write_file(landing_dir, name, text)
    path_args = ["--landing", str(landing_dir), "--store", str(tmp_path / "store")]
    store = FlightStore(spark, str(landing_dir), str(tmp_path / "store"))

    with pytest.raises(PySparkException, match="rejected in flat-0001/a.json"):
        main(["build", *path_args, "--strict"])
    assert (
        store.raw[FLAT].records.version == store.registry_tables["master"].version == 0
    )

    for _ in range(2):
        main(["build", *path_args])
        assert collect_rows(store.table_counts()) == [
            ("flat_raw", 1, 1, 1),
            ("nested_raw", 1, 0, 0),
            ("registry_master", 1, 1, 1),
            ("registry_model", 1, 0, 1),
            ("registry_engine", 0, 0, 1),
            ("positions", 3, 0, 0),
        ]
    assert [row[1:] for row in collect_rows(store.view_counts())] == [
        *[(4, 1, 1), (4, 1, 1), (5, 1, 1), (4, 1, 1)],
        (56, 3, 2),
    ]

    write_file(
        landing_dir,
        "flat/flat-0001/b.json",
        to_json_lines({"hexid": "A1", "clock": epoch_at(9)}),
    )
    add_input(
        tmp_path, "storage_events", [(1, T0, "deleted", "nest-0001/a.json", None)]
    )
    main(["follow", *path_args, "--once"])
    main(["purge", *path_args, "--data", str(tmp_path)])
    for table in ("positions", "flat_raw/records"):
        main(["recluster", f"{tmp_path}/store/{table}"])
    main(["build", *path_args])
    query = "SELECT filename, name, mfr FROM aircraft_flight_vw"
    date_range_args = ["--days", "2021-03-14", "2021-03-14"]
    main(
        ["sql", *path_args, *date_range_args, query, "--out", str(tmp_path / "answer")]
    )
    assert (spark.table("directory").count(), spark.table("quarantine").count()) == (
        3,
        2,
    )
    assert collect_row_counts(spark.read.parquet(str(tmp_path / "answer"))) == {
        ("flat-0001/a.json", "OWNER", "MAKER"): 1,
        ("flat-0001/b.json", "OWNER", "MAKER"): 1,
    }


def test_stream_and_follow_orders_support_once_flag(spark, tmp_path):
    add_input(tmp_path, "monitored_values", [(1, 8, T0, T0)])
    write_file(tmp_path, "orders/a.json", '[{"DETAIL_ID": 1}]')
    run_once_args = ["--store", str(tmp_path / "store"), "--once"]
    threshold_args = ["--set", "alert.threshold=7"]
    main(
        [
            "stream",
            "threshold_alert",
            "--data",
            str(tmp_path),
            *threshold_args,
            *run_once_args,
        ]
    )
    main(["follow-orders", "--landing", str(tmp_path), *run_once_args])
    assert Table(spark, f"{tmp_path}/store/threshold_alert").read().count() == 2
    main(["show", f"{tmp_path}/store/order_details", "--out", f"{tmp_path}/export"])
    assert spark.read.parquet(f"{tmp_path}/export").count() == 1


def test_report_prints_results_and_list_prints_catalog(spark, capsys):
    as_of_args = ["--set", "as_of=2022-01-01"]
    main(["report", "weather_last_march", "--data", data_dir("sf0.001"), *as_of_args])
    assert "2021-03-" in capsys.readouterr().out
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(REPORTS) + len(STREAMS)


def test_settings_are_cast_to_type_of_default_value():
    settings = parse_settings(
        REPORTS["budget_burndown"], ["plan.budget=9.1", "plan.start=2022-01-01"]
    )
    assert (settings["plan"].budget, settings["plan"].start) == (
        Decimal("9.1"),
        date(2022, 1, 1),
    )
    assert parse_settings(REPORTS["flight_legs"], ["max_gap=90"]) == {
        "max_gap": timedelta(0, 90)
    }
    assert parse_settings(STREAMS["stream_budget_alerts"], ["percents=[80]"])[
        "percents"
    ] == [80]
    assert not parse_settings(STREAMS["threshold_alert"], ["alert.overlap=false"])[
        "alert"
    ].overlap


@pytest.mark.parametrize(
    "setting", ["budget=1", "plan.limit=1", "plan.budget=much", "plan=1"]
)
def test_invalid_setting_fails_fast(setting):
    with pytest.raises(SystemExit):
        main(["report", "budget_burndown", "--data", "unused", "--set", setting])
