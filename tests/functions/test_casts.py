from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from skyledger.functions import casts
from tests.builders import make_df, collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, set_conf):
    set_conf("spark.sql.ansi.enabled", request.param)

    def check_cases(convert, cases):
        df = make_df(spark, [(text,) for text in cases], "text string").repartition(1)
        assert dict(collect_rows(df, "text", convert(F.col("text")))) == cases

    return check_cases


def test_to_whole_number_rounds_half_away_from_zero(check):
    invalid = [
        "",
        " ",
        "n/a",
        "1,5",
        "1e3",
        "NaN",
        "1d",
        "0x10",
        "1 2",
        "\t7",
        "7\n",
        ".",
        "-",
        None,
    ]
    numbers = {"0421": 421, "-104.5": -105, "2.5": 3, " +39.49 ": 39, ".5": 1, "7.": 7}
    edge_cases = {
        "2.49999999999999999999999999999999999999999": 2,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.4": -(2**63),
        "9223372036854775807.5": None,
        "9" * 60: None,
        "1.25E7": 12_500_000,
    }
    check(casts.to_whole_number, dict.fromkeys(invalid) | numbers | edge_cases)


def test_has_fraction_handles_decimal_and_scientific_notation(check):
    cases = {"1": False, "1.00": False, "1.001": True, "1.0E-4": True, "1.25E7": False}
    check(casts.has_fraction, cases)


def test_to_date_parses_only_valid_dates_in_supported_formats(check):
    invalid = [
        "20210230",
        "2021-0317",
        "2021-3-7",
        "2021",
        "00000101",
        "2021/03/17",
        "20210317x",
    ]
    dates = {"20200229": date(2020, 2, 29), "2021-03-17": date(2021, 3, 17)}
    check(casts.to_date, dict.fromkeys(invalid) | dates)


def test_to_utc_time_parses_epoch_seconds_and_iso_8601(check):
    invalid = [
        "",
        "n/a",
        "2021-03-17",
        "2021-02-30T00:00:00",
        "now",
        "2021-03-17T25:00:00",
    ]
    out_of_range = [
        "253402300800",
        "-62135596801",
        "9" * 30,
        "0001-01-01T00:00:00+01:00",
    ]
    timestamps = {
        "1638835200": datetime(2021, 12, 7),
        " 1615939200.4 ": datetime(2021, 3, 17, 0, 0, 0, 400_000),
        "1.6159392004E9": datetime(2021, 3, 17, 0, 0, 0, 400_000),
        "-0.5": datetime(1969, 12, 31, 23, 59, 59, 500_000),
        "253402300799.999999": datetime.max,
        "2021-03-14T02:30:00": datetime(2021, 3, 14, 2, 30),
        "2021-03-14T02:30Z": datetime(2021, 3, 14, 2, 30),
        "2021-03-14T02:30": datetime(2021, 3, 14, 2, 30),
        "2021-03-14T02:30:00.25-07:30": datetime(2021, 3, 14, 10, 0, 0, 250_000),
        "20210317T010203Z": datetime(2021, 3, 17, 1, 2, 3),
        "2021-03-17T01:02:03,5Z": datetime(2021, 3, 17, 1, 2, 3, 500_000),
        "2021-03-14T02:30:00+0100": datetime(2021, 3, 14, 1, 30),
    }
    check(casts.to_utc_time, dict.fromkeys(invalid + out_of_range) | timestamps)
