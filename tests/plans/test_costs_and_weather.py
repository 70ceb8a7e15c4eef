from datetime import date, datetime
from decimal import Decimal

import pytest

from skyledger.functions.times import utc_now
from skyledger.plans.costs import queries as costs
from skyledger.plans.costs.spend import BillingPlan
from skyledger.plans.weather import queries as weather
from skyledger.plans.weather.temperatures import with_site_weather
from skyledger.sources.inputs import SCHEMAS
from tests.builders import add_input, get_executed_plan, make_df, collect_rows
from tests.comparison import data_dir


@pytest.fixture
def usage(spark, tmp_path):
    """Write compute usage for December to March and storage usage for January, February and May."""
    metering = [
        ((2022, 12, 31), "W", 5),
        ((2023, 1, 1), "W", 6),
        ((2023, 3, 1), "W", 7),
    ]
    add_input(
        tmp_path,
        "warehouse_metering",
        [
            {
                "start_time": datetime(*day),
                "warehouse_name": name,
                "credits_used": Decimal(credits),
            }
            for day, name, credits in [*metering, ((2023, 2, 9), None, 120)]
        ]
        + [{"credits_used": Decimal(99)}],
    )
    add_input(
        tmp_path, "service_usage", [("S", 1, datetime(2023, 1, 31), None, Decimal(6))]
    )
    storage = [
        (date(2023, 1, 1), 2**40, 2**39, 2**38),
        (date(2023, 1, 2), 2**40, 0, 2**38),
        (date(2023, 2, 1), 2**36, 2**36, 0),
        (date(2023, 5, 1), 2**40, None, 0),
    ]
    add_input(tmp_path, "storage_usage", storage)
    return str(tmp_path)


def test_storage_classes_are_rounded_before_summing(spark, usage):
    january, february = collect_rows(costs.budget_burndown(spark, usage))
    assert january == (date(2023, 1, 1), 36, 34.5, 70.5, 70.5, 329.5)
    assert february[2:] == pytest.approx((2.898, 362.898, 433.398, -33.398))


def test_full_burndown_includes_compute_only_and_storage_only_months(spark, usage):
    months = collect_rows(
        costs.budget_burndown_all_months(spark, usage), "coverage", "running_total"
    )
    total = pytest.approx(454.398)
    assert months[2:] == [("compute_only", total), ("storage_only", total)]


def test_credit_price_and_start_date_are_configurable(spark, usage):
    plan = BillingPlan(credit_price=Decimal("2.125"), start=date(2023, 3, 1))
    report = collect_rows(costs.monthly_compute_cost(spark, usage, plan))
    assert report == [(date(2023, 3, 1), 7, Decimal("14.875"))]


def test_ties_share_rank_and_cost_change_is_null_after_idle_month(spark, usage):
    report = costs.cost_by_consumer(spark, usage).orderBy("month", "consumer")
    assert collect_rows(
        report, "consumer", "cost_share", "cost_rank", "cost_change"
    ) == [
        ("S", 0.5, 1, None),
        ("W", 0.5, 1, None),
        ("UNKNOWN", 1.0, 1, None),
        ("W", 1.0, 1, None),
    ]


def test_forecast_includes_idle_months_and_is_non_negative(spark, usage):
    forecast = costs.compute_cost_forecast(
        spark, usage, history_months=3, months_ahead=1
    )
    april = date(2023, 4, 1)
    assert collect_rows(forecast.orderBy("consumer")) == [
        ("S", april, -9.0, 0.0),
        ("UNKNOWN", april, 0.0, 120.0),
        ("W", april, 1.5, 16.0),
    ]


def test_weather_last_march_pushes_down_filters_and_sorts_by_date(spark, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    march = weather.weather_last_march(
        spark, data_dir("sf0.01"), as_of=date(2023, 6, 1)
    )
    plan = get_executed_plan(march)
    assert (
        "EqualTo(country,GB)" in plan
        and "LessThanOrEqual(date_valid_std,2022-03-31)" in plan
    )
    days = [row.date_valid_std for row in march.collect()]
    assert days == sorted(days)


def test_site_weather_ignores_non_finite_values(spark):
    day, infinity = date(2021, 1, 1), float("inf")
    history = [
        ("P", "US", day, -infinity, 10.0, float("nan")),
        ("P", "US", day, 1.0, 20.0, infinity),
        ("P", "GB", day, 0.0, 0.0, 0.0),
    ]
    daily = make_df(spark, [("flat", day), ("other", day)], "feed string, day date")
    history = make_df(spark, history, SCHEMAS["weather_history"])
    assert collect_rows(
        with_site_weather(daily, history, {"flat": "P"}, "US").orderBy("feed")
    ) == [
        ("flat", day, 1.0, 15.0, None),
        ("other", day, None, None, None),
    ]


def test_weather_last_march_defaults_to_current_date(spark, tmp_path):
    days = [date(utc_now().year - years_ago, 3, 9) for years_ago in (0, 1, 2)]
    add_input(tmp_path, "weather_history", [("ZQ4 7XZ", "GB", day) for day in days])
    march = weather.weather_last_march(spark, str(tmp_path))
    assert collect_rows(march, "date_valid_std") == [(days[1],)]
