"""Weather reports over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import utc_now
from skyledger.plans.feeds.layout import FLAT, NESTED
from skyledger.plans.tracks.airspace import aggregate_daily_traffic
from skyledger.plans.tracks.queries import track_points
from skyledger.plans.weather import temperatures
from skyledger.sources.inputs import read_input


def weather_last_march(
    spark: SparkSession,
    data_dir: str,
    postal_code: str = "ZQ4 7XZ",
    country: str = "GB",
    as_of: date | None = None,
) -> DataFrame:
    """Return a location's daily temperatures for March of the year before ``as_of`` (or today)."""
    year = (as_of or utc_now()).year - 1
    date_range = date(year, 3, 1), date(year, 3, 31)
    weather = read_input(spark, data_dir, "weather_history")
    return temperatures.get_daily_weather(weather, postal_code, country, *date_range)


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and data quality for each location in the weather history."""
    return temperatures.compute_coverage(read_input(spark, data_dir, "weather_history"))


def traffic_and_weather(
    spark: SparkSession,
    data_dir: str,
    flat_site: str = "Z-FLAT",
    nested_site: str = "Z-NEST",
    country: str = "US",
) -> DataFrame:
    """Join each receiver's daily traffic with that day's temperatures at its postal code."""
    traffic = aggregate_daily_traffic(track_points(spark, data_dir))
    weather = read_input(spark, data_dir, "weather_history")
    sites = {FLAT.name: flat_site, NESTED.name: nested_site}
    return temperatures.with_site_weather(traffic, weather, sites, country)
