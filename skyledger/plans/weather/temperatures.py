"""Lookups in the daily weather history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_daily_weather(
    weather: DataFrame, postal_code: str, country: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one location's rows from ``start_date`` to ``end_date`` inclusive, ordered by date."""
    matches_location = (F.col("postal_code") == postal_code) & (
        F.col("country") == country
    )
    day = F.col("date_valid_std")
    return weather.filter(matches_location & day.between(start_date, end_date)).orderBy(
        day
    )


def compute_coverage(weather: DataFrame) -> DataFrame:
    """Return each location's date range and counts of missing, duplicate and min > max days."""
    day = F.col("date_valid_std")
    is_inverted = F.col("min_temperature_air_2m_f") > F.col("max_temperature_air_2m_f")
    daily_stats = (
        weather.filter(day.isNotNull())
        .groupBy("postal_code", "country", day)
        .agg(F.count("*").alias("rows"), F.bool_or(is_inverted).alias("is_inverted"))
    )
    return daily_stats.groupBy("postal_code", "country").agg(
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        (F.datediff(F.max(day), F.min(day)) + 1 - F.count("*")).alias("missing_days"),
        F.count_if(F.col("rows") > 1).alias("repeated_days"),
        F.count_if("is_inverted").alias("inverted_days"),
    )


def with_site_weather(
    df: DataFrame, weather: DataFrame, sites: Mapping[str, str], country: str
) -> DataFrame:
    """Join daily temperatures onto rows keyed by ``feed`` and ``day``.

    ``sites`` maps each feed to a postal code. Weather is first aggregated to one row per location
    and day, so duplicates cannot fan out the join.
    """
    daily_weather = (
        weather.filter(
            F.col("postal_code").isin(*sites.values()) & (F.col("country") == country)
        )
        .groupBy("postal_code", F.col("date_valid_std").alias("day"))
        .agg(*_temperature_aggregates())
    )
    postal_code = F.try_element_at(
        F.create_map(*map(F.lit, chain(*sites.items()))), "feed"
    )
    joined = df.withColumn("postal_code", postal_code).join(
        daily_weather, ["postal_code", "day"], "left"
    )
    return joined.select(*df.columns, *daily_weather.columns[2:])


def _temperature_aggregates() -> list[Column]:
    """Build the min, avg and max temperature aggregates, ignoring NaN and infinite values."""
    aggregates = []
    for stat, agg_func in {"min": F.min, "avg": F.avg, "max": F.max}.items():
        temperature = F.col(f"{stat}_temperature_air_2m_f")
        finite_temperature = F.when(F.abs(temperature) < float("inf"), temperature)
        aggregates.append(agg_func(finite_temperature).alias(f"{stat}_temperature_f"))
    return aggregates
