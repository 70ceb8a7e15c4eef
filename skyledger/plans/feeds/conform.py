"""Conform any feed's JSON documents to the typed positions schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.casts import to_double, to_utc_time, to_whole_number
from skyledger.operators.columns import with_pushdown_barrier, union_with_label
from skyledger.plans.feeds.layout import Feed
from skyledger.sources.json_text import parse_objects

# The columns of the positions table, in schema order.
POSITION_COLUMNS = (
    "aircraft_gs",
    "aircraft_nav_heading",
    "aircraft_alt_baro",
    "aircraft_squawk",
    "aircraft_alt_geom",
    "aircraft_lon",
    "aircraft_flight",
    "aircraft_hex",
    "record_ts",
    "aircraft_lat",
    "air_ground",
    "filename",
    "file_row_number",
)
NUMERIC_COLUMNS = (*POSITION_COLUMNS[:6], "aircraft_lat")

# Sentinel that a receiver sends instead of an altitude for an aircraft on the ground.
ON_GROUND = "ground"


def union_feeds(
    transform: Callable[[Feed, DataFrame], DataFrame], inputs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Transform each feed's input and union the results with a leading ``feed`` column."""
    return union_with_label(
        "feed", {feed.name: transform(feed, df) for feed, df in inputs.items()}
    )


def conform(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return one position per observation, without filtering, normalising or deduplicating."""
    return observations(feed, lines).select(*POSITION_COLUMNS)


def observations(feed: Feed, lines: DataFrame) -> DataFrame:
    """Parse a batch or stream of lines into positions, retaining their source values.

    ``sent`` holds the raw text of each numeric field and ``place`` the observation's index in its
    document. Lines that are not JSON objects are dropped; unparseable values become null.
    """
    raw_fields = ", ".join(
        f"_item.`{feed.keys[name]}` AS {name}" for name in NUMERIC_COLUMNS
    )
    exploded = _explode_observations(feed, lines, feed.keys.values()).withColumn(
        "sent", F.expr(f"struct({raw_fields})")
    )
    return exploded.withColumns(_typed_columns(feed)).drop("_item")


def sightings(feed: Feed, lines: DataFrame) -> DataFrame:
    """Parse only the ``aircraft_hex``, ``record_ts`` and lineage columns of ``observations``.

    Spark cannot prune this JSON schema automatically, and many queries need only these columns.
    """
    key = feed.keys["aircraft_hex"]
    return (
        _explode_observations(feed, lines, [key])
        .withColumn("aircraft_hex", F.col("_item")[key])
        .drop("_item")
    )


def _explode_observations(
    feed: Feed, lines: DataFrame, keys: Iterable[str]
) -> DataFrame:
    """Return one timestamped row per observation, with ``keys`` as string fields of ``_item``."""
    fields = ", ".join(f"`{key}` string" for key in keys)
    if feed.list_key:
        fields = f"`{feed.list_key}` array<struct<{fields}>>"
    document = F.col("document")
    numeric_keys = [feed.time_key, *(feed.keys[name] for name in NUMERIC_COLUMNS)]
    documents = parse_objects(
        lines, f"`{feed.time_key}` string, {fields}", numeric_keys
    )
    items = document[feed.list_key] if feed.list_key else F.array(document)
    return (
        with_pushdown_barrier(
            documents.filter(document.isNotNull()), "record_ts", _observation_time(feed)
        )
        .select("*", F.posexplode(items).alias("place", "_item"))
        .withColumnRenamed("line_number", "file_row_number")
        .drop("line_text", "document")
    )


@cache
def _observation_time(feed: Feed) -> Column:
    return to_utc_time(F.col("document")[feed.time_key])


@cache
def _typed_columns(feed: Feed) -> dict[str, Column]:
    raw_values = F.col("sent")
    columns = {
        name: (
            to_whole_number(raw_values[name])
            if name in NUMERIC_COLUMNS
            else F.col("_item")[key]
        )
        for name, key in feed.keys.items()
    }
    if "air_ground" not in columns:
        raw_altitude = raw_values["aircraft_alt_baro"]
        altitude = columns["aircraft_alt_baro"]
        # Check the raw value: an altitude of 0.4 is airborne although it is stored as 0.
        is_airborne = altitude.isNotNull() & (to_double(raw_altitude) != 0)
        columns["air_ground"] = F.when(raw_altitude == ON_GROUND, "G").when(
            is_airborne, "A"
        )
        columns["aircraft_alt_baro"] = F.when(raw_altitude == ON_GROUND, 0).otherwise(
            altitude
        )
    return columns
