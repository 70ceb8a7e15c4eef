"""Raw tables that store every delivered document unmodified, with its source file and line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.casts import to_utc_time
from skyledger.functions.documents import as_variant, elements_at, text_at
from skyledger.functions.times import day_of
from skyledger.plans.feeds.conform import conform
from skyledger.plans.feeds.layout import FLAT, NESTED, Feed
from skyledger.sources.json_text import classify_json_lines
from skyledger.sources.loads import FileReader, LoadTarget
from skyledger.sources.outcomes import OUTCOME, filter_accepted
from skyledger.sources.stage import Stage

RAW_COLUMNS = ("filename", "file_row_number", "record_dt", "v")


def arrival_date() -> Column:
    """Return the file's arrival date. Continuous loads use it; bulk loads use the folder date."""
    return day_of(F.col("file_last_modified"))


def raw_records(lines: DataFrame, record_dt: Column) -> DataFrame:
    """Convert each line to a raw record with its ``outcome``. ``v`` holds the unmodified text."""
    return classify_json_lines(lines).select(
        "filename",
        F.col("line_number").alias("file_row_number"),
        record_dt.alias("record_dt"),
        F.col("line_text").alias("v"),
        OUTCOME,
    )


def file_reader(stage: Stage, record_dt: Column, route: str) -> FileReader:
    """Return a reader that converts staged files to raw records tagged with ``route``."""
    route_col = F.lit(route)
    return lambda files: raw_records(stage.lines(files), record_dt).withColumn(
        "route", route_col
    )


def load_files(
    stage: Stage,
    candidate_files: DataFrame,
    target: LoadTarget,
    record_dt: Column,
    route: str,
) -> None:
    """Load the candidate files that the target has not already ingested."""
    target.load_new(stage, candidate_files, file_reader(stage, record_dt, route))


def bulk_load(feed: Feed, stage: Stage, target: LoadTarget) -> None:
    """Load all of a feed's files that are not yet loaded, with the folder date as ``record_dt``."""
    load_files(stage, stage.listing(), target, feed.folder_date(), "bulk")


def conform_records(feed: Feed, records: DataFrame) -> DataFrame:
    """Convert accepted raw records to typed positions."""
    lines = filter_accepted(records).select(
        "filename",
        F.col("file_row_number").alias("line_number"),
        F.col("v").alias("line_text"),
    )
    return conform(feed, lines)


def with_hexid(flat_raw: DataFrame) -> DataFrame:
    """Return raw flat-feed rows with the aircraft ID extracted from each document."""
    hexid = text_at(as_variant(F.col("v")), FLAT.keys["aircraft_hex"])
    return flat_raw.select(*RAW_COLUMNS, hexid.alias("hexid"))


def with_aircraft_count(nested_raw: DataFrame) -> DataFrame:
    """Return raw nested-feed rows with the aircraft array's size, or null if there is no array."""
    aircraft_count = F.array_size(elements_at(as_variant(F.col("v")), NESTED.list_key))
    return nested_raw.select(
        *RAW_COLUMNS, aircraft_count.cast("long").alias("aircraft_count")
    )


def with_recorded_ts(flat_raw: DataFrame) -> DataFrame:
    """Return raw flat-feed rows with the event time extracted from each document."""
    parsed = flat_raw.withColumn(
        "_clock", text_at(as_variant(F.col("v")), FLAT.time_key)
    )
    return parsed.select(
        *RAW_COLUMNS[:3], to_utc_time(F.col("_clock")).alias("recorded_ts"), "v"
    )
