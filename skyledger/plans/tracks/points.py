"""Track points: cleaned observations, deduplicated by aircraft and timestamp."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.casts import to_double
from skyledger.functions.text import normalize_id
from skyledger.functions.times import time_bucket
from skyledger.operators.ranking import first_per_key

POINT_COLUMNS = (
    "aircraft_hex",
    "record_ts",
    "feed",
    "aircraft_flight",
    "lat",
    "lon",
    "aircraft_gs",
    "aircraft_alt_baro",
    "aircraft_alt_geom",
    "aircraft_squawk",
    "air_ground",
)
# Sort order for deduplication: the first observation per aircraft and timestamp is kept.
PRECEDENCE_COLUMNS = ("feed", "filename", "file_row_number", "place")


def select_candidate_points(observations: DataFrame) -> DataFrame:
    """Select observations that have a timestamp and an aircraft id, and normalise their ids.

    Coordinates are not rounded. If either is missing or out of range, both are set to null.
    """
    lat, lon = (
        to_double(F.col("sent")[f"aircraft_{axis}"]).alias(axis)
        for axis in ("lat", "lon")
    )
    position = F.col("_fix")
    is_valid = (F.abs(position["lat"]) <= 90) & (F.abs(position["lon"]) <= 180)
    cleaned = observations.withColumn("_fix", F.struct(lat, lon)).withColumns(
        {
            "aircraft_hex": normalize_id(F.col("aircraft_hex")),
            "aircraft_flight": normalize_id(F.col("aircraft_flight")),
            "lat": F.when(is_valid, position["lat"]),
            "lon": F.when(is_valid, position["lon"]),
        }
    )
    candidates = cleaned.dropna(subset=["aircraft_hex", "record_ts"])
    return candidates.select(*POINT_COLUMNS, *PRECEDENCE_COLUMNS[1:])


def build_points(
    observations: DataFrame,
    bucket_width: timedelta | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Deduplicate observations from all feeds to one point per aircraft and timestamp.

    If ``bucket_width`` is set, points are repartitioned by aircraft and time bucket, so a
    downstream step using the same buckets avoids a shuffle. Spark chooses the partition count
    unless ``num_partitions`` is also set.
    """
    candidates = select_candidate_points(observations)
    keys = POINT_COLUMNS[:2]
    if bucket_width is not None:
        bucket = time_bucket(F.col("record_ts"), bucket_width)
        repartition_args = (
            ("aircraft_hex", bucket)
            if num_partitions is None
            else (num_partitions, "aircraft_hex", bucket)
        )
        candidates = candidates.repartition(*repartition_args)
        keys = (bucket, *keys)
    return first_per_key(candidates, keys, PRECEDENCE_COLUMNS).select(*POINT_COLUMNS)


def filter_located_points(points: DataFrame) -> DataFrame:
    return points.filter(F.col("lat").isNotNull())
