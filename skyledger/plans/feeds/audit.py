"""Data quality reports for the position feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.casts import has_fraction
from skyledger.functions.documents import elements_at, json_type, members
from skyledger.functions.times import day_of, month_of, seconds_between
from skyledger.operators.joins import skew_aware_join
from skyledger.plans.feeds.conform import NUMERIC_COLUMNS, observations, sightings
from skyledger.plans.feeds.layout import Feed
from skyledger.session import materialize
from skyledger.sources.json_text import parse_variants


def lineage_summary(feed: Feed, raw: DataFrame, year: int) -> DataFrame:
    """Return one row with the row count, file count, max row number and file count for ``year``."""
    file_stats = raw.groupBy("filename").agg(
        F.count("*").alias("rows"), F.max("file_row_number").alias("last_row")
    )
    in_year = F.col("filename").like(f"%{feed.year_folder.format(year)}%")
    return file_stats.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.count("*").alias("file_count"),
        F.max("last_row").alias("max_file_row_number"),
        F.count_if(in_year).alias(f"files_{year}"),
    )


def key_types_by_month(feed: Feed, lines: DataFrame) -> DataFrame:
    """Count occurrences of each key and JSON type per arrival month.

    No schema is assumed, so schema drift such as a new field or a type change appears as a new row.
    ``level`` distinguishes top-level document keys from those of nested observations.
    """
    document = F.col("document")
    objects = F.array(document)
    if feed.list_key:
        objects = F.coalesce(
            F.concat(objects, elements_at(document, feed.list_key)), objects
        )
    per_file = (
        parse_variants(lines, F.col("line_text"))
        .select("*", F.posexplode(objects).alias("place", "object"))
        .select(
            "filename",
            month_of(F.col("file_last_modified")).alias("month"),
            (F.col("place") == 0).alias("is_document"),
            F.explode(members(F.col("object"))).alias("field_name", "value"),
        )
        .withColumn("spark_type", F.schema_of_variant("value"))
        .groupBy("filename", "month", "is_document", "field_name", "spark_type")
        .count()
    )
    return per_file.groupBy(
        "month",
        F.when(F.col("is_document"), "document")
        .otherwise(feed.list_key)
        .alias("level"),
        "field_name",
        json_type(F.col("spark_type")).alias("json_type"),
    ).agg(
        F.sum("count").alias("occurrences"),
        F.count_distinct("filename").alias("file_count"),
    )


def conversion_losses(feed: Feed, lines: DataFrame) -> DataFrame:
    """Count absent, unreadable, rounded and intact values for each numeric position column."""
    outcomes = ("absent", "unreadable", "rounded", "intact")

    def classify_cast(column_name: str) -> Column:
        raw_value = F.col("sent")[column_name]
        return (
            F.when(raw_value.isNull(), "absent")
            .when(F.col(column_name).isNull(), "unreadable")
            .when(has_fraction(raw_value), "rounded")
            .otherwise("intact")
        )

    # Outcome combinations have low cardinality, so aggregate before unpivoting.
    grouped = observations(feed, lines).groupBy(
        *(classify_cast(c).alias(c) for c in NUMERIC_COLUMNS)
    )
    outcome_counts = [
        F.sum(F.when(F.col("fate") == name, F.col("count")).otherwise(0)).alias(
            f"{name}_count"
        )
        for name in outcomes
    ]
    unpivoted = grouped.count().unpivot(
        "count", list(NUMERIC_COLUMNS), "column_name", "fate"
    )
    return unpivoted.groupBy("column_name").agg(*outcome_counts)


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file in the same ``feed``, paired with the original.

    A file's fingerprint sums the SHA-256 digests of its (line number, text) pairs. It is sensitive
    to line order but supports partial aggregation, so files never need to be reassembled.
    """
    digest = F.sha2(F.concat_ws(":", "line_number", "line_text"), 256)
    chunk_sums = [
        F.sum(F.conv(F.substring("digest", start, 16), 16, 10).cast("decimal(28,0)"))
        for start in range(1, 64, 16)
    ]
    files = materialize(
        lines.withColumn("digest", digest)
        .groupBy("feed", "filename")
        .agg(
            F.concat_ws("-", *chunk_sums).alias("fingerprint"),
            F.count("*").alias("line_count"),
            F.max("file_last_modified").alias("landed"),
        )
    )
    join_keys = ["feed", "fingerprint", "line_count"]
    originals = files.groupBy(*join_keys).agg(
        F.min(F.struct("landed", "filename"))["filename"].alias("original_filename")
    )
    return (
        skew_aware_join(files, originals, join_keys)
        .filter(F.col("filename") != F.col("original_filename"))
        .select("feed", "filename", "original_filename", "line_count")
    )


def lateness_by_day(feed: Feed, lines: DataFrame, late_after: timedelta) -> DataFrame:
    """Count late-arriving positions and folder or arrival date mismatches per observation day."""
    arrival_time = F.col("file_last_modified")
    day = F.col("day")
    per_file = (
        sightings(feed, lines)
        .filter(F.col("record_ts").isNotNull())
        .groupBy(day_of(F.col("record_ts")).alias("day"), "filename", arrival_time)
        .agg(
            F.count("*").alias("positions"),
            F.count_if(arrival_time - F.col("record_ts") > F.lit(late_after)).alias(
                "late"
            ),
            F.min("record_ts").alias("oldest"),
        )
    )

    def count_mismatches(is_match: Column) -> Column:
        return F.sum(F.when(is_match, 0).otherwise(F.col("positions")))

    return per_file.groupBy("day").agg(
        F.sum("positions").alias("position_count"),
        F.sum("late").alias("late_count"),
        count_mismatches(feed.folder_date() == day).alias("other_folder_count"),
        count_mismatches(day_of(arrival_time) == day).alias("other_arrival_day_count"),
        F.max(seconds_between(F.col("oldest"), arrival_time)).alias(
            "max_delay_seconds"
        ),
    )
