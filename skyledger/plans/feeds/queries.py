"""Feed jobs and reports over a directory of input tables."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.feeds import audit, raw
from skyledger.plans.feeds.conform import conform, union_feeds, observations, sightings
from skyledger.plans.feeds.layout import FEEDS, FLAT, NESTED, Feed
from skyledger.session import new_scratch_path
from skyledger.sources.inputs import read_input
from skyledger.sources.outcomes import filter_accepted
from skyledger.sources.table import Table


def read_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_input(spark, data_dir, f"{feed.name}_feed_lines")


def read_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_lines(spark, data_dir, feed) for feed in FEEDS}


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return filter_accepted(
        raw.raw_records(read_lines(spark, data_dir, feed), feed.folder_date())
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(observations, read_feeds(spark, data_dir))


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(conform, read_feeds(spark, data_dir)).drop("feed")


def read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(sightings, read_feeds(spark, data_dir))


def conform_flat_feed(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Create or replace a table of typed positions from the flat feed's documents."""
    table = Table(spark, path or new_scratch_path(spark, "flat_positions"))
    table.replace(conform(FLAT, read_lines(spark, data_dir, FLAT)))
    return table.read()


def conform_nested_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested feed's snapshots into one typed position per listed aircraft."""
    return conform(NESTED, read_lines(spark, data_dir, NESTED))


def raw_view_preview(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Preview up to ``limit`` raw flat-feed rows with event times, reading only what is needed."""
    return raw.with_recorded_ts(read_raw(spark, data_dir, FLAT)).limit(limit)


def lineage_audit(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Count each feed's loaded rows and files for reconciliation with the receiver's counts."""
    raw_tables = {feed: read_raw(spark, data_dir, feed) for feed in FEEDS}
    return union_feeds(partial(audit.lineage_summary, year=year), raw_tables)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's keys and JSON types per month to detect schema drift."""
    return union_feeds(audit.key_types_by_month, read_feeds(spark, data_dir))


def conform_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data loss from type conversion, per feed and numeric position column."""
    return union_feeds(audit.conversion_losses, read_feeds(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files redelivered under another name, whose documents are therefore loaded twice."""
    return audit.find_duplicate_files(
        union_feeds(lambda _, lines: lines, read_feeds(spark, data_dir))
    )


def late_arrival_report(
    spark: SparkSession, data_dir: str, late_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compare folder dates and arrival times with event times, per feed and day."""
    build_report = partial(audit.lateness_by_day, late_after=late_after)
    return union_feeds(build_report, read_feeds(spark, data_dir))
