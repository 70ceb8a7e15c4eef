"""Per-record load outcomes.

The format readers never drop records. They tag each one in an ``outcome`` column, so a single pass
over the files produces the table, the quarantine and counts that reconcile with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOME = "outcome"
LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"

# A load also writes one metadata record per file, so that files without records are still tracked.
FILE = "file"
FILE_COLUMNS = ("file_state", "file_version")
READ = "read"
RELOADED = "reloaded"
UNREADABLE = "unreadable"
PASSED_OVER = "passed_over"


def has_outcome(outcome: str) -> Column:
    return F.col(OUTCOME) == outcome


def filter_accepted(records: DataFrame) -> DataFrame:
    return records.filter(has_outcome(LOADED)).drop(OUTCOME, *FILE_COLUMNS)


def filter_rejected(records: DataFrame) -> DataFrame:
    return records.filter(has_outcome(REJECTED)).drop(OUTCOME, *FILE_COLUMNS)


def fail_on_rejected(records: DataFrame) -> DataFrame:
    """Return the records with a lazy check that fails the job when a rejected one is evaluated."""
    failure = F.raise_error(F.concat(F.lit("a record was rejected in "), "filename"))
    outcome = F.when(has_outcome(REJECTED), failure).otherwise(F.col(OUTCOME))
    return records.withColumn(OUTCOME, outcome)


def outcome_counts() -> list[Column]:
    """Return the aggregate expressions ``loaded_rows``, ``skipped_rows`` and ``rejected_rows``."""
    return [
        F.count_if(has_outcome(outcome)).alias(f"{outcome}_rows")
        for outcome in (LOADED, SKIPPED, REJECTED)
    ]


def file_ledger(records: DataFrame) -> DataFrame:
    """Return one row per file with its record counts by outcome."""
    metadata_aggs = (
        F.max(name).alias(name) for name in FILE_COLUMNS if name in records.columns
    )
    return records.groupBy("filename").agg(*outcome_counts(), *metadata_aggs)
