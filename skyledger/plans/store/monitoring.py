"""Load monitoring reports: validation, status and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.columns import union_with_label
from skyledger.plans.store.directory import CREATED, DELETED
from skyledger.sources.outcomes import (
    LOADED,
    OUTCOME,
    PASSED_OVER,
    READ,
    REJECTED,
    SKIPPED,
    UNREADABLE,
    has_outcome,
)


def validate_files(records: Mapping[str, DataFrame]) -> DataFrame:
    """Dry-run the loads, reporting outcome counts and the first bad line per source and file."""
    columns = ("filename", "line_number", "line_text", OUTCOME)
    lines = union_with_label(
        "source", {name: df.select(*columns) for name, df in records.items()}
    )
    error = F.when(has_outcome(REJECTED), F.struct("line_number", "line_text"))

    def count_lines(outcome: str) -> Column:
        return F.sum(F.when(has_outcome(outcome), F.col("count")).otherwise(0))

    # Pre-aggregate each file's valid lines into one row, so their text is never sorted.
    line_counts = lines.groupBy(
        "source", "filename", OUTCOME, error.alias("error")
    ).count()
    return line_counts.groupBy("source", "filename").agg(
        count_lines(LOADED).alias("good_lines"),
        count_lines(SKIPPED).alias("skipped_lines"),
        count_lines(REJECTED).alias("rejected_lines"),
        F.min("error")["line_number"].alias("first_error_line"),
        F.min("error")["line_text"].alias("first_error_text"),
        (count_lines(REJECTED) == 0).alias("passes"),
    )


def get_load_status(
    stage_folder: str, ledger: DataFrame, directory: DataFrame, whole_files: bool
) -> DataFrame:
    """Return one status row comparing a continuous load's ledger with its stage's listed files.

    With ``whole_files``, a rejected line fails the whole file; otherwise only that line fails.
    Unreadable files always count as failed, and ignored files are excluded from all counts.
    """
    stage_files = directory.filter(F.col("filename").startswith(stage_folder))
    is_processed = F.col("loaded_rows").isNotNull()
    state = F.col("file_state") if "file_state" in ledger.columns else F.lit(READ)
    has_failed = (F.lit(whole_files) & (F.col("rejected_rows") > 0)) | (
        state == UNREADABLE
    )
    return ledger.join(stage_files, "filename", "full").agg(
        F.lit(stage_folder).alias("stage_folder"),
        F.count_if(is_processed & ~has_failed & (state != PASSED_OVER)).alias(
            "files_loaded"
        ),
        F.count_if(has_failed).alias("files_failed"),
        F.count_if(~is_processed).alias("files_pending"),
        F.coalesce(F.sum("loaded_rows"), F.lit(0)).alias("rows_loaded"),
        F.min(F.when(~is_processed, F.col("last_modified"))).alias("oldest_pending"),
    )


def find_unreconciled_files(
    deliveries: DataFrame, latest_events: DataFrame
) -> DataFrame:
    """Find files whose deliveries are inconsistent with their latest object store event.

    ``unannounced`` files would be missed by a load driven only by event notifications,
    ``undelivered`` files are pending or lost, and rows from ``withdrawn`` files should be purged.
    """
    landed_files = deliveries.groupBy("filename").agg(
        F.max("file_last_modified").alias("landed_at")
    )
    has_landed = F.col("landed_at").isNotNull()
    event_type = F.col("event_type")
    issue = (
        F.when(event_type.isNull(), "unannounced")
        .when(~has_landed & (event_type == CREATED), "undelivered")
        .when(has_landed & (event_type == DELETED), "withdrawn")
    )
    unreconciled = landed_files.join(latest_events, "filename", "full").filter(
        issue.isNotNull()
    )
    return unreconciled.select(
        "filename", issue.alias("issue"), "landed_at", "event_time"
    )
