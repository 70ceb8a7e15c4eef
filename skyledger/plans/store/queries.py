"""Maintenance jobs and load reports over a directory of input tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.joins import broadcast_if_small
from skyledger.plans.feeds.queries import read_feeds, read_positions
from skyledger.plans.registry.queries import read_records
from skyledger.plans.registry.tables import SCHEMAS
from skyledger.plans.store.monitoring import (
    get_load_status,
    find_unreconciled_files,
    validate_files,
)
from skyledger.session import run_concurrently, new_scratch_path
from skyledger.sources.inputs import read_input
from skyledger.sources.json_text import classify_json_lines
from skyledger.sources.outcomes import file_ledger
from skyledger.sources.table import Table


def load_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed and registry files would fail a strict load, and on which line."""
    feeds = {
        f.name: classify_json_lines(lines)
        for f, lines in read_feeds(spark, data_dir).items()
    }
    return validate_files(
        feeds | {part: read_records(spark, data_dir, part) for part in SCHEMAS}
    )
