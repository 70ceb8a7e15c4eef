"""Registry jobs and reports over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.registry import owners, resolution, tables
from skyledger.plans.registry.current import CurrentRegistrations
from skyledger.plans.registry.history import RegistrationHistory
from skyledger.session import new_scratch_path
from skyledger.sources.inputs import read_input


def read_records(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    return tables.classify_lines(
        part, read_input(spark, data_dir, f"registry_{part}_lines")
    )


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.with_lineage(read_records(spark, data_dir, "master"))


def read_filing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.classify_lines(
        "master", read_input(spark, data_dir, "registry_filing_lines")
    )


def read_registry(spark: SparkSession, data_dir: str) -> tables.Registry:
    records = {part: read_records(spark, data_dir, part) for part in tables.SCHEMAS}
    return tables.Registry.from_records(records)


def registry_upsert(
    spark: SparkSession,
    data_dir: str,
    changes_from: date = date(2021, 1, 1),
    path: str | None = None,
) -> DataFrame:
    """Snapshot each tail number's registration as of a date, then upsert the later records."""
    master = read_master(spark, data_dir)
    is_change = F.coalesce(F.col("last_action_date") >= changes_from, F.lit(False))
    current = CurrentRegistrations(
        spark, path or new_scratch_path(spark, "registrations")
    )
    current.start(master.filter(~is_change))
    current.merge(master.filter(is_change))
    return current.read()


def registration_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Build each tail number's ownership history from the master and the later filings."""
    history = RegistrationHistory(
        spark, path or new_scratch_path(spark, "registration_history")
    )
    history.merge(read_records(spark, data_dir, "master"), are_filings=False)
    history.merge(read_filing_records(spark, data_dir), are_filings=True)
    return history.read()


def owner_name_near_matches(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find likely spelling variants of the same owner name within each ZIP code."""
    return owners.find_similar_names(read_master(spark, data_dir), max_edits)


def owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners linked directly or transitively by co-owned aircraft, with group sizes."""
    return owners.build_co_owner_groups(read_master(spark, data_dir))


def owner_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each registration to an owner entity, so that misspellings do not split a fleet."""
    return resolution.resolve_owners(read_master(spark, data_dir))


def filing_owner_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve owners across the master and the later filings, accounting for address changes."""
    filings = tables.with_lineage(read_filing_records(spark, data_dir))
    return resolution.resolve_owners(read_master(spark, data_dir).union(filings))
