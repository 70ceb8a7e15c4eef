"""The registry's three tables: registrations (``master``), aircraft models and engines."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.casts import PLAIN_NUMBER, has_fraction, to_whole_number
from skyledger.sources.csv_text import classify_csv_lines
from skyledger.sources.outcomes import OUTCOME, filter_accepted, fail_on_rejected
from skyledger.sources.stage import Stage
from skyledger.sources.table import Table

# The schema of each registry CSV file, with columns in source order.
SCHEMAS = {
    "master": """
        n_number string, serial_number string, mfr_mdl_code string, eng_mfr_mdl bigint,
        year_mfr string, type_registrant bigint, name string, street string, street2 string,
        city string, state string, zip_code string, region string, county bigint, country string,
        last_action_date date, cert_issue_date date, certification string, aircraft_type string,
        engine_type bigint, status_code string, mode_s_code bigint, fract_owner string,
        air_worth_date date, other_names_1 string, other_names_2 string, other_names_3 string,
        other_names_4 string, other_names_5 string, expiration_date date, unique_id bigint,
        kit_mfr string, kit_model string, mode_s_hex_code string
    """,
    "model": """
        code string, mfr string, model string, type_acft string, type_eng string, ac_cat string,
        build_cert_ind bigint, no_eng bigint, no_seats bigint, ac_weight string, speed string,
        tc_data_sheet string, tc_data_holder string
    """,
    "engine": """
        code string, mfr string, model string, type bigint, horsepower bigint, thrust bigint
    """,
}


@dataclass(frozen=True)
class Registry:
    """The three typed registry tables. None of them has a unique key."""

    master: DataFrame
    model: DataFrame
    engine: DataFrame

    @classmethod
    def from_records(cls, records: Mapping[str, DataFrame]) -> Registry:
        return cls(**{part: select_typed_rows(records[part]) for part in SCHEMAS})


def registry_table(spark: SparkSession, path: str) -> Table:
    """Return a registry table, partitioned by outcome to separate loaded and quarantined rows."""
    return Table(spark, path, partition_by=OUTCOME)


def classify_lines(part: str, lines: DataFrame) -> DataFrame:
    """Parse one registry part's CSV lines into typed records with lineage and ``outcome``."""
    return classify_csv_lines(lines, SCHEMAS[part])


def load(part: str, stage: Stage, table: Table, strict: bool = False) -> DataFrame:
    """Create or replace one part's table from its CSV files, and return its rows.

    The registry is published as a full snapshot, so any change to a file's name, size or timestamp
    triggers a full reload. With ``strict``, a bad line fails the load and leaves the table as is.
    """
    files = sorted(stage.listing().filter(~stage.is_passed_over()).collect())
    snapshot = {f"snapshot {hashlib.sha256(repr(files).encode()).hexdigest()}": 1}
    if strict or not table.has_applied(snapshot):
        records = classify_lines(
            part, stage.lines({file.filename: file.size_bytes for file in files})
        )
        table.replace(fail_on_rejected(records) if strict else records, snapshot)
    return select_typed_rows(table.read())


def select_typed_rows(records: DataFrame) -> DataFrame:
    """Return the accepted rows with only the columns declared in the schema."""
    return with_lineage(records).drop("filename", "line_number")


def with_lineage(records: DataFrame) -> DataFrame:
    """Return the accepted rows with their source ``filename`` and ``line_number``."""
    return filter_accepted(records).drop("line_text")


def latest_line_order() -> list[Column]:
    """Return the tie-breaking sort order for ``with_lineage`` rows: latest source line first."""
    return [F.desc("filename"), F.desc("line_number")]


def engine_number() -> Column:
    """Cast an engine ``code`` to the master's join key: ``00401`` is 401, and ``X12`` is null."""
    code = F.col("code")
    return F.when(~has_fraction(code), to_whole_number(code, PLAIN_NUMBER))
