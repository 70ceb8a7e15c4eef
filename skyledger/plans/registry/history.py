"""Slowly changing dimension (SCD Type 2) history of each tail number's owner and address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.merge import insert_new
from skyledger.operators.ranking import first_per_key
from skyledger.plans.registry.tables import latest_line_order
from skyledger.session import materialize
from skyledger.sources.outcomes import OUTCOME, filter_accepted, filter_rejected
from skyledger.sources.table import Table
from skyledger.streaming.summary import IncrementalSummary

_HOLDER_COLUMNS = ["name", "street", "zip_code"]
_DAILY_KEY = ["n_number", "last_action_date"]
_LINEAGE_COLUMNS = ["filename", "line_number"]


class RegistrationHistory:
    """One row per version, valid from its first action date until the next version starts.

    All dated records are retained, including unchanged renewals, because a backdated filing can
    turn one into the start of a version. Merges are idempotent and recompute only the tail numbers
    present in the batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = IncrementalSummary(
            spark, path, ["n_number"], "n_number", _versions
        )
        self._quarantine = Table(spark, f"{path}/quarantine")

    def merge(self, records: DataFrame, are_filings: bool) -> None:
        """Merge classified master or filing records. Filings take precedence on the same date."""
        records = materialize(
            records.select(
                *_DAILY_KEY, *_HOLDER_COLUMNS, *_LINEAGE_COLUMNS, "line_text", OUTCOME
            )
        )
        insert_new(
            self._quarantine,
            filter_rejected(records).select(*_LINEAGE_COLUMNS, "line_text"),
        )
        valid_records = (
            filter_accepted(records).dropna(subset=_DAILY_KEY).drop("line_text")
        )
        self._versions.add(
            _deduplicate_per_day(
                valid_records.withColumn("is_filing", F.lit(are_filings))
            ),
            {},
        )

    def read(self) -> DataFrame:
        return self._versions.read()

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()


def _deduplicate_per_day(records: DataFrame) -> DataFrame:
    return first_per_key(
        records, _DAILY_KEY, [F.desc("is_filing"), *latest_line_order()]
    )


def _versions(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions. Deduplicating per day bounds each window partition's size."""
    window = Window.partitionBy("n_number").orderBy("valid_from")
    holder = F.struct(*_HOLDER_COLUMNS)
    daily_records = _deduplicate_per_day(records).withColumnRenamed(
        "last_action_date", "valid_from"
    )
    flagged = daily_records.withColumn(
        "changed", ~holder.eqNullSafe(F.lag(holder).over(window))
    )
    valid_to = F.lead("valid_from").over(window).alias("valid_to")
    return flagged.filter("changed").select(
        "n_number", "valid_from", valid_to, *_HOLDER_COLUMNS
    )
