"""Partitioning and clustering of Parquet tables for data skipping."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from skyledger.functions.times import day_of, epoch_micros, month_of

_MONTH = "stored_month"
_DAY = "stored_day"
_INSTANT = "stored_instant"
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00")
# Number of lowest keys to match individually, since corrections to old rows fall at the low end.
_MAX_OUTLIER_KEYS = 100


@dataclass(frozen=True)
class Layout:
    """``cluster_by`` sorts each write into files covering separate ranges of that column.

    ``partition_by`` creates one directory per value of a low-cardinality column with simple values.
    """

    cluster_by: str | None = None
    partition_by: str | None = None

    def writer(self, df: DataFrame, schema: StructType) -> DataFrameWriter:
        """Return a writer for the ``schema`` columns of ``df``. Clustering scans ``df`` twice."""
        partition_columns = [self.partition_by] if self.partition_by else []
        if self.cluster_by is None:
            return df.select(*schema.names).write.partitionBy(*partition_columns)
        key = F.col(self.cluster_by)
        hidden_columns = [
            derive(key).alias(name) for name, derive in self._hidden(schema).items()
        ]
        if hidden_columns:
            if "MILLIS" in df.sparkSession.conf.get(
                "spark.sql.parquet.outputTimestampType"
            ):
                raise ValueError(
                    "spark.sql.parquet.outputTimestampType must keep microseconds"
                )
            hidden_columns.append(F.timestamp_micros(epoch_micros(key)).alias(_INSTANT))
            partition_columns.append(_MONTH)
        # Salt to spread skewed keys or duplicate rows over many files, deterministically on retry.
        salted_df = df.withColumn(
            "_salt", F.xxhash64(F.spark_partition_id(), *df.columns)
        )
        repartitioned_df = salted_df.repartitionByRange(key, "_salt").select(
            *schema.names, *hidden_columns
        )
        return repartitioned_df.sortWithinPartitions(
            *partition_columns, key
        ).write.partitionBy(*partition_columns)

    def stored_schema(self, schema: StructType) -> StructType:
        hidden_fields = [StructField(name, DateType()) for name in self._hidden(schema)]
        instant_fields = (
            [StructField(_INSTANT, TimestampType())] if hidden_fields else []
        )
        return StructType([*schema, *instant_fields, *hidden_fields])

    def shown(self, stored_df: DataFrame, schema: StructType) -> DataFrame:
        """Project stored rows to ``schema``, enabling predicate pushdown on the timestamp.

        In a UTC session the timestamp is exposed as a cast of its stored instant. Catalyst moves
        the cast to the other side of a comparison, so filters use the instant's Parquet statistics.
        """
        time_zone = stored_df.sparkSession.conf.get("spark.sql.session.timeZone")
        if self._hidden(schema) and time_zone in _UTC_NAMES:
            stored_df = stored_df.withColumn(
                self.cluster_by, F.col(_INSTANT).cast("timestamp_ntz")
            )
        return stored_df.select(*schema.names)

    def in_range(self, schema: StructType, low: Column, high: Column) -> Column:
        """Build an inclusive range predicate on the clustering column that allows file skipping."""
        condition = F.col(self.cluster_by).between(low, high)
        for name, derive in self._hidden(schema).items():
            condition &= F.col(name).between(derive(low), derive(high))
        return condition

    def near(self, schema: StructType, keys: DataFrame) -> Column:
        """Build a predicate that prunes files in which no row can match ``keys``.

        Uses the clustering column, falling back to the first key column. It enumerates the dates of
        clustered timestamps, or the lowest values of other keys, so that one old outlier does not
        force a scan of all later files.
        """
        key_name = (
            self.cluster_by if self.cluster_by in keys.columns else keys.columns[0]
        )
        key = F.col(key_name)
        key_type = schema[key_name].dataType.simpleString()
        hidden_columns = self._hidden(schema) if key_name == self.cluster_by else {}
        low, high, has_null, *date_sets = keys.agg(
            F.hex(F.min(key).cast("string")),
            F.hex(F.max(key).cast("string")),
            F.bool_or(key.isNull()),
            *(
                F.collect_set(derive(key)).cast("array<string>")
                for derive in hidden_columns.values()
            ),
        ).first()
        null_condition = key.isNull() if has_null else F.lit(False)
        if low is None:
            return null_condition
        outliers = []
        if not hidden_columns:
            lowest_keys = (
                keys.select(key)
                .dropna()
                .distinct()
                .orderBy(key)
                .limit(_MAX_OUTLIER_KEYS)
            )
            *outliers, low = (
                row[0]
                for row in lowest_keys.select(F.hex(key.cast("string"))).collect()
            )

        def to_sql_literal(hex_text: str) -> str:
            return f"CAST(string(X'{hex_text}') AS {key_type})"

        range_conditions = [
            f"`{key_name}` >= {to_sql_literal(low)} AND `{key_name}` <= {to_sql_literal(high)}"
        ]
        condition = F.expr(
            " OR ".join(
                range_conditions
                + [f"`{key_name}` = {to_sql_literal(value)}" for value in outliers]
            )
        )
        for column, dates in zip(hidden_columns, date_sets):
            literals = ", ".join(f"DATE '{day}'" for day in dates)
            condition &= F.expr(f"{column} IN ({literals})")
        return condition | null_condition

    def _hidden(self, schema: StructType) -> dict[str, Callable[[Column], Column]]:
        """Map each hidden date column of a timestamp-clustered table to its transform.

        Spark does not check ``timestamp_ntz`` filters against Parquet statistics, so time ranges
        are pruned using monthly partitions and the statistics of a date column.
        """
        if self.cluster_by and schema[self.cluster_by].dataType == TimestampNTZType():
            return {_DAY: day_of, _MONTH: month_of}
        return {}
