"""Helpers for building small test inputs and inspecting results.

All names, addresses, aircraft ids and malformed lines in the tests are synthetic.
"""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.plans.registry import tables
from skyledger.sources.inputs import SCHEMAS

# This timestamp falls in the daylight saving gap of the test session's time zone.
T0 = datetime(2021, 3, 14, 2, 30)

POINTS_SCHEMA = """
    aircraft_hex string, record_ts timestamp_ntz, feed string, aircraft_flight string, lat double,
    lon double, aircraft_gs bigint, aircraft_alt_baro bigint, aircraft_alt_geom bigint,
    aircraft_squawk bigint, air_ground string
"""


def timestamp_at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def epoch_at(seconds: float) -> float:
    return timestamp_at(seconds).replace(tzinfo=UTC).timestamp()


def make_arrow_table(rows, ddl: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def collect_rows(df: DataFrame, *columns) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_row_counts(df: DataFrame, *columns) -> Counter:
    return Counter(collect_rows(df, *columns))


def make_line_rows(texts, filename="feed-0001/a.json", landed=T0) -> list[dict]:
    """Build one row per line of a file, serializing non-string values as JSON."""
    return [
        {
            "filename": filename,
            "line_number": line_number,
            "file_last_modified": landed,
            "line_text": text if isinstance(text, str) else json.dumps(text),
        }
        for line_number, text in enumerate(texts, 1)
    ]


def lines(spark, texts, **file_metadata) -> DataFrame:
    return make_df(
        spark, make_line_rows(texts, **file_metadata), SCHEMAS["flat_feed_lines"]
    )


def make_csv_line(table_name: str, **fields) -> str:
    column_names = StructType.fromDDL(tables.SCHEMAS[table_name]).names
    return ",".join(str(fields.get(name) or "") for name in column_names)


def make_registry_df(spark, table_name: str, records: list[dict]) -> DataFrame:
    """Build a DataFrame of parsed registry rows with lineage columns."""
    csv_lines = ["header", *(make_csv_line(table_name, **record) for record in records)]
    return tables.with_lineage(
        tables.classify_lines(table_name, lines(spark, csv_lines))
    )


def make_point(hex_id: str, seconds: float, **overrides) -> dict:
    return {
        "aircraft_hex": hex_id,
        "record_ts": timestamp_at(seconds),
        "feed": "flat",
    } | overrides


def write_file(root: Path, name: str, text: str, landed: datetime = T0) -> None:
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    )
    mtime = landed.replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def to_json_lines(*documents) -> str:
    return "".join(row["line_text"] + "\n" for row in make_line_rows(documents))


def add_input(input_dir: Path, table_name: str, rows) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{part_number}.parquet",
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


def get_scan_metric(df: DataFrame, metric_name: str) -> int:
    """Execute the query and sum a metric over its file scans. Adaptive execution must be off."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = (leaves.apply(i).metrics() for i in range(leaves.size()))
    return sum(
        metrics.apply(metric_name).value()
        for metrics in leaf_metrics
        if metrics.contains("numFiles")
    )
