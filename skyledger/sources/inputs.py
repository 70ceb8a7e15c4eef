"""Input tables for reports, each a file or directory at ``<data_dir>/<name>.parquet``.

The ``_lines`` and ``_files`` tables are archives of source files. They have the same columns as
``Stage.lines`` and ``Stage.files``, so every step can run on either an archive or a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import configure

# Pass as ``bytes_per_batch`` to process all pending data in one micro-batch.
SINGLE_BATCH_BYTES = 1 << 62

_FEED_LINES_SCHEMA = "filename string, line_number bigint, file_last_modified timestamp_ntz, line_text string"
_CSV_LINES_SCHEMA = "filename string, line_number bigint, line_text string"

SCHEMAS = {
    "flat_feed_lines": _FEED_LINES_SCHEMA,
    "nested_feed_lines": _FEED_LINES_SCHEMA,
    "flat_feed_earlier_lines": _FEED_LINES_SCHEMA,
    "nested_feed_earlier_lines": _FEED_LINES_SCHEMA,
    "registry_master_lines": _CSV_LINES_SCHEMA,
    "registry_filing_lines": _CSV_LINES_SCHEMA,
    "registry_model_lines": _CSV_LINES_SCHEMA,
    "registry_engine_lines": _CSV_LINES_SCHEMA,
    "order_detail_files": "filename string, file_last_modified timestamp_ntz, body string",
    "storage_events": """
        event_id bigint, event_time timestamp_ntz, event_type string, filename string, etag string
    """,
    "monitored_values": """
        id bigint, value bigint, record_timestamp timestamp_ntz, inserted_at timestamp_ntz
    """,
    "warehouse_metering": """
        start_time timestamp_ntz, end_time timestamp_ntz, warehouse_id bigint,
        warehouse_name string, credits_used decimal(18,9), credits_used_compute decimal(18,9),
        credits_used_cloud_services decimal(18,9)
    """,
    "service_usage": """
        service string, object_id bigint, start_time timestamp_ntz, end_time timestamp_ntz,
        credits_used decimal(18,9)
    """,
    "storage_usage": """
        usage_date date, storage_bytes bigint, failsafe_bytes bigint, stage_bytes bigint
    """,
    "weather_history": """
        postal_code string, country string, date_valid_std date, min_temperature_air_2m_f double,
        avg_temperature_air_2m_f double, max_temperature_air_2m_f double
    """,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def input_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the stored size of an input table in bytes, without opening any files."""
    files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    return files.selectExpr("sum(length)").first()[0] or 0


def stream_input(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 256 << 30
) -> DataFrame:
    """Stream an input table's existing rows, then each Parquet file added to its directory."""
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    # By default, Spark ignores files much older than the newest one it has seen.
    reader = reader.options(maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d")
    # Use a glob because the streaming source rejects a literal path to a single file.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
