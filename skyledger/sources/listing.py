"""Distributed file listing, lookup and reading.

Spark's ``binaryFile`` source collects the full listing in one process and omits empty and hidden
files. These functions use PyArrow, which resolves its own cloud storage credentials. The tasks are
self-contained, so this package does not need to be installed on executors.
"""

from __future__ import annotations

import codecs
import math
import re
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.filesystem import Location

_ROOT_ENTRY_SQL = """
    SELECT '' AS filename, true AS is_folder, CAST(NULL AS bigint) AS size_bytes,
           CAST(NULL AS timestamp_ntz) AS file_last_modified
"""
_READ_BYTES = 4 << 20
# File extensions that Spark and PyArrow decompress identically.
_CODECS = {"gz": "gzip", "gzip": "gzip", "bz2": "bz2", "zst": "zstd", "zstd": "zstd"}


def list_files(
    spark: SparkSession, root: str, path_filter: Column | None = None
) -> DataFrame:
    """List files with ``filename`` (relative to ``root``), ``size_bytes``, ``file_last_modified``.

    The four levels of ``feed/year/month/day`` are walked first, then the resulting directories are
    distributed across tasks and listed recursively. No file is opened.

    ``path_filter`` is a predicate on ``filename``, applied from the second level down. Directories
    that do not match are pruned. Directory names end in a slash.
    """
    uri = _arrow_uri(spark, root)
    entries = spark.sql(_ROOT_ENTRY_SQL)
    schema = entries.schema.toNullable()
    step_depths, path_filter = (
        ((4,), F.lit(True)) if path_filter is None else ((2, 1, 1), path_filter)
    )
    for depth in step_depths:
        entries = _repartition_by_filename(
            entries.mapInArrow(_make_directory_walker(uri, depth), schema).filter(
                path_filter
            )
        )
    return (
        entries.mapInArrow(_make_directory_walker(uri, math.inf), schema)
        .filter(path_filter)
        .drop("is_folder")
    )


def find_files(files: DataFrame, root: str) -> DataFrame:
    """Return ``list_files`` rows for the requested filenames that exist as files under ``root``."""
    uri = _arrow_uri(files.sparkSession, root)

    def add_file_metadata(batches):
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            file_infos = filesystem.get_file_info(
                [f"{base_path}/{name}" for name in batch[0].to_pylist()]
            )
            sizes = pa.array(
                [info.size if info.is_file else None for info in file_infos], pa.int64()
            )
            mtimes = pa.array(
                [(info.mtime_ns or 0) // 1000 for info in file_infos],
                pa.timestamp("us"),
            )
            yield batch.append_column("size_bytes", sizes).append_column(
                "modified", mtimes
            )

    # A path with an empty, "." or ".." segment aliases another file, possibly outside the root.
    filenames = files.select("filename").filter(
        ~F.col("filename").rlike(r"(^|/)\.{0,2}(/|$)|\x00")
    )
    schema = "filename string, size_bytes bigint, modified timestamp_ntz"
    existing_files = (
        _repartition_by_filename(filenames)
        .mapInArrow(add_file_metadata, schema)
        .dropna()
    )
    return existing_files.withColumnRenamed("modified", "file_last_modified")


def read_text(files: DataFrame, root: str, whole: bool = False) -> DataFrame:
    """Read files as numbered lines, a few megabytes at a time, or as one row each if ``whole``."""
    uri = _arrow_uri(files.sparkSession, root)
    open_file = _make_file_opener()

    def iter_line_chunks(stream):
        if whole:
            yield [stream.read()]
            return
        remainder = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
        while (block := stream.read(_READ_BYTES)) or b"\n" in remainder:
            *lines, remainder = (remainder + block).split(b"\n")
            yield lines
        yield [remainder] if remainder else []

    def read_files(batches):
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch[0].to_pylist()):
            mtime_ns = filesystem.get_file_info(f"{base_path}/{name}").mtime_ns
            lines_read = 0
            with open_file(filesystem, f"{base_path}/{name}") as stream:
                for chunk in filter(None, iter_line_chunks(stream)):
                    last_modified = pa.scalar(
                        mtime_ns // 1_000_000 * 1000, pa.timestamp("us")
                    )
                    columns = {
                        "filename": pa.repeat(name, len(chunk)),
                        "line_number": pa.array(
                            range(lines_read + 1, lines_read + len(chunk) + 1)
                        ),
                        "file_last_modified": pa.repeat(last_modified, len(chunk)),
                        "line_text": pa.array(chunk, pa.binary()),
                    }
                    lines_read += len(chunk)
                    yield pa.record_batch(columns)

    schema = "filename string, line_number long, file_last_modified timestamp_ntz, line_text binary"
    lines = _repartition_by_filename(files.select("filename")).mapInArrow(
        read_files, schema
    )
    return lines.withColumn("line_text", F.col("line_text").cast("string"))


def find_unreadable_files(files: DataFrame, root: str) -> DataFrame:
    """Return the ``filename`` of each given file that cannot be read in full."""
    uri = _arrow_uri(files.sparkSession, root)
    open_file = _make_file_opener()

    def filter_unreadable(batches):
        filesystem, base_path = fs.FileSystem.from_uri(uri)

        def is_unreadable(name):
            try:
                with open_file(filesystem, f"{base_path}/{name}") as stream:
                    while stream.read(_READ_BYTES):
                        pass
            except (OSError, pa.ArrowInvalid):
                return True
            return False

        for batch in batches:
            yield batch.filter([is_unreadable(name) for name in batch[0].to_pylist()])

    return _repartition_by_filename(files.select("filename")).mapInArrow(
        filter_unreadable, "filename string"
    )


def is_arrow_accessible(spark: SparkSession, root: str) -> bool:
    """Return whether PyArrow supports the filesystem and can access the ``root`` directory."""
    try:
        filesystem, base_path = fs.FileSystem.from_uri(_arrow_uri(spark, root))
        return filesystem.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _arrow_uri(spark: SparkSession, root: str) -> str:
    return quote(
        re.sub(r"^s3[an]:", "s3:", Location(spark, root).qualified()), safe="/:@"
    )


def _repartition_by_filename(files: DataFrame) -> DataFrame:
    return files.repartition(
        files.sparkSession.sparkContext.defaultParallelism, "filename"
    )


def _make_file_opener():
    """Return an executor-side function that opens a file and decompresses it by extension."""
    return lambda filesystem, path: filesystem.open_input_stream(
        path, _CODECS.get(path.split(".")[-1])
    )


def _make_directory_walker(uri: str, max_depth: float):
    """Return a ``mapInArrow`` function that expands each directory up to ``max_depth`` levels."""

    def expand_directories(batches):
        filesystem, base_path = fs.FileSystem.from_uri(uri)

        def walk(entry, remaining_depth):
            if not entry["is_folder"] or remaining_depth == 0:
                yield entry
                return
            for info in filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{entry['filename']}")
            ):
                is_folder = info.type == fs.FileType.Directory
                child = {
                    "filename": entry["filename"] + info.base_name + "/" * is_folder,
                    "is_folder": is_folder,
                    "size_bytes": info.size,
                    "file_last_modified": info.mtime_ns and info.mtime_ns // 1000,
                }
                yield from walk(child, remaining_depth - 1)

        for batch in batches:
            schema = pa.schema(field.with_nullable(True) for field in batch.schema)
            entries = (
                child for entry in batch.to_pylist() for child in walk(entry, max_depth)
            )
            while chunk := list(islice(entries, 10_000)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

    return expand_directories
