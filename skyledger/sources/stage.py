"""Read staged files as rows with their source filename and line number.

Spark's text source does not number lines, and a window partitioned by file would put a whole file
into one task. The read strategy therefore depends on the file:

* a **small** file is read whole, as binary if its extension indicates plain text, and split into
  lines without a shuffle;
* a **large** file is read in input splits, each of which numbers its own lines and adds an offset:
  the line count of the preceding splits, computed in a first pass;
* a **compressed** file (``packed``), such as gzip, is not splittable, so one task numbers the
  lines, which are then rebalanced for parsing;
* a file with a **special path** (``awkward``), which Spark's readers skip or reject, is opened by
  PyArrow in a task.

All four strategies produce the same text and line numbers. A leading byte-order mark is stripped.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import to_utc_ntz
from skyledger.operators.columns import with_pushdown_barrier
from skyledger.operators.joins import broadcast_if_small
from skyledger.session import configure, materialize
from skyledger.sources.filesystem import Location, escape_glob
from skyledger.sources.listing import (
    is_arrow_accessible,
    find_files,
    list_files,
    read_text,
    find_unreadable_files,
)

FILES_PER_BATCH = 100_000

# A selection of staged files, mapping filename to size in bytes.
FileSizes = Mapping[str, int]

# Exclusion patterns for ``Stage.pass_over``: Hadoop checksum files and in-progress uploads.
CHECKSUM_FILE_PATTERN = r"(^|/)\.[^/]*\.crc$"
TEMP_UPLOAD_PATTERN = r"(^|/)[._]|\._COPYING_(/|$)"

_SPECIAL_PATH_PATTERN = f"{TEMP_UPLOAD_PATTERN}|:"
_COMPRESSED_EXTENSIONS = ("gz", "gzip", "deflate", "lz4", "snappy", "zst", "zstd")
# Extensions that are not associated with any compression codec.
_UNCOMPRESSED_EXTENSIONS = ("json", "jsonl", "ndjson", "csv", "tsv", "txt", "log")
_BYTE_ORDER_MARK = "\ufeff"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SPLIT_KEY = ["filename", "split_start", "split_length"]
_FILE_CHANGED_MESSAGE = "a file or its input splits changed while it was being read"


class Stage:
    """The files under ``root``, listed recursively. ``filename`` is always relative to ``root``.

    Every file is included, regardless of size or name, unless its name matches the regular
    expression ``pass_over``. Excluded files are not read, and a load records them in its ledger.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        whole_file_bytes: int = 32 << 20,
        pass_over: str = CHECKSUM_FILE_PATTERN,
    ) -> None:
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.pass_over = pass_over
        self._whole_file_bytes = whole_file_bytes

    def listing(self, predicate: Column | None = None) -> DataFrame:
        """List name, size and modification time of files matching ``predicate`` (see ``list_files``).

        Empty and hidden files are included, except on storage that only Spark can access.
        """
        if is_arrow_accessible(self.spark, self.root):
            return list_files(self.spark, self.root, predicate)
        return self._names(self.spark.read).filter(
            F.lit(True) if predicate is None else predicate
        )

    def sizes(self, predicate: Column | None = None) -> FileSizes:
        """Return the sizes of the non-excluded files in a ``listing``, to pass to ``lines``."""
        included_df = self.listing(predicate).filter(~self.is_passed_over())
        return dict(included_df.select("filename", "size_bytes").collect())

    def is_passed_over(self) -> Column:
        return F.col("filename").rlike(self.pass_over)

    def arrivals(self) -> DataFrame:
        """Return a stream that triggers a batch when new files arrive, unless all are hidden."""
        # By default, Spark ignores files much older than the newest one it has seen.
        return self._names(self.spark.readStream.option("maxFileAge", "36500d"))

    def find(self, filenames_df: DataFrame) -> DataFrame:
        """Return the ``listing`` of the requested files that exist, by direct lookup if possible."""
        if is_arrow_accessible(self.spark, self.root):
            return find_files(filenames_df, self.root)
        return self.listing().join(filenames_df, "filename", "left_semi")

    def unreadable(self, file_sizes: FileSizes) -> set[str]:
        """Return the given files that cannot be opened or decompressed (best effort)."""
        if not is_arrow_accessible(self.spark, self.root):
            return set()
        return {
            name
            for (name,) in find_unreadable_files(
                self._named(file_sizes), self.root
            ).collect()
        }

    def files(self, file_sizes: FileSizes) -> DataFrame:
        """Return one row per given file, with its full text as ``body``."""
        arrow_names = {
            name
            for name, size in file_sizes.items()
            if size == 0 or re.search(_SPECIAL_PATH_PATTERN, name)
        }
        files_df = self._whole(file_sizes.keys() - arrow_names)
        if arrow_names:
            arrow_df = read_text(self._named(arrow_names), self.root, whole=True)
            files_df = files_df.union(arrow_df.drop("line_number"))
        return files_df

    def lines(self, file_sizes: FileSizes | None = None) -> DataFrame:
        """Return ``filename``, ``line_number``, ``file_last_modified`` and ``line_text`` per line.

        Without ``file_sizes``, the read is lazy, and a filter on ``filename``, or on anything
        derived from it, prunes the files that are opened.
        """
        return (
            self._all_lines() if file_sizes is None else self._chosen_lines(file_sizes)
        )

    def _all_lines(self) -> DataFrame:
        """Read all lines, planning only the read strategies that at least one file needs."""
        listing_df = self.listing().withColumn("way", self._way(F.col("size_bytes")))
        strategies = {
            strategy for (strategy,) in listing_df.select("way").distinct().collect()
        }
        strategy = self._way(F.col("_metadata.file_size"), self._lineage[0])
        dfs = []
        if "plain" in strategies:
            dfs.append(
                _read_small_file_lines(self._as_bytes(None, strategy == "plain"))
            )
        if "small" in strategies or not dfs:
            dfs.append(_read_small_file_lines(self._as_text(None, strategy == "small")))
        if "packed" in strategies:
            indexed_df = _with_index_in_split(self._splits(None, strategy == "packed"))
            dfs.append(_rebalance_lines(_assign_line_numbers(indexed_df, F.lit(0))))
        if "large" in strategies:
            splits_df = self._splits(None, strategy == "large")
            indexed_df = _with_index_in_split(splits_df).join(
                _compute_split_offsets(splits_df), _SPLIT_KEY, "left"
            )
            dfs.append(
                _assign_line_numbers(
                    indexed_df,
                    F.coalesce("lines_before", F.raise_error(_FILE_CHANGED_MESSAGE)),
                )
            )
        if "awkward" in strategies:
            dfs.append(
                _rebalance_lines(
                    read_text(listing_df.filter("way = 'awkward'"), self.root)
                )
            )
        return reduce(DataFrame.union, dfs)

    def _chosen_lines(self, file_sizes: FileSizes) -> DataFrame:
        """Read the given files, counting first to avoid shuffling text or numbering it in Python."""
        names = {name for name, size in file_sizes.items() if size > 0}
        special = {name for name in names if re.search(_SPECIAL_PATH_PATTERN, name)}
        compressed = {
            name
            for name in names - special
            if name.rpartition(".")[2] in _COMPRESSED_EXTENSIONS
        }
        large = {
            name
            for name in names - special - compressed
            if file_sizes[name] > self._whole_file_bytes
        }
        dfs = [
            _read_small_file_lines(self._whole(names - special - compressed - large))
        ]
        if compressed:
            dfs.append(
                _rebalance_lines(_number_lines_by_row_counter(self._splits(compressed)))
            )
        if large:
            dfs.append(_number_lines_by_row_counter(self._splits(large)))
        if special:
            dfs.append(_rebalance_lines(read_text(self._named(special), self.root)))
        return reduce(DataFrame.union, dfs)

    def _way(self, size: Column, filename: Column | None = None) -> Column:
        filename = F.col("filename") if filename is None else filename
        extension = F.substring_index(filename, ".", -1)
        return (
            F.when(filename.rlike(self.pass_over), "none")
            .when(filename.rlike(_SPECIAL_PATH_PATTERN), "awkward")
            .when(extension.isin(*_COMPRESSED_EXTENSIONS), "packed")
            .when(size > self._whole_file_bytes, "large")
            .when(extension.isin(*_UNCOMPRESSED_EXTENSIONS), "plain")
            .otherwise("small")
        )

    def _named(self, names: Iterable[str]) -> DataFrame:
        return self.spark.createDataFrame(
            pa.table({"filename": sorted(names)}), "filename string"
        )

    def _names(self, reader) -> DataFrame:
        scan_df = self._open(
            reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA), None
        )
        filename, last_modified = self._lineage
        return scan_df.select(
            filename, F.col("length").alias("size_bytes"), last_modified
        )

    def _whole(self, names: set[str]) -> DataFrame:
        uncompressed = {
            name
            for name in names
            if name.rpartition(".")[2] in _UNCOMPRESSED_EXTENSIONS
        }
        files_df = self._as_bytes(uncompressed)
        return (
            files_df.union(self._as_text(remaining))
            if (remaining := names - uncompressed)
            else files_df
        )

    def _as_bytes(
        self, names: Iterable[str] | None, predicate: Column | str = "true"
    ) -> DataFrame:
        """Read whole uncompressed files with the ``binaryFile`` source.

        The text source copies the Hadoop configuration for each file, under a lock shared by an
        executor's tasks. With many small files, lock contention would dominate the read.
        """
        scan_df = self._open(
            self.spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA), names
        )
        body = F.col("content").cast("string").alias("body")
        return scan_df.filter(predicate).select(*self._lineage, body)

    def _as_text(
        self, names: Iterable[str] | None, predicate: Column | str = "true"
    ) -> DataFrame:
        scan_df = self._open(
            self.spark.read.format("text").option("wholetext", True), names
        )
        return scan_df.filter(predicate).select(
            *self._lineage, F.col("value").alias("body")
        )

    def _splits(
        self, names: Iterable[str] | None, predicate: Column | str = "true"
    ) -> DataFrame:
        scan_df = self._open(
            self.spark.read.format("text").option("lineSep", "\n"), names
        )
        return scan_df.filter(predicate).select(
            *self._lineage,
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_block_length").alias("split_length"),
            F.col("value").alias("line_text"),
        )

    def _open(self, reader, names: Iterable[str] | None) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        if names is None:
            return reader.load(escape_glob(self.root))
        return reader.load(
            [escape_glob(f"{self.root}/{name}") for name in sorted(names)]
        )

    @cached_property
    def _lineage(self) -> tuple[Column, Column]:
        """Relative path and modification time columns. In Spark's URIs, + is not an encoded space."""
        root_pattern = (
            rf"^[^/]*(//[^/]*)?(/[^/]+){{{Location(self.spark, self.root).depth()}}}/"
        )
        relative_path = F.regexp_replace("_metadata.file_path", root_pattern, "")
        return (
            F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
                "filename"
            ),
            to_utc_ntz(F.col("_metadata.file_modification_time")).alias(
                "file_last_modified"
            ),
        )


def _read_small_file_lines(files_df: DataFrame) -> DataFrame:
    line_array = F.col("pieces")
    # A trailing newline does not start another line.
    line_count = F.size(line_array) - (F.element_at(line_array, -1) == "").cast("int")
    indexed_lines = F.posexplode(F.slice(line_array, 1, line_count)).alias(
        "place", "line_text"
    )
    body = F.col("body")
    text = F.when(
        body.startswith(_BYTE_ORDER_MARK), F.substr(body, F.lit(2))
    ).otherwise(body)
    lines_df = files_df.withColumn("pieces", F.split(text, "\n")).select(
        "*", indexed_lines
    )
    return _assign_line_numbers(lines_df, F.lit(0))


def _rebalance_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.hint("rebalance", "filename", "line_number")


def _number_lines_by_row_counter(splits_df: DataFrame) -> DataFrame:
    """Number lines using the per-task row counter. A first pass records each split's offset."""
    counter_df = splits_df.withColumn(
        "counter", F.monotonically_increasing_id() % (1 << 33)
    )
    offsets_df = materialize(
        _compute_split_offsets(counter_df, F.min("counter").alias("first"))
    )
    indexed_df = counter_df.join(broadcast_if_small(offsets_df), _SPLIT_KEY, "left")
    indexed_df = indexed_df.withColumn("place", F.col("counter") - F.col("first"))
    valid_offset = F.when(
        F.col("place").between(0, F.col("count") - 1), F.col("lines_before")
    )
    return _assign_line_numbers(
        indexed_df, valid_offset.otherwise(F.raise_error(_FILE_CHANGED_MESSAGE))
    )


def _compute_split_offsets(splits_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    running_total = F.sum("count").over(
        Window.partitionBy("filename").orderBy("split_start")
    )
    counts_df = splits_df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("count"), *extra_aggs
    )
    return counts_df.withColumn("lines_before", running_total - F.col("count"))


def _assign_line_numbers(indexed_df: DataFrame, line_offset: Column) -> DataFrame:
    line_number = (line_offset + F.col("place").cast("long") + 1).alias("line_number")
    return indexed_df.select("filename", line_number, "file_last_modified", "line_text")


def _with_index_in_split(splits_df: DataFrame) -> DataFrame:
    """Add ``place``, the zero-based index of each line within its split, in read order.

    In a view, the row counter used by loads would block all filter pushdown to the file listing.
    Here the text passes through the indexing UDF, so a filter on the text is applied after it,
    while a filter on the file, which removes only whole splits, is still pushed down.
    """

    @F.arrow_udf("place bigint, line_text string")
    def index_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        current_split, next_index = None, 0
        for split, text in batches:
            split_ids = split.to_numpy()
            row_indices = np.arange(len(split_ids))
            is_split_start = np.append(
                split_ids[0] != current_split, split_ids[1:] != split_ids[:-1]
            )
            line_indices = row_indices - np.maximum.accumulate(
                np.where(is_split_start, row_indices, -next_index)
            )
            current_split = split_ids[-1]
            next_index = line_indices[-1] + 1
            yield pa.StructArray.from_arrays(
                [pa.array(line_indices), text], ["place", "line_text"]
            )

    indexed_line = index_lines(
        F.xxhash64("filename", "split_start"), F.col("line_text")
    )
    other_columns = splits_df.drop("line_text").columns
    return with_pushdown_barrier(splits_df, "_line", indexed_line).select(
        *other_columns, "_line.*"
    )
