"""Write size-balanced shards and reshard them with minimal data movement.

A sharded corpus consists of Parquet files, each belonging to one shard, and a manifest of their
blocks. Texts are hashed into buckets, so duplicates are co-located. A bucket is one block, or
several if it is large, so that no single task has to write a hot key. Resharding keeps a bucket
together if a shard has enough capacity.

Resharding solves a minimum-cost flow from the old shard sizes to the new capacities, assigns whole
blocks to match it, and rewrites only the files that lose a block. The other files are shared with
the old layout, which stays readable. Only the manifest is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.batches import sizes_to_offsets
from skyledger.llm.documents import text_or_empty
from skyledger.llm.transport import min_cost_flow
from skyledger.sources.filesystem import Location, escape_glob

# There are at most 1.5 times as many blocks as buckets, which bounds every broadcast here. The
# manifest has one row per block, plus one for each file boundary within a block.
MAX_BUCKETS = 1 << 19

_BUCKETS_PER_FILE = 32
_MIN_FILES_PER_SHARD = 8
_MANIFEST_SCHEMA = (
    "block long, bucket long, shard int, file string, bytes long, rows long"
)


def document_size(text: str = "text") -> Column:
    """Return the UTF-8 byte length of the text plus 8 bytes for the id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


@dataclass(frozen=True)
class ShardedCorpus:
    """A sharded layout of documents with the given ``schema``.

    ``manifest`` has one row per block and file. A block belongs to one shard, but Spark may spread
    it over several files, for example when a large file is rewritten from multiple input splits.
    """

    spark: SparkSession
    schema: StructType
    manifest: pd.DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ShardedCorpus:
        """Load the layout that ``write_shards`` or ``reshard`` wrote to ``path``."""
        schema = StructType.fromDDL(
            Location(spark, path).child("schema.ddl").read_text()
        )
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            escape_glob(f"{path}/manifest")
        )
        blocks = manifest.toArrow().to_pandas()
        return cls(
            spark, schema, blocks.sort_values(["block", "file"], ignore_index=True)
        )

    def read(self) -> DataFrame:
        """Return ``shard``, ``slot`` (contiguous from 0 per shard) and the ``document`` struct."""
        blocks = self.manifest.groupby(["block", "shard"], as_index=False)["rows"].sum()
        first_slot = blocks.groupby("shard")["rows"].cumsum() - blocks["rows"]
        block_lookup = _broadcast_lookup(
            self.spark, block=blocks["block"], shard=blocks["shard"], first=first_slot
        )
        df = self._scan(self.manifest["file"]).join(block_lookup, "block")
        return df.selectExpr("int(shard) AS shard", "first + place AS slot", "document")

    def reshard(
        self,
        path: str,
        capacities: int | Sequence[int],
        costs: np.ndarray | None = None,
    ) -> ShardedCorpus:
        """Write a resharded layout to the new directory ``path``.

        ``capacities`` is either a number of equal-sized shards or each shard's capacity in bytes.
        ``costs[old, new]`` is the integer cost of moving a byte, by default 1 between different
        shards. Blocks are never split, so a shard can exceed its capacity by part of a block.
        """
        blocks = self.manifest
        if isinstance(capacities, int):
            capacities = [-(-int(blocks["bytes"].sum()) // capacities)] * capacities
        target_shards = plan_transfers(blocks, np.array(capacities, np.int64), costs)
        needs_rewrite = blocks["file"].isin(
            blocks["file"][target_shards != blocks["shard"]]
        )
        assignments = blocks.assign(shard=target_shards)[needs_rewrite].drop_duplicates(
            "block"
        )
        shard_lookup = _broadcast_lookup(
            self.spark, block=assignments["block"], shard=assignments["shard"]
        )
        rewritten = self._scan(blocks["file"][needs_rewrite]).join(
            shard_lookup, "block"
        )
        return _write_layout(
            rewritten, path, self.schema, untouched=blocks[~needs_rewrite]
        )

    def _scan(self, files: pd.Series) -> DataFrame:
        schema = StructType.fromDDL("block long, bucket long, place long")
        reader = self.spark.read.schema(schema.add("document", self.schema))
        return reader.parquet(*map(escape_glob, files.unique()))


def write_shards(
    docs: DataFrame, path: str, shards: int, file_bytes: int = 512 << 20
) -> ShardedCorpus:
    """Write ``docs`` to the new directory ``path`` in shards of roughly equal byte size.

    All rows and columns are preserved, including duplicate rows and null ids. A null text is sized
    as an empty string. An empty table produces a layout with no blocks.
    """
    spark = docs.sparkSession
    total_bytes = docs.agg(F.sum(document_size())).first()[0] or 0
    num_files = shards * max(
        _MIN_FILES_PER_SHARD, total_bytes // (shards * file_bytes) + 1
    )
    num_buckets = min(num_files * _BUCKETS_PER_FILE, MAX_BUCKETS)
    bucketed = docs.select(
        F.pmod(F.xxhash64(text_or_empty()), F.lit(num_buckets)).alias("bucket"),
        document_size().alias("size"),
        F.struct("*").alias("document"),
    )
    bucket_sizes = (
        bucketed.groupBy("bucket")
        .agg(F.sum("size").alias("bytes"))
        .toArrow()
        .sort_by("bucket")
    )
    bucket_ids, bucket_bytes = (column.to_numpy() for column in bucket_sizes.columns)

    block_counts = bucket_bytes // (2 * total_bytes // num_buckets + 1) + 1
    first_block = sizes_to_offsets(block_counts)[:-1]
    # Assign buckets to files by byte offset. Only an oversized bucket is spread across files.
    block_bytes = np.where(
        bucket_bytes * num_files > total_bytes, bucket_bytes // block_counts, 0
    )
    bucket_offsets = sizes_to_offsets(bucket_bytes)[:-1]
    layout = _broadcast_lookup(
        spark,
        bucket=bucket_ids,
        parts=block_counts,
        first=first_block,
        start=bucket_offsets,
        step=block_bytes,
    )
    salt = F.pmod(F.xxhash64("document.doc_id"), "parts")
    file_id = F.floor(
        (F.col("start") + salt * F.col("step")) * (num_files / max(total_bytes, 1))
    )
    assigned = bucketed.join(layout, "bucket").withColumns(
        {"block": F.col("first") + salt, "file": file_id}
    )
    shard_id = F.floor(F.col("file") / (num_files // shards))
    assigned = assigned.withColumn("shard", shard_id).repartition("shard", "file")
    block_window = Window.partitionBy("shard", "file", "block").orderBy(
        "document.doc_id"
    )
    numbered = assigned.withColumn(
        "place", F.row_number().over(block_window).cast("long") - 1
    )
    numbered = numbered.select("shard", "file", "block", "bucket", "place", "document")
    return _write_layout(numbered, path, docs.schema, folders=("shard", "file"))


def plan_transfers(
    blocks: pd.DataFrame, capacities: np.ndarray, costs: np.ndarray | None = None
) -> np.ndarray:
    """Return the target shard for each block in a manifest.

    The minimum-cost flow determines how many bytes each old shard keeps or sends to each new shard.
    Buckets are assigned to match it: large ones first, then the rest in file order to limit the
    number of files rewritten. Buckets that fit no planned transfer are assigned last, largest
    first, to the shard with the most free capacity.
    """
    if blocks.empty:
        return np.zeros(0, np.int64)
    shard_sizes = np.zeros(blocks["shard"].max() + 1, np.int64)
    np.add.at(shard_sizes, blocks["shard"].to_numpy(), blocks["bytes"].to_numpy())
    if costs is None:
        costs = 1 - np.eye(len(shard_sizes), len(capacities), dtype=np.int64)
    flow = min_cost_flow(shard_sizes, capacities, costs[: len(shard_sizes)])
    routes = [
        sorted(np.flatnonzero(row), key=costs[n].item) for n, row in enumerate(flow)
    ]

    is_oversized = blocks.groupby("bucket")["bytes"].transform("sum") > capacities.max()
    unit_ids = blocks["block"].where(
        is_oversized, blocks.groupby("bucket")["block"].transform("min")
    )
    units = blocks.groupby(unit_ids).agg(
        shard=("shard", "first"), size=("bytes", "sum")
    )
    is_large = units["size"] > capacities.max() / 16
    free_bytes, assignments = capacities.copy(), {}

    def assign(unit: int, src: int, dst: int, size: int) -> None:
        assignments[unit] = dst
        flow[src, dst] -= size
        free_bytes[dst] -= size

    for unit, src, size in (
        units[is_large].sort_values("size", ascending=False).itertuples()
    ):
        candidates = (
            dst for dst in routes[src] if flow[src, dst] > 0 and free_bytes[dst] >= size
        )
        assign(unit, src, next(candidates, free_bytes.argmax()), size)
    for unit, src, size in units[~is_large].itertuples():
        planned = [
            dst for dst in routes[src] if min(flow[src, dst], free_bytes[dst]) >= size
        ]
        if planned:
            assign(unit, src, planned[0], size)
    unassigned = units.drop(list(assignments)).sort_values("size", ascending=False)
    for unit, src, size in unassigned.itertuples():
        assign(unit, src, np.where(capacities > 0, free_bytes, -np.inf).argmax(), size)
    return unit_ids.map(assignments).to_numpy(np.int64)


def _broadcast_lookup(
    spark: SparkSession, **columns: np.ndarray | pd.Series
) -> DataFrame:
    """Build a broadcast lookup table of integer columns, keyed by bucket or block."""
    table = pa.table(
        {name: np.asarray(values, np.int64) for name, values in columns.items()}
    )
    return F.broadcast(spark.createDataFrame(table))


def _write_layout(
    df: DataFrame,
    path: str,
    schema: StructType,
    folders: Sequence[str] = ("shard",),
    untouched: pd.DataFrame | None = None,
) -> ShardedCorpus:
    """Write the data files, then the manifest. The schema is written last to commit the layout."""
    spark = df.sparkSession
    with_size = df.withColumn("size", document_size("document.text"))
    with_size.write.partitionBy(*folders).parquet(f"{path}/data")
    reader = spark.read.schema("block long, bucket long, size long, shard int")
    written = reader.parquet(escape_glob(f"{path}/data"))
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    manifest = written.groupBy("block", "bucket", "shard", file_path.alias("file")).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    if untouched is not None and len(untouched):
        reused_entries = pa.Table.from_pandas(untouched, preserve_index=False)
        manifest = manifest.unionByName(spark.createDataFrame(reused_entries))
    manifest.hint("rebalance").write.parquet(f"{path}/manifest")
    Location(spark, path).publish("schema.ddl", schema.toNullable().toDDL())
    return ShardedCorpus.open(spark, path)
