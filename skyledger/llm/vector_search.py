"""Exact top-k search by integer inner product on a bit-sliced index.

The index is a table of blocks, built per partition without a shuffle. Each block stores a few
thousand vectors as one bitmap per component and bit. A query is scored against a whole block by
adding those bitmaps, and its top rows are found by scanning the sum's slices from the most
significant bit; see ``bit_slices``.

Queries are hash-partitioned into groups and blocks into lanes (index shards), both of bounded size,
and each task searches one lane for one group. Nothing is broadcast, and a task emits at most ``k``
rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import bit_slices
from skyledger.operators.ranking import first_per_key, top_per_key
from skyledger.session import materialize

_INDEX_SCHEMA = "ids array<long>, lowest array<long>, width int, slices binary"
_HIT_SCHEMA = "query_id long, vec_id long, score long"
# Queries are batched up to this many words per bitmap so that the additions stay in CPU cache.
_WORDS_PER_BATCH = 1024
_MIN_GROUP_SIZE = 256
_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: float = 64.0) -> DataFrame:
    """Quantize each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Returns ``vec_id`` and ``vector``. Rows with a null id, a null vector, or a null or non-finite
    component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        components, lambda x: F.abs(x) < float("inf")
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Build a bit-sliced block index from quantized vectors. It can be saved and reused."""

    def build_blocks(batches):
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                yield _build_index_block(
                    batch.slice(start, block_rows).sort_by("vec_id")
                )

    return materialize(
        vectors.select("vec_id", "vector").mapInArrow(build_blocks, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    group_queries: int = 4096,
    lane_rows: int = 262_144,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller ``vec_id``, and a query never matches its own id. Queries are
    deduplicated by id, while duplicate indexed rows are ranked separately. Shorter vectors are
    zero-padded. Scores that overflow 64 bits are clamped to the long range. The result is empty
    if there are no queries or no indexed rows.
    """
    queries = materialize(
        first_per_key(queries.select("vec_id", "vector"), ["vec_id"], ["vector"])
    )
    num_lanes = (index.agg(F.sum(F.size("ids"))).first()[0] or 0) // lane_rows + 1
    # The index is replicated per group, so use smaller groups only to keep all cores busy.
    num_queries = queries.count()
    num_cores = index.sparkSession.sparkContext.defaultParallelism
    num_groups = (
        max(
            num_queries // group_queries,
            min(num_queries // _MIN_GROUP_SIZE, 2 * num_cores // num_lanes),
        )
        + 1
    )
    query_df = queries.withColumn(
        "group", F.pmod(F.xxhash64("vec_id"), F.lit(num_groups))
    )
    index_df = index.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(num_lanes)))
    query_df = query_df.withColumn("lane", _explode_range(num_lanes))
    index_df = index_df.withColumn("group", _explode_range(num_groups))

    def search_shard(query_group, index_shard):
        return _search_blocks(query_group, index_shard, k)

    cogrouped = query_df.groupBy("group", "lane").cogroup(
        index_df.groupBy("group", "lane")
    )
    hits = cogrouped.applyInArrow(search_shard, _HIT_SCHEMA)
    ranked = top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_index_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build a block, storing each component as a non-negative offset from its block minimum."""
    matrix = _to_matrix(batch["vector"])
    min_values = matrix.min(axis=0)
    slices = bit_slices.to_slices((matrix - min_values).view(np.uint64).T)
    return pa.record_batch(
        {
            "ids": [batch["vec_id"].to_numpy()],
            "lowest": [min_values],
            "width": pa.array([len(slices)], pa.int32()),
            "slices": [slices.tobytes()],
        }
    )


def _search_blocks(queries: pa.Table, blocks: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    weights = _to_matrix(queries["vector"])
    top_hits = np.empty((3, 0), np.int64)
    for block_idx in range(len(blocks)):
        block = _IndexBlock(blocks.slice(block_idx, 1).to_pylist()[0])
        batch_size = max(1, _WORDS_PER_BATCH * 64 // max(64, len(block.ids)))
        block_hits = [
            block.top(
                query_ids[start : start + batch_size],
                weights[start : start + batch_size],
                k,
            )
            for start in range(0, len(query_ids), batch_size)
        ]
        top_hits = np.hstack([top_hits, *block_hits])
        top_hits = top_hits[:, np.lexsort((top_hits[1], ~top_hits[2], top_hits[0]))]
        top_hits = top_hits[
            :,
            np.arange(top_hits.shape[1]) - np.searchsorted(top_hits[0], top_hits[0])
            < k,
        ]
    return pa.table(list(top_hits), ["query_id", "vec_id", "score"])


class _IndexBlock:
    """One index row, deserialized for searching."""

    def __init__(self, row: dict) -> None:
        self.ids = np.array(row["ids"])
        self.lowest = np.array(row["lowest"])
        self.width = row["width"]
        slices = np.frombuffer(row["slices"], "<u8").reshape(
            self.width, len(self.lowest), -1
        )
        # Addend lookup table: each component, its complement for negative weights, and zero.
        self.addends = np.hstack([slices, ~slices, np.zeros_like(slices[:, :1])])

    def top(self, query_ids: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` hits as three rows: query ids, vector ids and scores."""
        num_dims = len(self.lowest)
        weights = np.pad(weights, [(0, 0), (0, num_dims)])[:, :num_dims]
        sums = self._weighted_sums(weights)
        eligible = bit_slices.to_bitmap(query_ids[:, None] != self.ids)
        query_idx, row_idx = bit_slices.top_k_rows(sums, eligible, k)

        score_bounds = np.abs(weights, dtype=float) @ (
            np.abs(self.lowest, dtype=float) + 2.0**self.width
        )
        score_dtype = (
            np.int64 if max(score_bounds.max(), 2.0**self.width) < 2.0**62 else object
        )
        weights = weights.astype(score_dtype)
        complement_correction = np.minimum(weights, 0).sum(axis=1) * (
            (1 << self.width) - 1
        )
        offsets = weights @ self.lowest.astype(score_dtype) + complement_correction
        scores = (
            bit_slices.read_values(sums, query_idx, row_idx, score_dtype)
            + offsets[query_idx]
        )
        scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        return np.stack([query_ids[query_idx], self.ids[row_idx], scores])

    def _weighted_sums(self, weights: np.ndarray) -> list[np.ndarray]:
        """Compute each query's scores, up to a constant offset, by shift-and-add per weight bit."""
        num_dims = weights.shape[1]
        addend_idx = np.arange(num_dims) + num_dims * (weights < 0)
        magnitudes = np.abs(weights).view(np.uint64)
        zero_slice = np.zeros((len(weights), self.addends.shape[-1]), np.uint64)
        sums = [zero_slice]
        for bit in range(int(magnitudes.max()).bit_length()):
            is_bit_set = (magnitudes >> bit & 1).astype(bool)
            if count := is_bit_set.sum(axis=1).max():
                selected_idx = np.sort(
                    np.where(is_bit_set, addend_idx, 2 * num_dims), axis=1
                )[:, :count]
                partial_sum = bit_slices.sum_bit_slices(
                    [s.take(selected_idx.T, axis=0) for s in self.addends]
                )
                sums = bit_slices.add(sums, [zero_slice] * bit + partial_sum)
        return sums
