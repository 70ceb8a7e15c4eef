"""Vectorized NumPy helpers for processing Arrow text batches a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
VECTOR_SCHEMA = "vector binary"

_SUM_PARTITIONS = 8


def arrow_batch_column(
    batch_fn: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. The first input must be a string or binary column.

    Only ``inputs`` are sent to the Python worker. Each task has its own copy of ``batch_fn``.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_bytes(arrays[0], slice_bytes):
                yield batch_fn(*(array[row_slice] for array in arrays))

    # Catalyst inlines a deterministic UDF into each filter on its result, evaluating it twice.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(*inputs)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices, each covering about ``slice_bytes`` of text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // slice_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` integers starting at ``starts[i]``."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array without copying the data."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets. The last offset must equal ``len(values)``."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has ``counts[t]`` words, starting at word
    ``offsets[t]``, and its bytes start at ``byte_offsets[t]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = flatten_bytes(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = self._in_word[1:] != self._in_word[:-1]
        is_boundary[self.byte_offsets] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & self._in_word) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @property
    def distinct(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._dictionary.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in ``distinct``."""
        return self._dictionary.indices.to_numpy()

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        words = split_bytes(
            self.data[self._in_word], sizes_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode()


def vector_to_batch(vector: np.ndarray) -> pa.RecordBatch:
    """Serialize a task's partial sum as a single-row batch for ``sum_vectors``."""
    return pa.record_batch({"vector": [vector.astype(np.float64).tobytes()]})


def sum_vectors(partial_sums: DataFrame, length: int) -> np.ndarray:
    """Sum per-task vectors, collecting at most eight to the driver regardless of task count."""

    def sum_partition(batches):
        vectors = (
            np.frombuffer(value.as_py())
            for batch in batches
            for value in batch["vector"]
        )
        yield vector_to_batch(sum(vectors, np.zeros(length)))

    sums = (
        partial_sums.repartition(_SUM_PARTITIONS)
        .mapInArrow(sum_partition, VECTOR_SCHEMA)
        .collect()
    )
    return sum((np.frombuffer(row.vector) for row in sums), np.zeros(length))
