"""Encode texts in chunks, with a per-task cache of token ids for recent chunks.

Byte-level BPE first splits text into pre-tokens using ``SPLIT_PATTERN`` and never merges across
them. Some of those boundaries can be detected from two adjacent bytes, so whole batches are split
there with vectorized operations. Most chunks are single words, so the cache hit rate is high.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import split_bytes, flatten_bytes

# Pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are stored as the raw bytes of an array with this dtype.
ID_TYPE = np.dtype("<u4")

# UTF-8 lead bytes that never start whitespace. The four excluded bytes can start Unicode spaces.
_WORD_STARTS = {*(string.ascii_letters + string.digits).encode(), *range(0xC0, 0x100)}
_WORD_STARTS -= {0xC2, 0xE1, 0xE2, 0xE3}
# Above this cache size, chunks unused by the latest call are evicted, so frequent ones stay cached.
_REMEMBERED_BYTES = 12 << 20


class ChunkedEncoder:
    """Encodes texts as token ids, calling ``encode_chunks`` only for cache misses."""

    # Target input size per call, to amortize the cost of rehashing the cached chunks each time.
    SLICE_BYTES = 3 << 20

    def __init__(self, encode_chunks: Callable[[pa.Array], pa.Array]) -> None:
        self._encode_chunks = encode_chunks
        self._chunks = self._encoded = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        data, text_offsets = flatten_bytes(texts)
        boundaries = find_chunk_boundaries(data, text_offsets)
        # Dictionary indices are assigned in order of first appearance, so cached chunks keep theirs.
        num_cached = len(self._chunks)
        dict_array = pa.concat_arrays(
            [self._chunks, split_bytes(data, boundaries)]
        ).dictionary_encode()
        self._chunks = dict_array.dictionary
        if len(new_chunks := self._chunks[num_cached:]):
            self._encoded = pa.concat_arrays(
                [self._encoded, self._encode_chunks(new_chunks)]
            )
        chunk_indices = dict_array.indices[num_cached:]
        ids, chunk_offsets = flatten_bytes(self._encoded.take(chunk_indices))
        if self._chunks.nbytes + self._encoded.nbytes > _REMEMBERED_BYTES:
            recent_indices = chunk_indices.unique()
            self._chunks, self._encoded = self._chunks.take(
                recent_indices
            ), self._encoded.take(recent_indices)
        return split_bytes(
            ids, chunk_offsets[np.searchsorted(boundaries, text_offsets)]
        )


def find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split ``data`` into chunks.

    Splits occur at text boundaries, before a space that precedes a word, and between a lowercase
    ASCII letter and a full stop or comma.
    """
    starts_word = np.zeros(256, bool)
    starts_word[list(_WORD_STARTS)] = True
    current_bytes, next_bytes = data[:-1], data[1:]
    is_letter = (current_bytes >= ord("a")) & (current_bytes <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    spaces = np.flatnonzero(current_bytes == ord(" "))
    is_boundary[spaces] = starts_word[next_bytes[spaces]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
