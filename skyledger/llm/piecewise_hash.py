"""Context-triggered piecewise hashing (Kornblum, 2006) for fuzzy text matching.

A rolling hash of the last seven bytes triggers a content-defined chunk boundary about once per
block size. Each chunk contributes one character to a signature, so an edit changes only the
characters of the affected chunks. The block size starts at the power of two expected to yield 32 to
64 chunks and is halved, to a minimum of 4, while the text has fewer than 16 chunks.

The fingerprint format is ``block size:signature:signature at twice that size:checksum``. Signatures
cover the whole text and are never truncated. Triggers less than an eighth of a block after the
previous boundary are ignored. This minimum chunk size does not shrink when the block size is
halved, so signatures never exceed 512 characters.
"""

from __future__ import annotations

import string
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.batches import arrow_batch_column, flatten_bytes

_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
).encode()
_CONTEXT_BYTES = 7
_CHUNKS = 64
# Well below the typical chunk count, so ordinary texts of similar length get comparable block sizes.
_MIN_CHUNKS = 16
_MIN_BLOCK_BITS = 2
# Without a common substring of this length, any similarity between signatures is coincidental.
_MIN_COMMON_SUBSTRING = 3
_MULTIPLIER = np.uint32(0x9E3779B1)


def fingerprint(text: Column | str) -> Column:
    """Compute each text's fingerprint without a shuffle. Null is treated as an empty string."""
    return arrow_batch_column(fingerprint_batch, "string", text, slice_bytes=256 << 10)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of content (0 to 1) that two texts share from their fingerprints.

    Only identical fingerprints score 1. Otherwise, signatures with the same block size are compared
    by edit distance, and texts whose block sizes differ by more than a factor of two score 0.
    Returns null if either fingerprint is null.
    """
    a, b = F.split(left, ":"), F.split(right, ":")
    ratio = a[0].cast("long") / b[0].cast("long")
    return (
        F.when(a == b, 1.0)
        .when(
            ratio == 1,
            F.greatest(
                _signature_similarity(a[1], b[1]), _signature_similarity(a[2], b[2])
            ),
        )
        .when(ratio == 2, _signature_similarity(a[1], b[2]))
        .when(ratio == 0.5, _signature_similarity(a[2], b[1]))
        .when(ratio.isNotNull(), 0.0)
    )


def fingerprint_batch(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    hashes = _rolling_hashes(data)
    raw = data.tobytes()
    bounds = offsets.tolist()
    fingerprints = [
        _compute_fingerprint(raw[a:b], hashes[a:b]) for a, b in zip(bounds, bounds[1:])
    ]
    return pa.array(fingerprints, pa.string())


def _signature_similarity(left: Column, right: Column) -> Column:
    has_common_substring = F.concat_ws(":", left, right).rlike(
        rf"^[^:]*([^:]{{{_MIN_COMMON_SUBSTRING}}})[^:]*+:.*\1"
    )
    max_length = F.greatest(F.length(left), F.length(right))
    return F.when(
        has_common_substring,
        (max_length - F.levenshtein(left, right)) / (max_length + 1),
    ).otherwise(0.0)


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return a polynomial hash of the window ending at each byte, with well-mixed high bits."""
    padded = np.concatenate([np.zeros(_CONTEXT_BYTES - 1, np.uint32), data])
    hashes = np.ones(len(data), np.uint32)
    for offset in range(_CONTEXT_BYTES):
        hashes += padded[offset : offset + len(data)]
        hashes *= _MULTIPLIER
    return (hashes ^ (hashes >> 15)) * _MULTIPLIER


def _compute_fingerprint(raw: bytes, hashes: np.ndarray) -> str:
    block_size = initial_block_size = 1 << max(
        ((len(raw) - 1) // _CHUNKS).bit_length(), _MIN_BLOCK_BITS
    )
    coarse, fine = (
        _chunk_boundaries(hashes, size, initial_block_size)
        for size in (2 * block_size, block_size)
    )
    while len(fine) - 1 < _MIN_CHUNKS and block_size > 1 << _MIN_BLOCK_BITS:
        block_size //= 2
        coarse, fine = fine, _chunk_boundaries(hashes, block_size, initial_block_size)
    signatures = (_signature(raw, bounds) for bounds in (fine, coarse))
    return ":".join([str(block_size), *signatures, xxhash.xxh32_hexdigest(raw)])


def _chunk_boundaries(
    hashes: np.ndarray, block_size: int, initial_block_size: int
) -> list[int]:
    """Return a text's chunk boundaries. Only hash windows fully inside the text can trigger one."""
    triggers = (
        np.flatnonzero(hashes[_CONTEXT_BYTES - 1 :] < (1 << 32) // block_size)
        + _CONTEXT_BYTES
    )
    length = len(hashes)
    min_chunk_size = max(block_size // 8, initial_block_size // 8, 1)
    ends = memoryview(np.append(triggers, length))
    bounds = [0]
    while bounds[-1] < length:
        bounds.append(
            ends[bisect_left(ends, bounds[-1] + min_chunk_size, 0, len(triggers))]
        )
    return bounds


def _signature(raw: bytes, bounds: list[int]) -> str:
    hash_fn = xxhash.xxh3_64_intdigest
    return bytes(
        [_ALPHABET[hash_fn(raw[a:b]) % 64] for a, b in zip(bounds, bounds[1:])]
    ).decode()
