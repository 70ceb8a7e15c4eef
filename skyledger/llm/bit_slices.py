"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic").

A bit-sliced number is a list of bitmaps, least significant first. Bit ``r`` of each bitmap belongs
to row ``r``, so one word operation processes 64 rows. The last axis of a bitmap holds its words;
the leading axes index independent numbers, such as one per query.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

BitSlices = Sequence[np.ndarray]


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def to_slices(values: np.ndarray) -> np.ndarray:
    """Convert unsigned values to bit slices. The last axis of ``values`` indexes rows."""
    width = max(1, int(values.max(initial=0)).bit_length())
    return np.stack(
        [to_bitmap((values >> bit & 1).astype(bool)) for bit in range(width)]
    )


def add(left: BitSlices, right: BitSlices) -> list[np.ndarray]:
    """Return the row-wise sum using a ripple-carry adder."""
    if len(left) < len(right):
        left, right = right, left
    total = [left[0] ^ right[0]]
    carry = left[0] & right[0]
    for a, b in zip(left[1:], right[1:]):
        half_sum = a ^ b
        total.append(half_sum ^ carry)
        carry &= half_sum
        carry |= np.bitwise_and(a, b, out=half_sum)
    for a in left[len(right) :]:
        total.append(a ^ carry)
        carry &= a
    return [*total, carry] if carry.any() else total


def sum_bit_slices(terms: BitSlices) -> list[np.ndarray]:
    """Sum over the first axis of each bitmap using pairwise tree reduction."""
    unpaired_terms = []
    while (count := len(terms[0])) > 1:
        half = count // 2
        if count % 2:
            unpaired_terms.append([bitmap[-1] for bitmap in terms])
        terms = add([b[:half] for b in terms], [b[half : 2 * half] for b in terms])
    total = [bitmap[0] for bitmap in terms]
    for term in unpaired_terms:
        total = add(total, term)
    return total


def top_k_rows(
    scores: BitSlices, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` eligible rows per query (first axis), as query and row index arrays.

    Scans from the most significant slice down, selecting or pruning candidates at each step. Any
    remaining candidates tie at the cutoff score, and ties are broken by lowest row index.
    """
    selected = np.zeros_like(eligible)
    candidates = eligible
    for bitmap in reversed(scores):
        top_candidates = candidates & bitmap
        within_k = _row_counts(selected | top_candidates)[:, None] <= k
        selected = np.where(within_k, selected | top_candidates, selected)
        candidates = np.where(within_k, candidates ^ top_candidates, top_candidates)
    query, row = _set_bits(selected)
    tied_query, tied_row = _set_bits(candidates)
    tie_rank = np.arange(len(tied_query)) - np.searchsorted(tied_query, tied_query)
    keep_mask = tie_rank < (k - _row_counts(selected))[tied_query]
    return np.append(query, tied_query[keep_mask]), np.append(row, tied_row[keep_mask])


def read_values(
    slices: BitSlices, query: np.ndarray, row: np.ndarray, dtype: type
) -> np.ndarray:
    """Decode the values at the given query and row indices to integers."""
    bits = np.stack(slices)[:, query, row // 64] >> (row % 64).astype(np.uint64) & 1
    return np.array([1 << bit for bit in range(len(slices))], dtype) @ bits.astype(
        dtype
    )


def _row_counts(bitmap: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmap).sum(axis=-1, dtype=np.int64)


def _set_bits(bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    query, word = np.nonzero(bitmap)
    bit_indices = np.flatnonzero(
        np.unpackbits(bitmap[query, word].view(np.uint8), bitorder="little")
    )
    return query[bit_indices // 64], word[bit_indices // 64] * 64 + bit_indices % 64
