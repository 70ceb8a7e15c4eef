"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import xxhash

from skyledger.llm.batches import sizes_to_offsets, splitmix64_mix

_KEYS_PER_BUCKET = 2
_ATTEMPTS_PER_BATCH = 32


class PerfectHash:
    """Maps ``n`` distinct keys to slots 0 to ``n - 1`` without collisions.

    Keys are hashed into small buckets, which are processed largest first. Each bucket is assigned
    the first seed that maps its keys to free slots. Single-key buckets store a free slot directly,
    encoded as a negative number. Unknown keys map to an arbitrary slot.
    """

    def __init__(self, keys: Sequence[bytes]) -> None:
        self.size = len(keys)
        self.seeds = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int32)
        hashes = _hash_keys(keys)
        if len(np.unique(hashes)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct.")
        buckets = (hashes % len(self.seeds)).astype(np.int64)
        sizes = np.bincount(buckets, minlength=len(self.seeds))
        hashes = hashes[np.argsort(buckets)]
        offsets = sizes_to_offsets(sizes)
        is_free = np.ones(self.size, bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            self.seeds[bucket] = self._place(
                hashes[offsets[bucket] : offsets[bucket + 1]], is_free
            )
        self.seeds[sizes == 1] = ~np.flatnonzero(is_free)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = _hash_keys(keys)
        seeds = self.seeds[hashes % len(self.seeds)]
        return np.where(seeds < 0, ~seeds, self._displaced(hashes, seeds))

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (splitmix64_mix(hashes + seeds.astype(np.uint64)) % self.size).astype(
            np.int64
        )

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        for base_seed in count(0, _ATTEMPTS_PER_BATCH):
            candidates = self._displaced(
                hashes, np.arange(base_seed, base_seed + _ATTEMPTS_PER_BATCH)[:, None]
            )
            for attempt in np.flatnonzero(is_free[candidates].all(axis=1)):
                if len(set(candidates[attempt].tolist())) == len(hashes):
                    is_free[candidates[attempt]] = False
                    return base_seed + attempt


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
