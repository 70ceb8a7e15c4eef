"""Byte-level BPE encoding and decoding as column expressions, without a shuffle.

Encoding has two paths. Pre-tokens that are already in the vocabulary are looked up with a minimal
perfect hash. The rest become linked lists of bytes, and a heap repeatedly merges the lowest-ranked
adjacent pair until no merges remain. This takes ``O(n log n)`` time in the pre-token's length.

Token ids are stored as binary, in little-endian uint32 format. There are no special tokens.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from skyledger.llm.batches import (
    arrow_batch_column,
    split_bytes,
    flatten_bytes,
    to_struct_array,
)
from skyledger.llm.chunked_encoding import ID_TYPE, SPLIT_PATTERN, ChunkedEncoder
from skyledger.llm.perfect_hash import PerfectHash

# Sentinel for tokens removed by a merge and for positions past either end of a pre-token.
_TOMBSTONE = -1
_CHUNKS_PER_BATCH = 4096
_ROUND_TRIP_SCHEMA = "ids binary, decoded binary"


class ByteBpe:
    """A BPE tokenizer whose token ids are ranks. Vocabulary size bounds the data sent per task."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._spellings: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._spellings[rank] = token
        self._table = pa.array(self._spellings, pa.large_binary())
        self._byte_ids = [ranks[bytes([value])] for value in range(256)]
        self._hash = PerfectHash(list(ranks))
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())
        # Merge table, indexed by left id and then right id. The extra last entry is for _TOMBSTONE.
        self._merged: list[dict[int, int]] = [
            {} for _ in range(len(self._spellings) + 1)
        ]
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self._merged[ranks[token[:split]]][ranks[token[split:]]] = rank

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpe:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode each text as token ids. Null or empty text produces no ids."""
        encoder = ChunkedEncoder(self.encode_chunks)
        return arrow_batch_column(
            encoder, "binary", text, slice_bytes=encoder.SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null produces empty bytes; an unknown id raises an error."""
        return arrow_batch_column(self.decode_batch, "binary", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        encoder = ChunkedEncoder(self.encode_chunks)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return to_struct_array(ids=ids, decoded=self.decode_batch(ids))

        return arrow_batch_column(
            encode_and_decode, _ROUND_TRIP_SCHEMA, text, slice_bytes=encoder.SLICE_BYTES
        )

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk of UTF-8 text as token ids."""
        starts = range(0, len(chunks), _CHUNKS_PER_BATCH)
        batches = (
            self._encode(chunks.slice(start, _CHUNKS_PER_BATCH).to_pylist())
            for start in starts
        )
        return pa.array(list(chain.from_iterable(batches)), pa.large_binary())

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        tokens = self._table.take(data.view(ID_TYPE))
        if tokens.null_count:
            raise IndexError("An id is not in the vocabulary.")
        decoded, token_offsets = flatten_bytes(tokens)
        return split_bytes(decoded, token_offsets[offsets // ID_TYPE.itemsize])

    def _encode(self, chunks: list[bytes]) -> list[bytes]:
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        matches = [
            pretokenize(chunk.decode(errors="surrogateescape")) for chunk in chunks
        ]
        pretokens = [
            match.encode(errors="surrogateescape") for match in chain(*matches)
        ]
        candidate_ids = self._id_in_slot[self._hash.slots(pretokens)].tolist()
        encoded = (
            (
                token_id.to_bytes(4, "little")
                if self._spellings[token_id] == pretoken
                else self._merge(pretoken)
            )
            for pretoken, token_id in zip(pretokens, candidate_ids)
        )
        return [
            b"".join(islice(encoded, len(chunk_matches))) for chunk_matches in matches
        ]

    def _merge(self, pretoken: bytes) -> bytes:
        """Apply BPE merges to a pre-token in rank order, breaking ties by leftmost position."""
        merges = self._merged
        byte_ids = self._byte_ids
        size = len(pretoken)
        ids = [byte_ids[value] for value in pretoken]
        heap = [
            rank * size + pos
            for pos in range(size - 1)
            if (rank := merges[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapify(heap)
        ids.append(_TOMBSTONE)
        prev_pos = [*range(-1, size + 1)]
        next_pos = prev_pos[2:]
        while heap:
            rank, pos = divmod(heappop(heap), size)
            successor = next_pos[pos]
            if merges[ids[pos]].get(ids[successor]) != rank:
                continue
            ids[pos], ids[successor] = rank, _TOMBSTONE
            left, right = prev_pos[pos], next_pos[successor]
            next_pos[pos], prev_pos[right] = right, pos
            if (right_rank := merges[rank].get(ids[right])) is not None:
                heappush(heap, right_rank * size + pos)
            if (left_rank := merges[ids[left]].get(rank)) is not None:
                heappush(heap, left_rank * size + left)
        merged_ids = [token_id for token_id in ids if token_id != _TOMBSTONE]
        return struct.pack(f"<{len(merged_ids)}I", *merged_ids)
