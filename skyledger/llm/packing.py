"""Pack tokenized documents into fixed-length training sequences with little padding.

A document is split only if it exceeds the sequence length. Documents are hashed into groups of a
few thousand, and each group is bin-packed independently using first-fit decreasing: Spark sorts the
pieces by length, and a tournament tree finds the first sequence with enough capacity for each.
Tasks stream the pieces and keep only the tree in memory.
"""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.batches import (
    concat_ranges,
    split_bytes,
    flatten_bytes,
    sizes_to_offsets,
    slice_by_bytes,
)
from skyledger.llm.chunked_encoding import (
    ID_TYPE,
    ChunkedEncoder,
    find_chunk_boundaries,
)

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_CHUNKS_PER_CALL = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    sequence_length: int = 2048,
    group_documents: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece with its position.

    A document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``.
    A piece covers ``length`` tokens from index ``start``, stored in ``ids`` as little-endian uint32.
    It is placed at ``offset`` in sequence ``sequence_id``. Pieces within a sequence are contiguous,
    but sequence ids may have gaps.

    A null or empty text encodes to just ``end_id``. Duplicate rows are packed separately, ids may
    be null and other columns are ignored. The result is independent of how ``docs`` is partitioned.
    """
    n_groups = docs.count() // group_documents + 1
    encode = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_and_split(batches):
        for batch in batches:
            for part in (
                batch[rows]
                for rows in slice_by_bytes(batch["text"], ChunkedEncoder.SLICE_BYTES)
            ):
                yield _split_into_pieces(
                    part, encode(part["text"]), end_id, sequence_length
                )

    def assign_sequences(batches):
        current_group, tree = None, None
        for batch in batches:
            positions = np.empty((len(batch), 2), np.int64)
            pieces = zip(batch["group"].to_pylist(), batch["length"].to_pylist())
            for row, (group, length) in enumerate(pieces):
                if group != current_group:
                    current_group = group
                    tree = TournamentTree(sequence_length)
                bin_index, offset = tree.first_fit(length)
                positions[row] = bin_index * n_groups + group, offset
            assigned = batch.drop_columns("group").append_column(
                "sequence_id", positions[:, 0]
            )
            yield assigned.append_column("offset", positions[:, 1])

    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(n_groups)).alias(
        "group"
    )
    with_group = docs.select(F.col("doc_id").cast("long"), "text", group)
    pieces = with_group.mapInArrow(
        tokenize_and_split, f"{_PIECE_SCHEMA}, group long"
    ).repartition("group")
    sorted_pieces = pieces.sortWithinPartitions(
        "group", F.desc("length"), "doc_id", "start", "ids"
    )
    return sorted_pieces.mapInArrow(
        assign_sequences, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and piece ``offsets``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = F.rpad(concatenated, sequence_length * ID_TYPE.itemsize, padding).alias(
        "ids"
    )
    return sequences.select(
        "sequence_id", padded, "n_tokens", F.expr("pieces.offset AS offsets")
    )


class TournamentTree:
    """Tracks each bin's remaining capacity. Internal nodes store the maximum of their subtree."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._bins = 1
        self._room = [0, capacity]

    def first_fit(self, size: int) -> tuple[int, int]:
        """Add an item to the first bin it fits in, and return the bin index and item offset."""
        if self._room[1] < size:
            self._double()
        remaining, node = self._room, 1
        while node < self._bins:
            node = 2 * node + (remaining[2 * node] < size)
        position = node - self._bins, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return position

    def _double(self) -> None:
        """Double the bin count, with the current tree on the left and empty bins on the right."""
        remaining, width = [0, self._capacity], 1
        while width <= self._bins:
            remaining += self._room[width : 2 * width] + [self._capacity] * width
            width *= 2
        self._room, self._bins = remaining, 2 * self._bins


class TextEncoder:
    """Encodes whole texts to ids using a ``tokenizers`` definition, without adding special tokens.

    Plain byte-level tokenizers encode each distinct word once. Others encode each text in full.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def __call__(self, texts: pa.Array) -> pa.Array:
        return (self._by_chunk or self._encode_each)(texts)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_chunk(self) -> ChunkedEncoder | None:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder()
        is_plain_byte_level = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                t.content.startswith("<") and t.content.isascii()
                for t in added.values()
            )
            and not any(
                t.lstrip or t.rstrip or {*t.content} & {*" .,"} for t in added.values()
            )
        )
        return ChunkedEncoder(self._encode_chunks) if is_plain_byte_level else None

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        def encode_text(text: bytes) -> bytes:
            batch = [text.decode(errors="replace")]
            (encoding,) = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            return np.array(encoding.ids, ID_TYPE).tobytes()

        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array([encode_text(text) for text in raw], pa.large_binary())

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode adjacent chunks in one call where the tokenizer would split them anyway.

        The resulting ids are mapped back to their chunks by byte offset.
        """
        data, offsets = flatten_bytes(chunks)
        can_merge = np.isin(offsets, find_chunk_boundaries(data, offsets[:0]))
        can_merge[::_CHUNKS_PER_CALL] = False
        ids = flatten_bytes(self._encode_each(split_bytes(data, offsets[~can_merge])))[
            0
        ]
        token_offsets = sizes_to_offsets(self._token_bytes[ids.view(ID_TYPE)])
        if token_offsets[-1] != len(data):
            return self._encode_each(chunks)
        return split_bytes(ids.view(ID_TYPE), np.searchsorted(token_offsets, offsets))


def _split_into_pieces(
    docs: pa.RecordBatch, encoded: pa.Array, end_id: int, max_length: int
) -> pa.RecordBatch:
    data, byte_offsets = flatten_bytes(encoded)
    offsets = byte_offsets // ID_TYPE.itemsize
    ids = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // max_length)
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
    length = np.minimum(doc_tokens[doc_indices] - start, max_length)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": split_bytes(ids, sizes_to_offsets(length)).cast(pa.binary()),
            "group": docs["group"].take(doc_indices),
        }
    )
