"""Recompression of word sequences (Jez, 2015), restricted to a bounded context.

Each round replaces runs of one symbol, or pairs of a "left" and a "right" symbol, with new symbols.
A symbol is identified by a hash of its parts, and that hash also determines its side, so all tasks
in a cluster produce the same symbols without sharing a dictionary.

In each round only symbols of up to ``limit`` words may merge (Kociumaka, Radoszewski, Rytter and
Walen, 2024). Whether a symbol boundary survives a round then depends on only ``limit`` more words
on either side. All copies of a passage are therefore parsed identically, except within the sum of
the limits from its ends. As a result, a window's *anchor*, the highest-priority symbol whose
context fits inside the window, depends only on the words in that window.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from skyledger.llm.batches import TokenizedTexts, concat_ranges, splitmix64_mix

# Each round's merge type and the maximum length, in words, of a symbol eligible to merge.
ROUNDS = (
    ("runs", 1),
    ("pairs", 1),
    ("runs", 2),
    ("pairs", 2),
    ("pairs", 3),
    ("pairs", 4),
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# An anchor priority is packed into one sortable integer: level, hash prefix, then position.
_LEVEL_SHIFT, _POSITION_BITS = 60, 32


@dataclass
class SymbolSequence:
    """A batch of texts concatenated into one symbol sequence.

    ``names`` holds the symbol hashes, and ``opens`` flags the first symbol of each text.
    """

    names: np.ndarray
    starts: np.ndarray
    opens: np.ndarray
    word_count: int

    def merge_runs(self, limit: int) -> np.ndarray:
        """Replace each run with a hash of its symbol and length. Return the new symbol indices."""
        group_starts, sizes = self._groups(
            self._may_merge(limit) & (self.names[:-1] == self.names[1:])
        )
        merged_indices = np.flatnonzero(sizes > 1)
        return self._replace(
            group_starts, merged_indices, sizes[merged_indices].astype(np.uint64)
        )

    def merge_pairs(self, limit: int, coin: int) -> np.ndarray:
        """Merge adjacent left-right pairs. Bit ``coin`` of a symbol's hash determines its side."""
        is_left = (self.names & np.uint64(1 << coin)) != 0
        group_starts, sizes = self._groups(
            self._may_merge(limit) & is_left[:-1] & ~is_left[1:]
        )
        merged_indices = np.flatnonzero(sizes > 1)
        return self._replace(
            group_starts, merged_indices, self.names[group_starts[merged_indices] + 1]
        )

    def _may_merge(self, limit: int) -> np.ndarray:
        within_limit = np.diff(self.starts, append=self.word_count) <= limit
        return within_limit[:-1] & within_limit[1:] & ~self.opens[1:]

    def _groups(self, merges_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        group_starts = np.flatnonzero(np.append(True, ~merges_with_next))
        return group_starts, np.diff(group_starts, append=len(self.names))

    def _replace(
        self,
        group_starts: np.ndarray,
        merged_indices: np.ndarray,
        hash_operands: np.ndarray,
    ) -> np.ndarray:
        self.names, self.starts = self.names[group_starts], self.starts[group_starts]
        self.opens = self.opens[group_starts]
        self.names[merged_indices] = splitmix64_mix(
            self.names[merged_indices] * _HASH_MULTIPLIER + hash_operands
        )
        return merged_indices


def word_symbols(words: TokenizedTexts) -> np.ndarray:
    """Return the level-0 symbols: a 64-bit hash of each word."""
    hashes = map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist())
    return np.fromiter(hashes, np.uint64, len(words.distinct))[words.codes]


def span_digests(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 128-bit digest, as two longs, for each word span ``[start, end)``."""
    data = word_hashes.tobytes()
    digest = xxhash.xxh3_128_digest
    spans = zip((8 * starts).tolist(), (8 * ends).tolist())
    return np.frombuffer(
        b"".join([digest(data[a:b]) for a, b in spans]), "<i8"
    ).reshape(-1, 2)


def group_windows_by_anchor(
    words: TokenizedTexts, window: int
) -> dict[str, np.ndarray]:
    """Group the consecutive windows of each text that share an anchor.

    Each group has a ``text`` index, the ``start`` of its first window and a count of ``windows``.
    ``anchor`` hashes the symbol together with the context it depends on, so identical windows
    always have the same anchor. ``wording`` is a digest of all words that the group covers.
    """
    window_counts = np.maximum(words.counts - window + 1, 0)
    window_starts = concat_ranges(words.offsets[:-1], window_counts)
    if len(window_starts) == 0:
        return dict.fromkeys(
            ("text", "start", "windows", "anchor", "wording"), window_starts
        )
    word_hashes = word_symbols(words)
    priorities, contexts = _select_anchors(word_hashes, words.offsets, window)
    priorities = priorities[window_starts]
    group_offsets = np.flatnonzero(
        np.append(
            True, (np.diff(window_starts) > 1) | (priorities[1:] != priorities[:-1])
        )
    )
    group_offsets = np.union1d(
        group_offsets,
        np.searchsorted(window_starts, words.offsets[:-1][window_counts > 0]),
    )
    starts = window_starts[group_offsets]
    counts = np.diff(group_offsets, append=len(window_starts))
    priorities = priorities[group_offsets]

    anchors = priorities >> _POSITION_BITS
    merged_indices = np.flatnonzero(priorities >> _LEVEL_SHIFT)
    position = (
        priorities[merged_indices] & np.uint64((1 << _POSITION_BITS) - 1)
    ).astype(np.int64)
    before, after = contexts[priorities[merged_indices] >> _LEVEL_SHIFT].T
    anchors[merged_indices] ^= span_digests(
        word_hashes, position - before, position + after
    )[:, 0].view(np.uint64)
    text_indices = np.searchsorted(words.offsets, starts, "right") - 1
    return {
        "text": text_indices,
        "start": starts - words.offsets[text_indices],
        "windows": counts,
        "anchor": anchors.view(np.int64),
        "wording": span_digests(word_hashes, starts, starts + counts + window - 1)[
            :, 0
        ],
    }


def _select_anchors(
    word_hashes: np.ndarray, text_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest anchor priority in each window and each level's context size in words."""
    is_text_start = np.zeros(len(word_hashes) + 1, bool)
    is_text_start[text_offsets] = True
    symbols = SymbolSequence(
        word_hashes, np.arange(len(word_hashes)), is_text_start[:-1], len(word_hashes)
    )
    best = _sliding_max(_anchor_priorities(0, word_hashes), window)
    contexts = np.zeros((len(ROUNDS) + 1, 2), np.int64)
    margin = 0
    for level, (kind, limit) in enumerate(ROUNDS, 1):
        if kind == "runs":
            symbols.merge_runs(limit)
        elif (num_positions := window - 2 * (margin + limit) + 1) > 0:
            merged_indices = symbols.merge_pairs(limit, coin=level)
            starts = symbols.starts[merged_indices]
            priorities = np.zeros(len(word_hashes), np.uint64)
            priorities[starts] = _anchor_priorities(
                level, symbols.names[merged_indices]
            ) | starts.astype(np.uint64)
            np.maximum(
                best,
                _sliding_max(priorities[margin:], num_positions)[: len(best)],
                out=best,
            )
            contexts[level] = margin, margin + 2 * limit
        margin += limit
    return best, contexts


def _anchor_priorities(level: int, hashes: np.ndarray) -> np.ndarray:
    hash_prefix = hashes >> (64 - _LEVEL_SHIFT + _POSITION_BITS) << _POSITION_BITS
    return hash_prefix | np.uint64(level << _LEVEL_SHIFT)


def _sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.maximum(values[:-step], values[step:])
        covered = covered + step
    return values
