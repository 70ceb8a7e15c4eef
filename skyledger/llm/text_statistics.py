"""Document-level statistics for quality filtering in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import TokenizedTexts, run_starts, segment_sums

# Characters are classified by their first UTF-8 byte. Continuation bytes belong to no class.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0xC0, 0x100)),
    "digits": string.digits.encode(),
    "stops": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "spaces": b" \t",
    "line_ends": b"\n\v\f\r",
    "controls": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
}
_LETTER_CLASSES = 3

STATISTIC_NAMES = (
    *(f"share_{name}" for name in _CHARACTER_CLASSES),
    "log_words",
    "log_mean_word_length",
    "word_length_variation",
    "share_short_words",
    "share_words_starting_without_letter",
    "share_words_ending_without_letter",
    "share_immediate_repeats",
    "share_distinct_words",
    "share_commonest_word",
    "share_distinct_word_pairs",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text in ``STATISTIC_NAMES`` order, all zeros for an empty or null text."""
    words = TokenizedTexts(texts)
    byte_to_class = np.full(256, len(_CHARACTER_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    classes = byte_to_class[words.data]
    num_classes = len(_CHARACTER_CLASSES) + 1
    row_offsets = np.repeat(
        np.arange(len(texts)) * num_classes, np.diff(words.byte_offsets)
    )
    char_counts = np.bincount(row_offsets + classes, minlength=len(texts) * num_classes)
    char_counts = char_counts.reshape(-1, num_classes)[:, :-1]
    shares = char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    return np.column_stack(
        [
            shares,
            *_word_shape_statistics(words, classes),
            *_repetition_statistics(words),
        ]
    )


def _word_shape_statistics(
    words: TokenizedTexts, classes: np.ndarray
) -> list[np.ndarray]:
    def mean(values: np.ndarray) -> np.ndarray:
        return segment_sums(values, words.offsets) / np.maximum(words.counts, 1)

    lengths = words.ends - words.starts
    mean_length = mean(lengths)
    std_length = np.sqrt(np.maximum(mean(lengths**2) - mean_length**2, 0))
    return [
        np.log1p(words.counts),
        np.log1p(mean_length),
        std_length / np.maximum(mean_length, 1),
        mean(lengths <= 3),
        mean(classes[words.starts] >= _LETTER_CLASSES),
        mean(
            (classes[words.ends - 1] >= _LETTER_CLASSES)
            & (words.data[words.ends - 1] < 0x80)
        ),
    ]


def _repetition_statistics(words: TokenizedTexts) -> list[np.ndarray]:
    num_texts = len(words.counts)
    vocab_size = len(words.distinct) + 1
    text_indices = np.repeat(np.arange(num_texts), words.counts)
    # Give each distinct (text, word) a dense id so that a bigram fits in one small integer.
    terms, term_ids, term_counts = np.unique(
        text_indices * vocab_size + words.codes, return_inverse=True, return_counts=True
    )
    term_to_text = terms // vocab_size
    max_term_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_term_counts, term_to_text, term_counts)
    is_same_text = text_indices[1:] == text_indices[:-1]
    bigrams = np.sort((term_ids[:-1] * len(terms) + term_ids[1:])[is_same_text])
    bigram_to_text = term_to_text[bigrams[run_starts(bigrams)] // max(len(terms), 1)]
    counts = [
        np.bincount(
            text_indices[1:][term_ids[1:] == term_ids[:-1]], minlength=num_texts
        ),
        np.bincount(term_to_text, minlength=num_texts),
        np.maximum(max_term_counts - 1, 0),
        np.bincount(bigram_to_text, minlength=num_texts) + (words.counts > 0),
    ]
    return [count / np.maximum(words.counts, 1) for count in counts]
