import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.batches import TokenizedTexts
from skyledger.llm.recompression import group_windows_by_anchor
from skyledger.llm.repeated_passages import remove_repeated_passages
from tests.comparison import assert_same_rows, data_dir
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_input_table,
    random_words,
    split_words,
    run_reference_sql,
    with_clashing_columns,
)


def generate_repetitive_texts(rng, count, window):
    """Yield texts mixing random words, runs, periodic patterns and roughly window-sized repeats."""
    source = random_words(rng.random(), 4 * window) + rng.choices("ab", k=4 * window)
    source += random_words(1, 2) * window + ["z"] * 2 * window
    source += random_words(2, 3) * window + random_words(3, 7) * window
    for _ in range(count):
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(len(source))
            words += source[start:][
                : rng.choice([window - 1, window, window + 1, 3 * window])
            ]
            words += random_words(rng.random(), rng.choice([0, 1, 20]))
        yield " ".join(words)


def brute_force_remove_repeats(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words = split_words(text)
        windows = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        removed = {
            n + k for n, w in enumerate(windows) if w in seen for k in range(window)
        }
        seen.update(windows)
        yield doc_id, len(words), len(removed), [
            w for n, w in enumerate(words) if n not in removed
        ]


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(), st.sampled_from([1, 2, 4, 11, 12, 18, 25, 26, 50]))
def test_identical_windows_share_anchor_across_batches(seed, window):
    rng, anchors = random.Random(seed), {}
    texts = list(generate_repetitive_texts(rng, 24, window))
    for batch in (texts[:1], texts[1:9], texts[9:]):
        groups = pa.table(
            group_windows_by_anchor(TokenizedTexts(pa.array(batch)), window)
        ).to_pylist()
        words, covered = [text.split() for text in batch], []
        for row in groups:
            for start in range(row["start"], row["start"] + row["windows"]):
                covered.append((row["text"], start))
                ngram = tuple(words[row["text"]][start : start + window])
                assert anchors.setdefault(ngram, row["anchor"]) == row["anchor"]
        assert covered == [
            (n, s) for n, w in enumerate(words) for s in range(len(w) - window + 1)
        ]


def test_anchors_are_far_fewer_than_windows():
    groups = group_windows_by_anchor(
        TokenizedTexts(pa.array([" ".join(random_words(0, 20_000))])), 50
    )
    assert groups["windows"].mean() > 10


@pytest.mark.parametrize("window", [5, 50])
def test_passage_removal_matches_brute_force(spark, window):
    texts = [
        *generate_repetitive_texts(random.Random(window), 80, window),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [" ".join(random_words(9, 150_000)[n:]) for n in (0, 77)]
    rows = [(50 - n, text) for n, text in enumerate(texts)]
    result = remove_repeated_passages(make_docs_df(spark, rows), window).collect()
    actual = [
        (r.doc_id, r.cuts.n_words, r.cuts.n_removed, split_words(r.text))
        for r in result
    ]
    assert sorted(actual) == list(brute_force_remove_repeats(rows, window))


def test_handles_whitespace_extra_columns_and_duplicate_or_null_ids(spark):
    cases = [
        (1, "é b c é b c", "é b c é b c", []),
        (1, "é b c é b c", "é b c é b c", []),
        (
            2,
            " keep\n\né  b\tc and\nthis é b c\n",
            " keep\n\nand\nthis",
            [(1, 4), (6, 9)],
        ),
        (2, "same id but other words", "same id but other words", []),
        (3, None, None, []),
        (None, "é b c", "é b c", []),
    ]
    result = remove_repeated_passages(
        with_clashing_columns(make_docs_df(spark, cases)), 3
    ).collect()
    actual = [(*row[:-1], list(map(tuple, row.cuts.spans))) for row in result]
    expected = [
        (doc_id, text, *CLASHING_NAMES, spans) for doc_id, _, text, spans in cases
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    expected = run_reference_sql(
        "repeated_passage_report", documents=read_input_table("documents")
    )
    assert_same_rows(
        queries.repeated_passage_report(spark, data_dir("sf0.01")), expected
    )
