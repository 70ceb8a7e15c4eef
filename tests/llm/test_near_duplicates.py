import random
from itertools import combinations

import pytest

from skyledger.llm import queries
from skyledger.llm.near_duplicates import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from tests.comparison import data_dir
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_input_table,
    random_words,
    split_words,
    with_clashing_columns,
)
from tests.llm.plain import reference_simhash, reference_connected_components


def brute_force_near_duplicates(rows):
    fingerprints = {}
    for doc_id, text in rows:
        words = split_words((text or "").encode().lower().decode())
        shingle_starts = range(max(len(words) - 2, 1) if words else 0)
        fingerprints[doc_id] = reference_simhash(
            [" ".join(words[n : n + 3]) for n in shingle_starts]
        )
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return {
        n: (fingerprints[n], root)
        for n, root in reference_connected_components(fingerprints, edges).items()
    }


def test_groups_match_brute_force_for_cumulative_edits(spark):
    words = random_words(0, 1200)
    texts = [*EDGE_CASE_TEXTS, "TWO \n words", "école"]
    for index in range(0, 1200, 30):
        words[index] = "edited"
        texts.append(" ".join(words))
    rows = [(90 - n, text) for n, text in enumerate(texts)]
    result = near_duplicate_groups(
        with_clashing_columns(make_docs_df(spark, rows))
    ).collect()
    assert {
        r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in result
    } == brute_force_near_duplicates(rows)
    assert (
        len({r.component_id for r in result}) < len({r.fingerprint for r in result}) - 5
    )


@pytest.mark.parametrize(
    "distance, tables, crowded_from",
    [(0, 2, None), (2, 2, None), (2, 2, 3), (5, 3, None)],
)
def test_hamming_links_returns_exactly_the_pairs_within_distance(
    spark, distance, tables, crowded_from
):
    rng, fingerprints = random.Random(2), set()
    for _ in range(20):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= 1 << rng.choice([0, 31, 32, 63, rng.randrange(64)])
            fingerprints.add(value - (value >> 63 << 64))
    pairs = combinations(sorted(fingerprints), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = hamming_links(fingerprints_df, distance, tables, crowded_from).collect()
    assert {tuple(sorted(edge)) for edge in edges} == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b c"),
        (2, "A B C"),
        (2, "A B C"),
        (7, None),
        (8, ""),
        (None, "a b c"),
        (9, "z"),
    ]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(make_docs_df(spark, rows))
    ).orderBy("doc_id")
    expected = [(None, "a b c"), (2, "A B C"), (7, None), (9, "z")]
    assert deduplicated.collect() == [(*row, *CLASHING_NAMES) for row in expected]


def test_empty_table(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    rows = [
        (r["doc_id"], r["text"])
        for r in read_input_table("documents", "sf0.001").to_pylist()
    ]
    expected = [
        (n, f"{value:016x}", root)
        for n, (value, root) in brute_force_near_duplicates(rows).items()
    ]
    result = queries.near_duplicate_components(spark, data_dir("sf0.001")).collect()
    assert sorted(result) == sorted(expected)
