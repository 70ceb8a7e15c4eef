import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.piecewise_hash import (
    fingerprint,
    fingerprint_batch,
    fingerprint_similarity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, random_words


def random_text(seed, length):
    return " ".join(random_words(seed, length // 4))[:length]


def compute_similarities(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    rows = fingerprints_df.select(
        fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a")
    ).collect()
    assert all(a_to_b == b_to_a for a_to_b, b_to_a in rows)
    return [row[0] for row in rows]


def test_fingerprint_is_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, *(random_text(n, 7 * n * n) for n in range(40))]
    unbatched = [fingerprint_batch(pa.array([text], pa.string()))[0] for text in texts]
    assert list(fingerprint_batch(pa.array(texts))) == unbatched
    assert unbatched[0] == unbatched[1]


@pytest.mark.parametrize("period", [1, 2, 13, 200, 3000, 400_000])
def test_signatures_have_bounded_length_and_cover_last_byte(period):
    text = random_text(period, period + 4)[:period] * (400_000 // period)
    fingerprints = fingerprint_batch(
        pa.array([text + suffix for suffix in "abc"])
    ).to_pylist()
    assert all(len(value) < 800 for value in fingerprints)
    assert len({value.split(":")[1] for value in fingerprints}) > 1


@pytest.mark.parametrize("period", [13, 45, 200])
def test_repetitive_text_chunk_count_is_within_bounds(period):
    texts = [
        random_text(seed, period + 4)[:period] * (14_000 // period)
        for seed in range(12)
    ]
    fingerprints = fingerprint_batch(pa.array(texts)).to_pylist()
    assert all(32 <= len(value.split(":")[1]) <= 512 for value in fingerprints)


def test_repetitive_text_is_similar_to_edited_copy(spark):
    texts = [random_text(seed, 45) * 300 for seed in range(12)]
    edited = [text[:5000] + "an edit" + text[5000:] for text in texts]
    assert all(
        0.8 < value < 1
        for value in compute_similarities(spark, list(zip(texts, edited)))
    )


def test_similarity_approximates_overlap_ratio(spark):
    text = random_text(0, 30_000)
    other = random_text(1, 30_000)
    variants = [
        text[:prefix_len] + other[prefix_len:]
        for prefix_len in (30_000, 27_000, 15_000, 6000, 0)
    ]
    similarities = compute_similarities(
        spark, [(text, v) for v in variants] + [(text, "A new start. " + text)]
    )
    assert similarities == pytest.approx([1, 0.9, 0.5, 0.2, 0, 0.95], abs=0.12)
    assert similarities[0] == 1 > similarities[-1] and similarities[4] == 0


def test_only_adjacent_block_sizes_are_compared(spark):
    text = random_text(2, 40_000)
    adjacent_score, distant_score = compute_similarities(
        spark, [(text[:8000], text[:8400]), (text[:8000], text)]
    )
    assert adjacent_score > 0.8 and distant_score == 0


def test_edge_case_texts_and_empty_table(spark):
    assert set(
        compute_similarities(spark, [(text, text) for text in EDGE_CASE_TEXTS])
    ) == {1}
    assert set(
        compute_similarities(spark, list(zip(EDGE_CASE_TEXTS[1:], EDGE_CASE_TEXTS[2:])))
    ) == {0}
    null_fingerprint = F.lit(None).cast("string")
    assert (
        spark.range(1)
        .select(fingerprint_similarity(null_fingerprint, F.lit("4:::0")))
        .first()[0]
        is None
    )
    assert make_docs_df(spark, []).select(fingerprint("text")).collect() == []
