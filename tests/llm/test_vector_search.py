import numpy as np
import pytest

from skyledger.llm import bit_slices, queries
from skyledger.llm.vector_search import build_index, quantize, search
from tests.comparison import assert_same_rows, data_dir
from tests.llm.corpus import read_input_table, run_reference_sql


def brute_force_top_k(rows, k):
    for query_id, query in dict(rows).items():
        scores = [
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in rows if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def run_search(spark, rows, k, **tile_options):
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return sorted(
        map(
            tuple,
            search(build_index(vectors, 70), vectors, k, **tile_options).collect(),
        )
    )


def test_bit_sliced_sums_match_numpy():
    values = np.random.default_rng(0).integers(0, 1000, (13, 2, 150), np.uint64)
    total = bit_slices.sum_bit_slices(bit_slices.to_slices(values))
    query_idx, row_idx = np.indices((2, 150)).reshape(2, -1)
    assert (
        bit_slices.read_values(total, query_idx, row_idx, np.int64)
        == values.sum(0).ravel()
    ).all()


@pytest.mark.parametrize("spread", [1, 40, 10**8])
def test_search_matches_brute_force_across_tiles(spark, spread):
    matrix = np.random.default_rng(spread).integers(-spread, spread + 1, (700, 5))
    matrix[::3] = matrix[0]
    rows = list(zip(range(-50, 650), matrix.tolist()))
    actual = run_search(spark, rows, 7, group_queries=200, lane_rows=250)
    assert actual == sorted(brute_force_top_k(rows, 7))


def test_ragged_zero_and_duplicate_vectors_with_fewer_rows_than_k(spark):
    rows = [
        (1, [3, -2, 5]),
        (2, []),
        (3, [0, 0]),
        (4, [-7]),
        (4, [-7]),
        (5, [2**60, 1]),
    ]
    assert run_search(spark, rows, 20) == sorted(brute_force_top_k(rows, 20))


def test_scores_saturate_on_int64_overflow(spark):
    actual = run_search(spark, [(1, [2**40]), (2, [2**41]), (3, [-(2**41)])], 2)
    assert actual[:2] == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]


def test_invalid_vectors_are_dropped(spark):
    invalid = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
        [-float("inf"), 0.0],
    ]
    rows = [(n, vector, "x") for n, vector in enumerate([[0.5, -0.01], *invalid])] + [
        (None, [1.0], "")
    ]
    schema = "vec_id long, embedding array<float>, vector string"
    vectors = quantize(spark.createDataFrame(rows, schema))
    assert vectors.collect() == [(0, [32, -1])]
    assert search(build_index(vectors), vectors, 3).isEmpty()


def test_empty_table(spark):
    assert run_search(spark, [], 3) == []


def test_query_matches_reference_sql(spark):
    expected = run_reference_sql(
        "nearest_vectors", embeddings=read_input_table("embeddings")
    )
    assert_same_rows(queries.nearest_vectors(spark, data_dir("sf0.01")), expected)
