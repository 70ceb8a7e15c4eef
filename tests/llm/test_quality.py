import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    isotonic_curve,
    filter_by_quality,
)
from skyledger.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.comparison import data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_input_table,
    random_words,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_text_statistics_match_expected_values_regardless_of_batching():
    text = "Go go go go! 42"
    batch_stats = text_statistics(pa.array([*EDGE_CASE_TEXTS, text, "42 after"]))
    stats = dict(zip(STATISTIC_NAMES, batch_stats[-2]))
    assert stats["share_digits"] == 2 / 15 and stats["share_upper_case"] == 1 / 15
    assert stats["share_immediate_repeats"] == stats["share_commonest_word"] == 1 / 5
    assert (
        stats["share_distinct_words"] == 4 / 5
        and stats["share_distinct_word_pairs"] == 1
    )
    assert stats["share_words_ending_without_letter"] == 2 / 5
    for row, edge_case in zip(batch_stats, EDGE_CASE_TEXTS):
        assert row == pytest.approx(
            text_statistics(pa.array([edge_case], pa.string()))[0]
        )


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 4))
    feature_map = FourierFeatures(
        np.zeros(4), np.ones(4), rng.normal(size=(4, 5000)) / 2
    )
    features = feature_map(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_curve_pools_violators():
    counts = np.array([2, 1, 0, 3, 1])
    scores = np.array([0.0, 1, 0, 9, 4])
    knots, probabilities = isotonic_curve(counts, scores, np.array([0, 1, 0, 1, 1]))
    assert (knots.tolist(), probabilities.tolist()) == ([0, 2.5, 4], [0, 0.5, 1])


def test_weights_match_closed_form_ridge_and_low_quality_docs_are_dropped(spark):
    texts = [
        (" $$$ " if n % 4 == 0 else " ").join(random_words(n, 20 + n))
        for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(60)]
    docs = with_clashing_columns(make_docs_df(spark, list(enumerate(texts))))
    model = fit_quality_model(
        docs, make_labels_df(spark, [*labels, labels[0], (61, None), (None, 1)])
    )
    features = model.features(text_statistics(pa.array(texts[:60])))
    gram = features.T @ features + 0.1 * np.eye(features.shape[1])
    expected_weights = np.linalg.solve(
        gram, features.T @ [label for _, label in labels]
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-8)
    filtered = filter_by_quality(docs, model)
    assert filtered.columns == docs.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [
        n for n in range(80) if n % 4
    ]


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(0, 1), (3, 1)], 1.0), ([(4, 0)], 0.0)]
)
def test_edge_case_scores_are_constant_with_single_class_or_no_labels(
    spark, labels, expected
):
    docs = make_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")])
    model = fit_quality_model(docs, make_labels_df(spark, labels))
    assert docs.select(model.score()).collect() == [(expected,)] * (
        len(EDGE_CASE_TEXTS) + 2
    )


def test_empty_table(spark):
    docs = make_docs_df(spark, [])
    assert filter_by_quality(
        docs, fit_quality_model(docs, make_labels_df(spark, [(1, 1)]))
    ).isEmpty()


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark):
    scores = queries.quality_scores(spark, data_dir("sf0.1")).toArrow()
    assert len(scores) == len(read_input_table("documents", "sf0.1"))
    rows = scores.join(
        read_input_table("labels", "sf0.1"), "doc_id", join_type="inner"
    ).to_pandas()
    rows = rows[rows.held_out]
    assert (rows.predicted == rows.quality).groupby(rows.quality).mean().min() > 0.95
    assert ((rows.score - rows.quality) ** 2).mean() < 0.01
