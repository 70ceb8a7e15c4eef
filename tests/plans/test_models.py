from collections import Counter
from datetime import date

import numpy as np
import pytest

from skyledger.plans.tracks import models, queries
from tests.builders import (
    POINTS_SCHEMA,
    timestamp_at,
    collect_row_counts,
    make_df,
    make_point,
    collect_rows,
)
from tests.comparison import data_dir

LEGS_SCHEMA = """
    aircraft_hex string, start_ts timestamp_ntz, end_ts timestamp_ntz, max_alt_baro bigint,
    max_gs bigint
"""


def test_classifier_has_high_recall_for_both_classes_on_test_split(spark):
    scored = queries.air_ground_classifier(spark, data_dir("sf0.01"))
    confusion_counts = collect_row_counts(scored, "data_split", "label", "predicted")
    assert {predicted for *_, predicted in confusion_counts} == {"A", "G"}
    for label, other_label in ("AG", "GA"):
        correct = confusion_counts["test", label, label]
        incorrect = confusion_counts["test", label, other_label]
        assert correct >= 100 and correct / (correct + incorrect) >= 0.9


@pytest.mark.parametrize(
    ("trained_on", "expected"), [("G", "G"), ("A", "A"), (None, "A")]
)
def test_labels_after_cutoff_are_excluded_from_training(spark, trained_on, expected):
    points = [
        make_point(
            "H", seconds, air_ground=state, aircraft_gs=seconds, aircraft_alt_geom=0
        )
        for seconds, state in [(0, trained_on), (10**6, "A"), (10**7, "G"), (1, "u")]
    ]
    scored = models.classify_air_ground(
        make_df(spark, points, POINTS_SCHEMA), date(2021, 3, 15)
    )
    assert collect_row_counts(scored, "predicted") == {(expected,): 4}


def test_imputation_requires_two_distinct_baro_altitudes_on_same_day(spark):
    altitudes_by_day = {
        0: [(1000, 1100), (2000, 2200)],
        1: [(1000, 1100), (1000, 1300)],
        2: [],
    }
    points = [
        make_point(
            "H",
            day * 86_400 + n,
            air_ground="A",
            aircraft_alt_baro=baro,
            aircraft_alt_geom=geom,
        )
        for day, training_pairs in altitudes_by_day.items()
        for n, (baro, geom) in enumerate([*training_pairs, (3000, None)])
    ]
    imputed = models.impute_altitudes(make_df(spark, points, POINTS_SCHEMA)).orderBy(
        "record_ts"
    )
    estimates = collect_rows(imputed, "training_points", "estimated_alt_geom")
    assert estimates == [(2, pytest.approx(3300)), (2, None), (0, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_clusters_are_compact_and_flights_are_assigned_to_nearest_centroid(
    spark, scale
):
    flights = queries.flight_profile_clusters(spark, data_dir(scale)).toPandas()
    features = flights[["duration_seconds", "max_alt_baro", "max_gs"]].to_numpy(float)
    z_scores = (features - features.mean(0)) / features.std(0)
    labels = flights.cluster.to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.array(
        [z_scores[labels == cluster_id].mean(0) for cluster_id in range(5)]
    )
    squared_distances = ((z_scores[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= (z_scores**2).sum() / 3
    )


@pytest.mark.parametrize("speeds", [[], [100], [100, 100, 200, 200, None]])
def test_clustering_handles_few_or_identical_flights(spark, speeds):
    legs = make_df(
        spark,
        [
            (f"H{n}", timestamp_at(0), timestamp_at(60), 5000, gs)
            for n, gs in enumerate(speeds)
        ],
        LEGS_SCHEMA,
    )
    clusters = collect_row_counts(models.cluster_profiles(legs, 5), "max_gs", "cluster")
    assert {gs: count for (gs, _), count in clusters.items()} == Counter(
        filter(None, speeds)
    )
