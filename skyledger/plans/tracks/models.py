"""Models trained on tracks to impute missing feed values and cluster flights."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import day_of, timestamp_literal, seconds_between
from skyledger.operators.joins import skew_aware_join
from skyledger.plans.feeds.layout import FEEDS
from skyledger.session import materialize

SEED = 20201201


def classify_air_ground(points: DataFrame, test_from: date) -> DataFrame:
    """Predict ``A`` or ``G`` for every point that has a ground speed and a geometric altitude.

    A decision tree is used because ground elevation differs between receivers. It is trained on
    labelled points before ``test_from``; later ones are held out as the test set.
    """
    label = F.when(F.col("air_ground").isin("A", "G"), F.col("air_ground"))
    data_split = (
        F.when(label.isNull(), "unlabeled")
        .when(F.col("record_ts") < timestamp_literal(test_from), "train")
        .otherwise("test")
    )
    features = [F.col("aircraft_gs"), F.col("aircraft_alt_geom")]
    features += [F.col("feed") == feed.name for feed in FEEDS]
    examples = materialize(
        points.dropna(subset=["aircraft_gs", "aircraft_alt_geom"]).select(
            "aircraft_hex",
            "record_ts",
            data_split.alias("data_split"),
            label.alias("label"),
            F.array(*(feature.cast("double") for feature in features)).alias("inputs"),
        )
    )
    return _with_predicted_state(examples).select(
        *examples.drop("inputs").columns, "predicted"
    )


def impute_altitudes(points: DataFrame) -> DataFrame:
    """Impute missing geometric altitudes from barometric ones by linear regression.

    One regression is fitted per feed and day, since the difference depends on air pressure. The
    fit uses aggregate functions, so each task computes partial aggregates for its own partition.
    """
    baro = F.col("aircraft_alt_baro")
    geom = F.col("aircraft_alt_geom")
    airborne = materialize(
        points.filter((F.col("air_ground") == "A") & baro.isNotNull()).select(
            "aircraft_hex", "record_ts", "feed", baro, geom
        )
    ).withColumn("day", day_of(F.col("record_ts")))
    coefficients = (
        airborne.filter(geom.isNotNull())
        .groupBy("feed", "day")
        .agg(
            F.count("*").alias("training_points"),
            F.when(F.min(baro) < F.max(baro), F.regr_slope(geom, baro)).alias("slope"),
            F.regr_intercept(geom, baro).alias("intercept"),
        )
    )
    return skew_aware_join(
        airborne.filter(geom.isNull()), coefficients, ["feed", "day"], "left"
    ).select(
        "aircraft_hex",
        "record_ts",
        "feed",
        baro,
        F.coalesce("training_points", F.lit(0)).alias("training_points"),
        (F.col("intercept") + F.col("slope") * baro).alias("estimated_alt_geom"),
    )


def cluster_profiles(legs: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster flights with k-means on standardised duration, maximum altitude and maximum speed."""
    features = ("duration_seconds", "max_alt_baro", "max_gs")
    flights = materialize(
        legs.withColumn(
            "duration_seconds", seconds_between(F.col("start_ts"), F.col("end_ts"))
        )
        .select("aircraft_hex", "start_ts", *features)
        .dropna()
    )
    feature_stats = flights.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return flights.withColumn("cluster", F.lit(0).cast("long"))

    z_scores = [_z_score(name, *stats) for name, stats in zip(features, feature_stats)]
    standardised = flights.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(k=num_clusters, maxIter=100, tol=1e-3, seed=SEED).fit(standardised)
    return model.transform(standardised).select(
        *flights.columns, F.col("prediction").cast("long").alias("cluster")
    )


def _with_predicted_state(examples: DataFrame) -> DataFrame:
    train = examples.filter(F.col("data_split") == "train")
    is_ground = F.col("label") == "G"
    ground_count, air_count = train.agg(
        F.count_if(is_ground), F.count_if(~is_ground)
    ).first()
    if not (ground_count and air_count):
        return examples.withColumn("predicted", F.lit("G" if ground_count else "A"))

    # Collapse duplicate examples into one weighted row, and balance the two class weights.
    weighted = (
        train.groupBy("inputs", "label")
        .count()
        .select(
            array_to_vector(F.col("inputs")).alias("features"),
            is_ground.cast("double").alias("is_ground"),
            (
                F.col("count")
                * F.when(is_ground, air_count / ground_count).otherwise(1.0)
            ).alias("weight"),
        )
    )
    tree = DecisionTreeClassifier(
        labelCol="is_ground", weightCol="weight", maxDepth=5, maxBins=256, seed=SEED
    )
    model = tree.fit(weighted).setProbabilityCol("").setRawPredictionCol("")
    scored = model.transform(
        examples.withColumn("features", array_to_vector(F.col("inputs")))
    )
    return scored.withColumn(
        "predicted", F.when(F.col("prediction") == 1, "G").otherwise("A")
    )


def _z_score(name: str, mean: float, stddev: float) -> Column:
    return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
