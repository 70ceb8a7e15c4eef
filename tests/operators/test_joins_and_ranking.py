import random
from collections import Counter
from datetime import date, timedelta

from pyspark.sql import functions as F

from skyledger.operators.joins import as_of_join, broadcast_if_small, skew_aware_join
from skyledger.operators.ranking import first_per_key
from tests.builders import collect_row_counts, get_executed_plan, make_df


def test_skewed_key_is_split_when_joined_to_its_aggregate(spark, set_conf, spread_out):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    set_conf("spark.sql.shuffle.partitions", "32")
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    df = spark.range(90_000).select(key.alias("key"), F.xxhash64("id").alias("load"))
    joined = skew_aware_join(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined)


def test_lookup_is_broadcast_only_within_size_threshold(spark, spread_out):
    df = spark.range(1000)
    lookup = spark.range(100).withColumn(
        "text", F.repeat(F.col("id").cast("string"), 500)
    )
    assert "Broadcast" in get_executed_plan(
        df.join(broadcast_if_small(lookup, 200_000), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(broadcast_if_small(lookup, 50_000), "id")
    )


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 2)
    result = first_per_key(df, ["key"], [F.desc("id")])
    assert collect_row_counts(result) == {(999, 1): 1, (998, 0): 1}
    assert "row_number(), 1, Partial" in get_executed_plan(result)


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(1)
    key_dates = [
        (key, date(2021, 1, 1) + timedelta(n)) for key in "abc" for n in range(20)
    ]
    left_rows = rng.sample(key_dates, 40) + [("unknown", date(2021, 1, 5))]
    history = [
        (*key_date, rng.choice(["x", "y", None]))
        for key_date in rng.sample(key_dates, 12)
    ]

    def lookup_as_of(key, day):
        candidates = [row[1:] for row in history if row[0] == key and row[1] <= day]
        return max(candidates, default=(None, None))

    result = as_of_join(
        make_df(spark, left_rows, "key string, day date"),
        make_df(
            spark,
            [*history, ("a", None, "undated")],
            "key string, since date, value string",
        ),
        ["key"],
        "day",
        "since",
    )
    assert collect_row_counts(result) == Counter(
        (*row, *lookup_as_of(*row)) for row in left_rows
    )
