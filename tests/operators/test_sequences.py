import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from skyledger.operators.order_statistics import (
    exact_medians,
    sorted_histogram,
    with_rank,
)
from skyledger.operators.sequences import consecutive_pairs, merge_runs, running_total
from tests.builders import timestamp_at, collect_row_counts, make_df


@pytest.mark.parametrize("block_seconds", [1, 40, 100_000])
def test_consecutive_pairs_are_independent_of_block_width(spark, block_seconds):
    rng = random.Random(2)
    sizes = {"hot": 400, "sparse": 6, "single": 1}
    rows = sorted(
        (key, timestamp_at(quarter_seconds / 4), rng.randrange(3))
        for key, size in sizes.items()
        for quarter_seconds in rng.sample(range(8000), size)
    )
    expected = [
        (b[0], a[1], b[1]) for a, b in pairwise(rows) if a[0] == b[0] and a[2] < b[2]
    ]

    pairs = consecutive_pairs(
        make_df(spark, rows, "key string, time timestamp_ntz, value int"),
        "key",
        "time",
        ["value"],
        keep=F.col("previous.value") < F.col("value"),
        block=timedelta(seconds=block_seconds),
    )
    assert collect_row_counts(
        pairs, "key", F.col("previous.time").alias("before"), "time"
    ) == Counter(expected)


def test_merged_runs_extend_to_latest_interval_end(spark):
    intervals = [(0, 100), (5, 6), (5, 6), (50, 60), (110, 110), (120.000001, 130)]
    schema = "k string, a timestamp_ntz, b timestamp_ntz"
    df = make_df(
        spark, [("k", timestamp_at(a), timestamp_at(b)) for a, b in intervals], schema
    )
    runs = merge_runs(df, ["k"], "a", "b", timedelta(seconds=10), [F.count("*")])
    assert collect_row_counts(runs) == {
        ("k", timestamp_at(0), timestamp_at(110), 5): 1,
        ("k", timestamp_at(120.000001), timestamp_at(130), 1): 1,
    }


def test_running_total_accumulates_across_blocks(spark):
    amounts = [random.Random(n).randint(-5, 9) for n in range(200)]
    rows = [("k", n // 17, n, amount) for n, amount in enumerate(amounts)] + [
        ("other", 3, 60, 1)
    ]
    result = running_total(
        make_df(spark, rows, "key string, block int, n int, amount bigint"),
        ["key"],
        "block",
        "n",
        "amount",
    )
    expected = [(n, total, sum(amounts)) for n, total in enumerate(accumulate(amounts))]
    assert collect_row_counts(result, "n", "running_total", "grand_total") == Counter(
        [*expected, (60, 1, 1)]
    )


def test_medians_are_exact_for_key_spanning_many_partitions(spark, spread_out):
    rng = random.Random(3)
    groups = {0: [rng.randrange(-(2**62), 2**62) for _ in range(3000)]}
    groups |= {size: [rng.randrange(4) for _ in range(size)] for size in range(1, 30)}
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram = sorted_histogram(
        make_df(spark, rows, "key int, value bigint"), "key", "value"
    )

    assert len(collect_row_counts(histogram.filter("key = 0"), "slice")) >= 7
    assert collect_row_counts(exact_medians(histogram, "key", "value")) == Counter(
        (
            key,
            len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for key, values in groups.items()
    )


def test_rank_counts_higher_values_across_partitions(spark, spread_out):
    rows = [(n % 7 // 5, random.Random(n).randrange(80)) for n in range(400)]
    ranked = with_rank(
        make_df(spark, rows, "key int, value int"), "key", "value", "rank"
    )
    assert collect_row_counts(ranked) == Counter(
        (key, value, 1 + sum(k == key and v > value for k, v in rows))
        for key, value in rows
    )
