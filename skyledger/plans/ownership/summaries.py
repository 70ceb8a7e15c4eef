"""Traffic statistics computed from summaries whose size is independent of traffic volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import day_of

# 2^14 registers: at most 16 KB per day and a standard error under 1%.
SKETCH_PRECISION = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2000


def daily_sketches(positions: DataFrame) -> DataFrame:
    """Return each day's position count and a HyperLogLog ``sketch`` of its aircraft."""
    # Hash the ids first: the sketch ignores empty strings, which count as valid hex ids here.
    sketch = F.hll_sketch_agg(F.xxhash64("aircraft_hex"), SKETCH_PRECISION)
    return (
        positions.dropna(subset=["record_ts", "aircraft_hex"])
        .groupBy(day_of(F.col("record_ts")).alias("day"))
        .agg(F.count("*").alias("position_count"), sketch.alias("sketch"))
    )


def aircraft_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per day, month and year using only ``daily_sketches`` output."""
    periods = sketches.withColumns(
        {grain: F.trunc("day", grain) for grain in ("month", "year")}
    )
    return (
        periods.unpivot(["position_count", "sketch"], None, "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("position_count").alias("position_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft_estimate"),
        )
    )


def speed_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 airborne ground speed per model from enriched rows."""
    percentiles = (50, 90, 99)
    speeds = F.percentile_approx(
        "aircraft_gs", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        flights.filter((F.col("air_ground") == "A") & F.col("aircraft_gs").isNotNull())
        .groupBy("mfr", "model")
        .agg(
            F.count("*").alias("row_count"),
            *(
                speeds[i].alias(f"gs_p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def heavy_hitter_ids(positions: DataFrame, min_share: float) -> DataFrame:
    """Return the hex ids with at least ``min_share`` of their ``feed``'s identified positions.

    The counts are exact. Each task shuffles one partial count per id, which costs no more than a
    frequency sketch given the low cardinality of aircraft ids.
    """
    counts = (
        positions.filter(F.col("aircraft_hex").isNotNull())
        .groupBy("feed", "aircraft_hex")
        .agg(F.count("*").alias("count_estimate"))
    )
    totals = counts.groupBy("feed").agg(F.sum("count_estimate").alias("feed_total"))
    share = F.col("count_estimate") / F.col("feed_total")
    # The totals have one row per feed, so they are small enough to broadcast.
    return counts.join(F.broadcast(totals), "feed").filter(share >= min_share)
