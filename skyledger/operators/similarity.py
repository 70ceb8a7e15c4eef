"""An exact edit-distance self-join that compares only texts that share a signature."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize


def similar_pairs(
    df: DataFrame,
    blocking_key: str,
    text_col: str,
    max_edits: int,
    compared_as: Callable[[str], Column] = F.col,
    hot_key_threshold: int = 100,
) -> DataFrame:
    """Find all pairs of distinct texts that share ``blocking_key`` and are within ``max_edits``.

    Returns the blocking key, ``text_a``, ``text_b`` (the greater) and ``edits``. ``compared_as``
    normalizes texts before comparison, for example with ``upper``.

    If a text is split into ``max_edits + 1`` segments, any match contains one of them unchanged at
    nearly the same position (Li et al., "Pass-Join", 2011). This is cheap, but a frequent segment
    such as a company suffix would pair every text containing it. Texts matching a segment shared
    by more than ``hot_key_threshold`` texts are therefore joined on their deletion neighbourhoods
    (up to ``max_edits`` characters deleted), which takes more signatures but pairs only
    near-duplicates. There are no false negatives.
    """
    distinct_texts = materialize(
        df.select(blocking_key, text_col).toDF("block", "text").dropna().distinct()
    )
    distinct_texts = distinct_texts.withColumn("form", compared_as("text"))
    segments = _explode_signatures(
        distinct_texts, [_piece(n, 0, 0, max_edits) for n in range(max_edits + 1)]
    )
    probes = _explode_signatures(distinct_texts, _pieces_of_shorter_texts(max_edits))
    hot_keys = materialize(
        segments.groupBy("signature")
        .count()
        .filter(F.col("count") > hot_key_threshold)
        .drop("count")
    )

    candidates = _join_on_signature(
        segments.join(hot_keys, "signature", "left_anti"), probes
    )
    if not hot_keys.isEmpty():
        hot_key_texts = (
            probes.join(hot_keys, "signature", "left_semi").drop("signature").distinct()
        )
        # Repartition first: each text explodes into hundreds of rows, so the input size misleads.
        repartitioned = hot_key_texts.repartition(
            df.sparkSession.sparkContext.defaultParallelism
        )
        variants = _deletion_signatures(repartitioned, max_edits)
        candidates = candidates.union(
            _join_on_signature(variants, variants).filter("text < other")
        )

    edit_distance = F.levenshtein(compared_as("text"), compared_as("other"), max_edits)
    scored_pairs = candidates.filter("text != other").select(
        F.col("block").alias(blocking_key),
        F.least("text", "other").alias("text_a"),
        F.greatest("text", "other").alias("text_b"),
        edit_distance.cast("long").alias("edits"),
    )
    return scored_pairs.filter("edits >= 0").distinct()


def _piece(segment_idx: int, length_diff: int, shift: int, max_edits: int) -> Column:
    """Hash one segment, offset by ``shift``, to match texts ``length_diff`` characters shorter."""
    length = f"(length(form) - {length_diff})"
    start, end = (
        f"({length} * {n} div {max_edits + 1})" for n in (segment_idx, segment_idx + 1)
    )
    segment = f"substr(form, {start} + {shift} + 1, {end} - {start})"
    return F.expr(f"xxhash64(block, {length}, {segment_idx}, {segment})")


def _pieces_of_shorter_texts(max_edits: int) -> list[Column]:
    """Build the probe signatures for texts of equal or shorter length.

    Shifts are bounded because some unchanged segment ``n`` has at most ``n`` edits before it and
    the remaining edits after it.
    """
    return [
        _piece(segment_idx, length_diff, shift, max_edits)
        for length_diff in range(max_edits + 1)
        for segment_idx in range(max_edits + 1)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_edits - segment_idx
    ]


def _explode_signatures(df: DataFrame, signatures: list[Column]) -> DataFrame:
    return df.withColumn("signature", F.explode(F.array_distinct(F.array(*signatures))))


def _deletion_signatures(df: DataFrame, max_edits: int) -> DataFrame:
    """Generate a signature for each way to delete up to ``max_edits`` characters, left to right."""
    variants = df.withColumns({"rest": F.col("form"), "cut": F.lit(1)})
    for _ in range(max_edits):
        # Deleting at the position just past the end is a no-op.
        variants = variants.withColumn(
            "cut", F.explode(F.sequence("cut", F.length("rest") + 1))
        )
        variants = variants.withColumn("rest", F.overlay("rest", F.lit(""), "cut", 1))
    return variants.select(
        "block", "text", F.xxhash64("block", "rest").alias("signature")
    )


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark ignores the growth from explode and would broadcast too much.
    other_texts = right.select("signature", "block", F.col("text").alias("other")).hint(
        "merge"
    )
    return left.join(other_texts, ["signature", "block"]).select(
        "block", "text", "other"
    )
