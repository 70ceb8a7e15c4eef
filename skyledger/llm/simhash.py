"""SimHash fingerprints (Charikar, 2002) using only Spark built-in functions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64

# Maximum number of hashes whose counts fit in 4-bit counters without setting a long's sign bit.
_FEATURES_PER_CHUNK = 7
_EVERY_FOURTH_BIT = 0x1111111111111111
_BOTH_HALVES = 1 << 32 | 1
# Spark compiles an unrolled sum but interprets a lambda. Most rows are within this limit.
_MAX_UNROLLED_HASHES = (1 << 7) - 1


def simhash(df: DataFrame, keys: Sequence[str], features: Column) -> DataFrame:
    """Compute each key's ``fingerprint``: the bits set in the XXH64 of over half its ``features``.

    A key with no features gets 0. Each sum packs two bit counts, one in each half of a long. A
    row's features are partially aggregated within its task, so one row per key is shuffled.
    """
    sums = [
        F.expr(
            f"sum(shiftright(tally{n % 4}, {n - n % 4}) & {15 * _BOTH_HALVES}) AS ones{n}"
        )
        for n in range(32)
    ]
    # Adding this bias sets bit 30 of a count if and only if it is a strict majority.
    bias = F.expr(
        f"({(1 << 30) - 1} - shiftright(sum(size), 1)) * {_BOTH_HALVES} AS lift"
    )
    bit_counts = _partial_bit_counts(df, keys, features).groupBy(*keys).agg(bias, *sums)
    majority_bits = (
        f"shiftleft(shiftright(coalesce(ones{n} + lift, 0), 30) & {_BOTH_HALVES}, {n})"
        for n in range(32)
    )
    return bit_counts.select(
        *keys, F.expr(" | ".join(majority_bits)).alias("fingerprint")
    )


def _partial_bit_counts(
    df: DataFrame, keys: Sequence[str], features: Column
) -> DataFrame:
    """Return one row of bit counts per chunk of features, which avoids most aggregation updates.

    The 64 counts are packed into four longs: nibble ``i`` of ``tally<n>`` counts bit ``4 * i + n``.
    """
    starts = F.expr(
        f"explode(sequence(0, greatest(array_size(features) - 1, 0), {_FEATURES_PER_CHUNK})) AS start"
    )
    chunks = df.select(*keys, features.alias("features")).select("*", starts)
    elements = (
        f"get(features, start + {offset})" for offset in range(_FEATURES_PER_CHUNK)
    )
    hashes = [
        F.expr(f"IF({e} IS NULL, 0, xxhash64({e})) AS h{i}")
        for i, e in enumerate(elements)
    ]
    size = F.expr(f"least(array_size(features) - start, {_FEATURES_PER_CHUNK}) AS size")

    def count_bits(n: int) -> Column:
        ones = (
            f"(shiftright(h{i}, {n}) & {_EVERY_FOURTH_BIT})"
            for i in range(_FEATURES_PER_CHUNK)
        )
        return F.expr(" + ".join(ones)).alias(f"tally{n}")

    return chunks.select(*keys, size, *hashes).select(
        *keys, "size", *map(count_bits, range(4))
    )


def with_simhash(df: DataFrame, features: Column) -> DataFrame:
    """Add the same ``fingerprint`` as ``simhash``, computed per row.

    This avoids a shuffle, which suits many short rows whose bit counts are larger than their text.
    """
    hashed = df.withColumn(
        "hashes", F.transform(features, lambda feature: F.xxhash64(feature))
    )
    bit_counts, digit_cols = _with_binary_counts(hashed)
    bit_counts = bit_counts.withColumns(
        {f"tallies{n}": F.expr(_remaining_bit_counts_sql(n)) for n in range(4)}
    )
    when_clauses = (
        f"WHEN size(hashes) < {1 << w - 1} THEN {_majority_bits_sql(digit_cols, w)}"
        for w in (8, 16)
    )
    fingerprint = F.expr(
        f"CASE {' '.join(when_clauses)} ELSE {_majority_bits_sql(digit_cols, 32)} END"
    )
    temp_cols = bit_counts.columns[len(hashed.columns) :]
    return bit_counts.withColumn("fingerprint", fingerprint).drop("hashes", *temp_cols)


def _with_binary_counts(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Count set bits in the leading ``hashes``. Return the DataFrame and binary digit column names.

    The counters are bit-sliced: bit ``i`` of each digit column belongs to the count of bit ``i``.
    This needs only bitwise operations, which are much cheaper than overflow-checked additions.
    """
    leading_hashes = [
        f"coalesce(get(hashes, {i}), 0)" for i in range(_MAX_UNROLLED_HASHES)
    ]
    terms = [
        leading_hashes,
        *([] for _ in range(_MAX_UNROLLED_HASHES.bit_length() - 1)),
    ]
    while True:
        level = len(df.columns)
        names = [
            [f"bits{level}_{n}_{i}" for i in range(len(t))] for n, t in enumerate(terms)
        ]
        df = df.selectExpr("*", *map("{} AS {}".format, chain(*terms), chain(*names)))
        if all(len(group) == 1 for group in names):
            return df, list(chain(*names))
        # With one step per projection, Spark fuses them into a method too large to JIT-compile.
        terms = _carry_save_add(_carry_save_add(names))


def _carry_save_add(terms: list[list[str]]) -> list[list[str]]:
    """Reduce each triple in ``terms[n]``, of bit weight ``2 ** n``, to a sum and a carry."""
    reduced = [group[len(group) // 3 * 3 :] for group in terms]
    for n, group in enumerate(terms):
        for a, b, c in zip(group[::3], group[1::3], group[2::3]):
            reduced[n].append(f"({a} ^ {b} ^ {c})")
            reduced[n + 1].append(f"(({a} & {b}) | ({c} & ({a} | {b})))")
    return reduced


def _remaining_bit_counts_sql(n: int) -> str:
    """Build SQL for one long per chunk of the ``hashes`` beyond the unrolled limit.

    Nibble ``i`` of each long counts bit ``4 * i + n``.
    """
    hashes = (
        f"coalesce(get(hashes, start + {offset}), 0)"
        for offset in range(_FEATURES_PER_CHUNK)
    )
    count_sql = " + ".join(
        f"(shiftright({h}, {n}) & {_EVERY_FOURTH_BIT})" for h in hashes
    )
    chunks_sql = f"transform(sequence({_MAX_UNROLLED_HASHES}, size(hashes) - 1, {_FEATURES_PER_CHUNK}), start -> {count_sql})"
    return f"IF(size(hashes) > {_MAX_UNROLLED_HASHES}, {chunks_sql}, array())"


def _majority_bits_sql(digit_cols: Sequence[str], width: int) -> str:
    """Build SQL for the bits set in over half the ``hashes``, via packed ``width``-bit counters."""
    lane_mask = f"{bit_mask(range(0, BITS, width))}L"
    # With this bias, a counter's second-highest bit is set if and only if it is a strict majority.
    bias = f"({(1 << width - 2) - 1} - shiftright(size(hashes), 1)) * {lane_mask}"

    def build_count_sql(n: int) -> str:
        parts = (
            f"shiftleft(shiftright({d}, {n}) & {lane_mask}, {i})"
            for i, d in enumerate(digit_cols)
        )
        initial_sql = f"{bias} + ({' | '.join(parts)})"
        if (1 << width - 1) - 1 <= _MAX_UNROLLED_HASHES:
            return initial_sql
        merge_sql = f"(total, tally) -> total + (shiftright(tally, {n - n % 4}) & 15 * {lane_mask})"
        return f"aggregate(tallies{n % 4}, {initial_sql}, {merge_sql})"

    return " | ".join(
        f"shiftleft(shiftright({build_count_sql(n)}, {width - 2}) & {lane_mask}, {n})"
        for n in range(width)
    )


def hamming_distance(left: Column | str, right: Column | str) -> Column:
    left, right = (
        F.col(side) if isinstance(side, str) else side for side in (left, right)
    )
    return F.bit_count(left.bitwiseXOR(right))


def bit_segments(count: int) -> list[range]:
    """Split a fingerprint's bit positions into ``count`` ranges of nearly equal length."""
    return [range(BITS * n // count, BITS * (n + 1) // count) for n in range(count)]


def bit_mask(bits: Iterable[int]) -> int:
    """Return the signed long with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant array of longs from one string literal, avoiding a JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")
