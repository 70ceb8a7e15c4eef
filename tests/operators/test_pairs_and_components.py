import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.proximity import Axis, nearby_pairs
from skyledger.operators.similarity import similar_pairs
from tests.builders import collect_row_counts, make_df, collect_rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for x in a:
        prev_row, row = row, [row[0] + 1]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(0, 100), (1, 3), (2, 0), (2, 4), (2, 999), (3, 4)]
)
def test_similar_pairs_match_brute_force(spark, max_edits, crowd):
    rng = random.Random(4)
    texts = {
        (rng.choice("xy"), "".join(rng.choices("aAbé𝄞", k=rng.randrange(9))) + suffix)
        for suffix in ("", " AIR CARGO INC")
        for _ in range(120)
    }
    expected = [
        (block, a, b, edits)
        for (block, a), (other_block, b) in combinations(sorted(texts), 2)
        if block == other_block
        and (edits := edit_distance(a.upper(), b.upper())) <= max_edits
    ]
    df = make_df(
        spark, [*texts, *texts, (None, "a"), ("x", None)], "zip string, name string"
    )
    assert collect_row_counts(
        similar_pairs(df, "zip", "name", max_edits, F.upper, crowd)
    ) == Counter(expected)


def test_nearby_pairs_include_each_close_pair_once_with_bounded_false_positives(spark):
    rng = random.Random(5)
    points = [
        (n, min(n % 30, 20), rng.randint(-40, 40), rng.randint(-40, 40) / 2)
        for n in range(500)
    ]
    close_pairs = {
        (a[0], b[0])
        for a, b in permutations(points, 2)
        if a[1] != b[1] and 0 <= b[2] - a[2] <= 3 and abs(b[3] - a[3]) <= 1.5
    }
    axes = [Axis(F.col("t"), 0, 3), Axis(F.col("x"), 1.5, 1.5)]
    pairs = nearby_pairs(
        make_df(spark, points, "n int, owner int, t int, x double"), "owner", axes
    )
    pair_counts = collect_row_counts(pairs, F.col("a.n").alias("a"), "b.n")

    assert close_pairs <= pair_counts.keys() and set(pair_counts.values()) == {1}
    assert len(pair_counts) < 10 * len(close_pairs)
    assert pairs.filter("a.owner = b.owner").isEmpty()


def flood_fill(edges) -> dict:
    neighbours, roots = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return {node: root for node, root in roots.items() if node != root}


def test_components_span_long_chains_and_hubs_across_partitions(
    spark, spread_out, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rng = random.Random(6)
    chain_edges = list(pairwise(rng.sample(range(400), 400)))
    hub_edges = [(1500, n) for n in range(1000, 1300)]
    random_edges = [
        (rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)
    ]
    edges = chain_edges + hub_edges + random_edges + [(5000, 5000)] + chain_edges[:5]

    result = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), links_per_shortcut=40
    )
    assert sorted(collect_rows(result)) == sorted(flood_fill(edges).items())


def test_string_nodes_are_ordered_by_code_point(spark):
    edges = [("a", "É"), ("É", "Z"), ("𝄞", "￮"), ("lone", None)]
    result = connected_components(make_df(spark, edges, "a string, b string"))
    assert dict(collect_rows(result)) == {"a": "Z", "É": "Z", "𝄞": "￮"}


def test_range_partition_count_depends_on_edge_count_not_session_config(
    spark, spread_out
):
    edges = spark.range(1000).selectExpr("2 * id AS a", "2 * id + 1 AS b")
    assert len(connected_components(edges, links_per_shortcut=600).inputFiles()) == 2
