from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from skyledger.llm.resharding import ShardedCorpus, write_shards
from skyledger.llm.tables import read_table
from skyledger.llm.transport import min_cost_flow
from tests.comparison import data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_words,
    with_clashing_columns,
)


def shard_bytes(corpus):
    return corpus.manifest.groupby("shard")["bytes"].sum()


def assert_corpus_matches(corpus, docs):
    """Check the corpus's documents, slot numbering and shard sizes, and return its rows."""
    rows = corpus.read().collect()
    assert Counter(row.document for row in rows) == Counter(docs.collect())
    for shard, size in shard_bytes(corpus).items():
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            sum(len((row.document.text or "").encode()) + 8 for row in shard_rows)
            == size
        )
    return rows


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 4, 6)
    sinks = rng.integers(0, 3, 7)
    costs = rng.integers(0, 6, (4, 3))
    supplies = np.bincount(sources, minlength=4)
    capacities = np.bincount(sinks, minlength=3)
    flow = min_cost_flow(supplies, capacities, costs)
    assert (flow >= 0).all() and (flow.sum(1) == supplies).all()
    assert (flow.sum(0) <= capacities).all()
    assert (flow * costs).sum() == costs[sources, list(permutations(sinks, 6))].sum(
        axis=1
    ).min()


def test_min_cost_flow_rejects_insufficient_capacity():
    with pytest.raises(ValueError):
        min_cost_flow(np.array([5]), np.array([2, 2]), np.ones((1, 2)))


@pytest.fixture(scope="module")
def documents(spark):
    return read_table(spark, data_dir("sf0.01"), "documents")


@pytest.fixture(scope="module")
def five_shards(documents, tmp_path_factory):
    return write_shards(
        documents, str(tmp_path_factory.mktemp("old") / "a [b] c+d%20"), 5
    )


@pytest.mark.parametrize("shards", [3, 6])
def test_reshard_minimizes_data_movement_and_reuses_unaffected_files(
    spark, documents, five_shards, tmp_path, shards
):
    five_shards.reshard(str(tmp_path / "new"), shards)
    corpus = ShardedCorpus.open(spark, str(tmp_path / "new"))
    rows = assert_corpus_matches(corpus, documents)
    before = five_shards.manifest
    after = corpus.manifest
    target_bytes = before["bytes"].sum() / shards
    assert shard_bytes(corpus).tolist() == pytest.approx(
        [target_bytes] * shards, rel=0.01
    )
    assert len({(r.document.text, r.shard) for r in rows}) == len(
        {r.document.text for r in rows}
    )

    moved = before["shard"] != after["shard"]
    min_moved_bytes = (
        before["bytes"].sum()
        - shard_bytes(five_shards)[:shards].clip(upper=target_bytes).sum()
    )
    assert before["bytes"][moved].sum() == pytest.approx(min_moved_bytes, rel=0.02)
    unaffected = ~before["file"].isin(before["file"][moved])
    assert unaffected.mean() > 0.5 and after["file"][unaffected].equals(
        before["file"][unaffected]
    )
    assert_corpus_matches(five_shards, documents)


def test_reshard_respects_custom_capacities_and_costs(five_shards, tmp_path):
    sizes = shard_bytes(five_shards).tolist()
    costs = 5 - 5 * np.eye(5, 7, dtype=int)
    costs[0, 6] = costs[1, 5] = 1
    capacity = max(sizes) + 1
    after = five_shards.reshard(
        str(tmp_path / "new"), [0, 0, *sizes[2:], capacity, capacity], costs
    )
    routes = set(zip(five_shards.manifest["shard"], after.manifest["shard"]))
    assert routes == {(0, 6), (1, 5), (2, 2), (3, 3), (4, 4)}


def test_reshard_splits_skewed_group_and_preserves_edge_case_rows(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(n * (n % 2), 15)) for n in range(3000)),
    ]
    docs = with_clashing_columns(
        make_docs_df(spark, [*enumerate(texts), (None, None), (3, "x")])
    )
    corpus = write_shards(docs, str(tmp_path / "old"), 2).reshard(
        str(tmp_path / "new"), 8
    )
    assert_corpus_matches(corpus, docs)
    assert shard_bytes(corpus).max() < 1.02 * shard_bytes(corpus).min()


def test_blocks_that_span_files_are_read_and_moved_once(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxRecordsPerFile", "100")
    docs = make_docs_df(spark, [(n, " ".join(random_words(n, 3))) for n in range(2000)])
    original = write_shards(docs, str(tmp_path / "old"), 2)
    for corpus in (original, original.reshard(str(tmp_path / "new"), 3)):
        assert corpus.manifest["block"].duplicated().any()
        assert_corpus_matches(corpus, docs)


@pytest.mark.parametrize("rows", [[], [(1, "only")]])
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    docs = make_docs_df(spark, rows)
    assert_corpus_matches(
        write_shards(docs, str(tmp_path / "a"), 3).reshard(str(tmp_path / "b"), 4), docs
    )
