import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import gru, queries
from skyledger.llm.gru import END, Architecture, Network
from skyledger.llm.language_model import (
    TrainingConfig,
    fit_language_model,
    score_corpus,
)
from skyledger.session import materialize
from tests.comparison import assert_same_rows, data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_input_table,
    random_words,
    split_words,
    run_reference_sql,
    with_clashing_columns,
)

TINY_ARCHITECTURE = Architecture(hidden=3, classes=3, members=4)


@pytest.fixture
def network():
    num_weights = len(
        Network.untrained(
            TINY_ARCHITECTURE, np.ones(TINY_ARCHITECTURE.symbols), 0
        ).weights
    )
    return Network(
        TINY_ARCHITECTURE, np.random.default_rng(1).normal(0, 0.7, num_weights)
    )


def reference_log_likelihood(network, document):
    """Compute a document's log-likelihood by running the GRU one token at a time."""
    layers = network.layers
    hidden_size = TINY_ARCHITECTURE.hidden
    state, log_likelihood = np.zeros(hidden_size), 0.0
    for input_id, target_id in zip([END, *document], document):
        input_proj = (
            layers["from_input"] @ layers["embedding"][input_id]
            + layers["gate_bias"][:, 0]
        )
        state_proj = layers["from_state"] @ state
        update, reset = (
            1 / (1 + np.exp(-(input_proj + state_proj)[: 2 * hidden_size]))
        ).reshape(2, -1)
        state = update * state + (1 - update) * np.tanh(
            input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
        )
        class_id, member_id = divmod(target_id, TINY_ARCHITECTURE.members)
        for layer, target_index in (
            (layers["to_class"], class_id),
            (layers["to_member"][class_id], member_id),
        ):
            exp_logits = np.exp(layer @ np.append(state, 1))
            log_likelihood += np.log(exp_logits[target_index] / exp_logits.sum())
    return log_likelihood


def test_hidden_state_persists_across_document_windows(network, monkeypatch):
    monkeypatch.setattr(gru, "_SCORED_AT_ONCE", 16)
    monkeypatch.setattr(gru, "_MOST_LANES", 4)
    rng = random.Random(0)
    documents = [
        [*rng.choices(range(1, 12), k=n), END] for n in (5, 0, 90, 17, 17, 3, 40)
    ]
    offsets = np.cumsum([0, *map(len, documents)])
    scores = network.log_likelihoods(
        np.concatenate(documents).astype(np.uint16), offsets
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(network, d) for d in documents]
    )


def test_gradient_matches_finite_differences(network):
    sequences = [[[3, 7, END], [11, 2, 2, END]], [[5, 1, 9, 9, 4, 8, END]]]
    targets = np.array([sum(sequence, []) for sequence in sequences]).T
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, np.zeros((3, 2))
    )

    def compute_loss(delta):
        perturbed = Network(TINY_ARCHITECTURE, network.weights + delta)
        return (
            -sum(reference_log_likelihood(perturbed, d) for d in sum(sequences, []))
            / targets.size
        )

    steps = 1e-6 * np.eye(len(gradient))
    assert gradient == pytest.approx(
        [(compute_loss(s) - compute_loss(-s)) / 2e-6 for s in steps], abs=1e-6
    )


def test_model_learns_word_order_and_yields_valid_probabilities(spark):
    cycle = random_words(0, 20)
    rows = [(n, " ".join((cycle * 4)[n % 20 :][:50])) for n in range(900)]
    model = fit_language_model(
        make_docs_df(spark, rows), TrainingConfig(learning_rate=0.03)
    )
    eval_texts = [" ".join(cycle), " ".join(reversed(cycle)), "", *cycle]
    scored = (
        model.score(make_docs_df(spark, list(enumerate(eval_texts))))
        .orderBy("doc_id")
        .collect()
    )
    ordered_doc, reversed_doc, *short_docs = scored
    assert ordered_doc.base_score == pytest.approx(reversed_doc.base_score)
    assert (
        ordered_doc.score
        > ordered_doc.base_score / 2
        > reversed_doc.base_score
        > reversed_doc.score
    )
    assert sum(10**row.score for row in short_docs) < 1


def test_edge_case_base_scores_are_independent_of_common_words_limit(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "x X"),
        (3, "x"),
        (40, " ".join(random_words(1, 30_000))),
    ]
    docs = with_clashing_columns(make_docs_df(spark, rows))
    held_out = F.col("doc_id") > 12
    low_limit_scores, high_limit_scores = (
        score_corpus(
            docs, held_out, TrainingConfig(averaging_steps=1, common_words=n)
        ).toArrow()
        for n in (2, 1000)
    )
    assert_same_rows(
        spark.createDataFrame(low_limit_scores).drop("score"),
        high_limit_scores.drop_columns("score"),
    )
    assert sorted(low_limit_scores["n_tokens"].to_pylist()) == sorted(
        len(split_words(t)) + 1 for _, t in rows
    )
    assert all(
        math.isfinite(score) and score < 0
        for score in low_limit_scores["score"].to_pylist()
    )


def test_empty_training_set(spark):
    config = TrainingConfig(averaging_steps=1)
    assert score_corpus(make_docs_df(spark, []), F.lit(False), config).isEmpty()
    (row,) = score_corpus(
        make_docs_df(spark, [(1, "a b")]), F.lit(True), config
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0.0,
    )
    assert row.score == pytest.approx(-3 * math.log10(config.architecture.symbols))


def test_query_matches_reference_counts_and_beats_baseline_on_held_out_documents(spark):
    documents = read_input_table("documents")
    ids = documents["doc_id"].to_pylist()
    folds = pa.table(
        {"doc_id": ids, "held_out": [zlib.crc32(b"%d" % n) % 7 == 2 for n in ids]}
    )
    scores = materialize(queries.language_model_scores(spark, data_dir("sf0.01")))
    expected = run_reference_sql("word_count_scores", documents=documents, folds=folds)
    assert_same_rows(scores.drop("score"), expected)
    gain = (
        scores.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
    )
    assert gain > 0.25
