"""Score whole documents with a GRU language model trained on the corpus itself.

Tokens are ASCII-lowercased words followed by an end token. The network predicts symbols: the most
frequent words have dedicated symbols, and the rest are hashed to shared symbols by their leading
and trailing bytes. Within a symbol, each word is weighted by its training count plus one, with one
extra pseudocount for unseen words. This gives every word in the corpus its own probability while
keeping the network size fixed.

Training runs for one epoch, split into a few parameter averaging steps. In each step, every task
trains a copy of the network on its partition of that step's documents, and the copies are averaged.

Word counts stay in a DataFrame. Only a bounded number of the most frequent words are sent to the
tasks, which removes the hot keys from the join that looks up the counts of all other words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    VECTOR_SCHEMA,
    TokenizedTexts,
    arrow_batch_column,
    split_bytes,
    flatten_bytes,
    sizes_to_offsets,
    to_struct_array,
    splitmix64_mix,
    slice_by_bytes,
    sum_vectors,
    segment_sums,
    vector_to_batch,
)
from skyledger.llm.gru import END, Architecture, Network, Trainer
from skyledger.session import materialize

_ENCODED_SCHEMA = (
    "symbols binary, n_known long, log_counts double, rare_words array<binary>"
)
_MAX_COMMON_WORD_LENGTH = 32
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``window`` is the BPTT length; ``common_words`` caps each task's lexicon."""

    architecture: Architecture = Architecture()
    averaging_steps: int = 4
    window: int = 16
    learning_rate: float = 0.01
    common_words: int = 1 << 18
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words in descending order of count, plus training corpus totals.

    The lower half of the symbol range holds the end token followed by the top entries of ``words``.
    The upper half holds hash buckets for all other words. ``masses`` is the total smoothed count of
    each symbol.
    """

    words: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's symbols, count statistics for its common tokens, and rare words."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        codes, half = words.codes, len(self.masses) // 2
        rank = pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()
        hashed = _hash_to_symbols(words.distinct, len(self.masses))
        symbols = np.where((rank >= 0) & (rank < half - 1), rank + 1, hashed).astype(
            np.uint16
        )
        stream = np.insert(symbols[codes], words.offsets[1:], END)
        log_counts = np.log10(np.append(self.counts, 0)[rank] + 1)[codes]
        rare = np.flatnonzero((rank < 0)[codes])
        rare_offsets = np.searchsorted(rare, words.offsets)
        return to_struct_array(
            symbols=split_bytes(stream, sizes_to_offsets(words.counts + 1)),
            n_known=words.counts - np.diff(rare_offsets) + (self.documents > 0),
            log_counts=segment_sums(log_counts, words.offsets)
            + np.log10(self.documents + 1),
            rare_words=pa.ListArray.from_arrays(
                rare_offsets, words.distinct.take(codes[rare])
            ),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its lexicon and the full table of training word counts."""

    word_counts: DataFrame
    lexicon: Lexicon
    network: Network

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents as held out, returning the same columns as ``score_corpus``."""
        return self.score_encoded(_encode(docs, F.lit(True), self.lexicon))

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        lexicon, network = self.lexicon, self.network
        log_masses = np.log10(lexicon.masses)

        def score_symbols(symbols: pa.Array) -> pa.Array:
            stream, offsets = _flatten_symbols(symbols)
            log_probs = network.log_likelihoods(stream, offsets) / np.log(10)
            return pa.array(log_probs - segment_sums(log_masses[stream], offsets))

        symbol_score = arrow_batch_column(
            score_symbols, "double", "symbols", slice_bytes=2 * _SLICE_BYTES
        )
        scored = encoded.select(
            *("row", "doc_id", "held_out", "n_known", "log_counts"),
            F.expr("octet_length(symbols) DIV 2 AS n_tokens"),
            symbol_score.alias("per_share"),
        )
        rare = encoded.select("row", F.explode("rare_words").alias("word"))
        rare = rare.join(self.word_counts, "word").groupBy("row")
        rare = rare.agg(
            F.count("*").alias("known"), F.expr("sum(log10(count + 1)) AS logs")
        )
        log_counts = F.col("log_counts") + F.coalesce("logs", F.lit(0.0))
        log_total = float(np.log10(lexicon.tokens + lexicon.distinct_tokens + 1))
        return scored.join(rare, "row", "left").select(
            *("doc_id", "held_out", "n_tokens"),
            (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("per_share")).alias("score"),
        )


def score_corpus(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score every document.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram model) and
    ``score`` (log10 probability under the trained model). A null or empty text contains only the
    end token. Duplicate rows are counted and scored separately, ids may be null, and other columns
    are ignored. If the training set is empty, all symbols are equally likely.
    """
    model, encoded = _fit(docs, held_out, config)
    return model.score_encoded(encoded)


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on all of ``docs`` and return a model that can score another corpus."""
    return _fit(docs, F.lit(False), config)[0]


def _fit(
    docs: DataFrame, held_out: Column, config: TrainingConfig
) -> tuple[LanguageModel, DataFrame]:
    held_out = held_out.eqNullSafe(True)
    counts = materialize(
        _word_counts(docs.filter(~held_out), config.architecture.symbols)
    )
    lexicon = _build_lexicon(counts, docs.filter(~held_out).count(), config)
    encoded = _encode(docs, held_out, lexicon)
    network = Network.untrained(config.architecture, lexicon.masses, config.seed)
    assigned_step = F.pmod(F.xxhash64("doc_id"), F.lit(config.averaging_steps))
    for step in range(config.averaging_steps):
        shard = encoded.filter(~F.col("held_out") & (assigned_step == step)).select(
            "symbols"
        )
        learning_rate = config.learning_rate * (1 - step / config.averaging_steps)
        network = _train_and_average(network, shard, learning_rate, config.window)
    return LanguageModel(counts, lexicon, network), encoded


def _hash_to_symbols(words: pa.Array, n_symbols: int) -> np.ndarray:
    """Hash each word's first two bytes and last byte into the upper half of the symbol range."""
    data, offsets = flatten_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    key_bytes = [
        data[pos].astype(np.uint64)
        for pos in (first, np.minimum(first + 1, last), last)
    ]
    hashes = splitmix64_mix(key_bytes[0] << 16 | key_bytes[1] << 8 | key_bytes[2])
    return (n_symbols // 2 + hashes % (n_symbols - n_symbols // 2)).astype(np.int32)


def _word_counts(docs: DataFrame, n_symbols: int) -> DataFrame:
    def count_slice(texts: pa.Array) -> pa.Table:
        words = TokenizedTexts(pc.ascii_lower(texts))
        return pa.table({"word": words.distinct, "uses": np.bincount(words.codes)})

    def count_partition(batches):
        for texts in (batch["text"] for batch in batches if len(batch)):
            slice_counts = pa.concat_tables(
                count_slice(texts[rows]) for rows in slice_by_bytes(texts)
            )
            batch_counts = slice_counts.group_by("word", use_threads=False).aggregate(
                [("uses", "sum")]
            )
            for chunk in batch_counts.to_batches():
                symbols = _hash_to_symbols(chunk["word"], n_symbols)
                columns = [chunk["word"].cast(pa.binary()), symbols, chunk["uses_sum"]]
                yield pa.record_batch(columns, ["word", "symbol", "uses"])

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word binary, symbol int, uses long"
    )
    return partial_counts.groupBy("word", "symbol").agg(F.sum("uses").alias("count"))


def _build_lexicon(
    counts: DataFrame, n_documents: int, config: TrainingConfig
) -> Lexicon:
    short_words = counts.filter(F.length("word") <= _MAX_COMMON_WORD_LENGTH)
    common_words = _most_frequent_words(short_words, config.common_words)
    totals = counts.groupBy("symbol").agg(F.sum("count"), F.count("*")).collect()
    symbols, token_counts, distinct_counts = np.array(totals, np.int64).reshape(-1, 3).T

    masses = np.ones(config.architecture.symbols)
    masses[symbols] += token_counts + distinct_counts
    top_words = common_words.slice(0, len(masses) // 2 - 1)
    smoothed_counts = top_words["count"].to_numpy() + 1
    np.subtract.at(masses, top_words["symbol"].to_numpy(), smoothed_counts)
    masses[END], masses[1 : len(top_words) + 1] = n_documents + 1, smoothed_counts
    return Lexicon(
        words=common_words["word"].cast(pa.large_binary()).combine_chunks(),
        counts=common_words["count"].to_numpy(),
        masses=masses,
        documents=n_documents,
        tokens=int(token_counts.sum()) + n_documents,
        distinct_tokens=int(distinct_counts.sum()) + (n_documents > 0),
    )


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top ``limit`` words, prefiltering with a coarse histogram to avoid a full sort."""
    bucket = F.floor(F.log2("count") * 4)
    histogram = sorted(counts.groupBy(bucket).agg(F.count("*")).collect(), reverse=True)
    limit_reached = (
        np.cumsum([n_words for _, n_words in histogram], dtype=np.int64) >= limit
    )
    min_bucket = histogram[limit_reached.argmax()][0] if limit_reached.any() else 0
    return (
        counts.filter(bucket >= min_bucket)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _encode(docs: DataFrame, held_out: Column, lexicon: Lexicon) -> DataFrame:
    encoded = arrow_batch_column(
        lexicon.encode, _ENCODED_SCHEMA, "text", slice_bytes=_SLICE_BYTES
    )
    encoded_docs = docs.select(
        "doc_id", held_out.alias("held_out"), encoded.alias("encoded")
    )
    with_row_id = encoded_docs.withColumn("row", F.monotonically_increasing_id())
    return materialize(with_row_id.select("row", "doc_id", "held_out", "encoded.*"))


def _flatten_symbols(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(symbols)
    return data.view(np.uint16), offsets // 2


def _train_and_average(
    network: Network, shard: DataFrame, learning_rate: float, window: int
) -> Network:
    def train_partition(batches):
        trainer = Trainer(network, learning_rate, window)
        n_tokens = 0
        for batch in batches:
            stream, _ = _flatten_symbols(batch["symbols"])
            trainer.learn(stream)
            n_tokens += len(stream)
        if n_tokens:
            yield vector_to_batch(n_tokens * np.append(trainer.network.weights, 1.0))

    sums = sum_vectors(
        shard.mapInArrow(train_partition, VECTOR_SCHEMA), len(network.weights) + 1
    )
    if not sums[-1]:
        return network
    return Network(network.architecture, (sums[:-1] / sums[-1]).astype(np.float32))
