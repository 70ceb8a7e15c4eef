"""Passage-level deduplication: remove passages that already occur in an earlier document.

A window is ``window`` consecutive words of one document. A word is removed if it is in a window
that also occurs in a document with a smaller id. Windows are matched against the original input,
so the first document keeps every passage. Duplicates within a single document are ignored.

Shuffling every window would move many times the corpus size. Instead, ``recompression`` gives
identical windows the same anchor symbol, and about a dozen neighbouring windows share one:

1. Group by anchor. If an anchor occurs in only one document, its windows are not duplicates.
2. Within a shared anchor, a window group whose digest matches an earlier document's is a duplicate.
3. The remaining candidates lie at the edges of duplicate passages. Their windows are verified
   individually using 128-bit digests.

Each step aggregates and joins the result back, so a passage that occurs in a third of all documents
is partially aggregated within each task and then split across tasks like any skewed join key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    TokenizedTexts,
    arrow_batch_column,
    concat_ranges,
    to_struct_array,
    slice_by_bytes,
)
from skyledger.llm.documents import (
    DOCUMENT_KEY,
    keyed_texts,
    temp_column_name,
    join_document_results,
)
from skyledger.llm.recompression import (
    group_windows_by_anchor,
    span_digests,
    word_symbols,
)
from skyledger.operators.joins import skew_aware_join
from skyledger.session import materialize, materialize_and_clean_up

_KEY_SCHEMA = "doc_id long, variant int"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, name: str = "cuts"
) -> DataFrame:
    """Remove repeated passages from ``text`` and record the removals in the struct column ``name``.

    The struct has ``n_words`` before removal, ``n_removed``, and ``spans`` of word indices
    ``[start, end)``. All rows and other columns are preserved, as is the whitespace between the
    remaining words. Null texts, texts shorter than a window and rows with a null id are unchanged.
    Rows with the same id are not deduplicated against each other.
    """
    duplicates_col = temp_column_name()
    result_col = temp_column_name()
    duplicates = materialize_and_clean_up(
        docs.sparkSession, lambda: repeated_spans(docs, window)
    )
    spans = F.coalesce(F.col(duplicates_col)["spans"], F.array())
    removal_result = arrow_batch_column(
        _remove_spans, "text string, n_words long, n_removed long", "text", spans
    )
    annotated = join_document_results(docs, duplicates, duplicates_col).withColumn(
        result_col, removal_result
    )
    output_columns = {
        "text": F.coalesce(f"{result_col}.text", "text"),
        name: F.struct(
            f"{result_col}.n_words", f"{result_col}.n_removed", spans.alias("spans")
        ),
    }
    return annotated.withColumns(output_columns).drop(duplicates_col, result_col)


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return sorted, merged word ranges as ``spans`` for each document with repeated passages."""
    docs = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text"
    )
    candidates = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_candidate_ranges(docs, window)
    )
    shared_digests = _keys_in_multiple_documents(candidates, ["anchor", "wording"])
    is_duplicate = F.expr("uniform OR coalesce(doc_id > first_doc, false) AS repeats")
    classified = skew_aware_join(
        candidates, shared_digests, ["anchor", "wording"], "left"
    )
    classified = materialize(
        classified.select(*DOCUMENT_KEY, "start", "end", is_duplicate)
    )
    confirmed = classified.filter("repeats").drop("repeats")
    unverified = materialize(_merged(classified.filter("NOT repeats")))

    windows = materialize(_window_digests(docs, unverified, window))
    shared_windows = _keys_in_multiple_documents(windows, ["high", "low"])
    verified = skew_aware_join(windows, shared_windows, ["high", "low"]).filter(
        "doc_id > first_doc"
    )
    start_ranges = confirmed.union(
        verified.select(*DOCUMENT_KEY, "start", F.col("start") + 1)
    )
    return _merged(start_ranges.withColumn("end", F.col("end") + (window - 1)))


def _find_candidate_ranges(docs: DataFrame, window: int) -> DataFrame:
    """Return ranges of window starts that are duplicates if ``uniform``, or else need verifying."""

    def extract_window_groups(batches):
        for batch in batches:
            for chunk in (batch[rows] for rows in slice_by_bytes(batch["text"])):
                groups = group_windows_by_anchor(TokenizedTexts(chunk["text"]), window)
                keys = chunk.select(DOCUMENT_KEY).take(groups.pop("text"))
                yield pa.record_batch(dict(zip(DOCUMENT_KEY, keys.columns)) | groups)

    schema = f"{_KEY_SCHEMA}, start long, windows long, anchor long, wording long"
    window_groups = materialize(
        keyed_texts(docs).mapInArrow(extract_window_groups, schema)
    )
    is_uniform = (F.min("wording") == F.max("wording")).alias("uniform")
    candidates = skew_aware_join(
        window_groups,
        _keys_in_multiple_documents(window_groups, ["anchor"], is_uniform),
        "anchor",
    )
    candidates = candidates.filter("doc_id > first_doc OR NOT uniform")
    return candidates.withColumn("end", F.expr("start + windows")).drop(
        "windows", "first_doc"
    )


def _keys_in_multiple_documents(
    df: DataFrame, keys: list[str], *extra_aggs
) -> DataFrame:
    id_bounds = F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    return (
        df.groupBy(*keys)
        .agg(*id_bounds, *extra_aggs)
        .filter("first_doc < last_doc")
        .drop("last_doc")
    )


def _window_digests(
    docs: DataFrame, candidate_spans: DataFrame, window: int
) -> DataFrame:
    def hash_windows(batches):
        for batch in batches:
            for chunk in (batch[rows] for rows in slice_by_bytes(batch["text"])):
                words = TokenizedTexts(chunk["text"])
                text_indices, span_starts, span_ends = _flatten_spans(chunk["spans"])
                text_indices = np.repeat(text_indices, span_ends - span_starts)
                starts = concat_ranges(span_starts, span_ends - span_starts)
                position = words.offsets[text_indices] + starts
                high, low = span_digests(
                    word_symbols(words), position, position + window
                ).T
                columns = [
                    *chunk.select(DOCUMENT_KEY).take(text_indices).columns,
                    starts,
                    high,
                    low,
                ]
                yield pa.record_batch(columns, [*DOCUMENT_KEY, "start", "high", "low"])

    candidate_docs = join_document_results(
        docs, candidate_spans, "wanted", "inner"
    ).select("text", "wanted.*")
    return candidate_docs.mapInArrow(
        hash_windows, f"{_KEY_SCHEMA}, start long, high long, low long"
    )


def _merged(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``spans`` array."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = flagged.withColumn(
        "span", F.sum(F.col("opens").cast("int")).over(running_window)
    )
    extent = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = numbered.groupBy(*DOCUMENT_KEY, "span").agg(extent.alias("extent"))
    return spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("extent")).alias("spans")
    )


def _flatten_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span."""
    start, end = (field.to_numpy() for field in pc.list_flatten(spans).flatten())
    return (
        np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy()),
        start,
        end,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace.

    Unchanged texts are returned as null to avoid sending them back to the JVM.
    """
    words = TokenizedTexts(texts)
    rows, start, end = _flatten_spans(spans)
    start_byte = words.starts[words.offsets[rows] + start]
    next_word_start = np.append(words.starts, len(words.data))[
        words.offsets[rows] + end
    ]
    end_byte = np.minimum(next_word_start, words.byte_offsets[rows + 1])
    cleaned_texts = [None] * len(texts)
    for row, offset, count in zip(
        *np.unique(rows, return_index=True, return_counts=True)
    ):
        keep_starts = [words.byte_offsets[row], *end_byte[offset : offset + count]]
        keep_ends = [*start_byte[offset : offset + count], words.byte_offsets[row + 1]]
        cleaned = b"".join(words.data[a:b] for a, b in zip(keep_starts, keep_ends))
        cleaned_texts[row] = (
            cleaned.rstrip() if keep_starts[-1] == keep_ends[-1] else cleaned
        )
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        n_words=words.counts,
        n_removed=np.bincount(rows, end - start, len(texts)).astype(np.int64),
    )
