"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import broadcast_if_small

# Join key for per-document results. ``variant`` is a text hash that distinguishes documents with
# the same id, so offsets computed for one text are never applied to another.
DOCUMENT_KEY = ["doc_id", "variant"]

_BROADCAST_BYTES = 32 << 20


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``, replacing null text with an empty string."""
    return docs.select(
        "doc_id", _text_hash().alias("variant"), text_or_empty().alias("text")
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Join each document to its row of materialized ``results``, as the struct ``output_col``.

    Results with a measured size of up to 32 MB are broadcast to avoid shuffling the texts. Larger
    results use a regular join on the document key.
    """
    result_structs = broadcast_if_small(
        results.select(F.struct("*").alias(output_col)), _BROADCAST_BYTES
    )
    same_id = F.col("doc_id") == F.col(output_col)["doc_id"]
    return docs.join(
        result_structs, same_id & (_text_hash() == F.col(output_col)["variant"]), how
    )


def _text_hash() -> Column:
    return F.hash(text_or_empty())
