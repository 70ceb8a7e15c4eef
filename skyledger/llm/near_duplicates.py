"""Find near-duplicates with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

By the pigeonhole principle, fingerprints within a small Hamming distance are even closer in at
least one segment. Each segment is indexed in its own table, each fingerprint probes a small Hamming
ball around its segment value, and candidate pairs are verified on all 64 bits.

Fingerprints are deduplicated before the search, so exact duplicates share one index entry. Hot
buckets, which hold more fingerprints than a full 64-bit Hamming ball has points, are excluded from
the index. Their fingerprints probe the full ball instead, which bounds the work per fingerprint.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import (
    DOCUMENT_KEY,
    ascii_lower,
    keyed_texts,
    temp_column_name,
    join_document_results,
    words,
)
from skyledger.llm.simhash import (
    BITS,
    hamming_distance,
    long_array_literal,
    bit_mask,
    bit_segments,
    simhash,
)
from skyledger.operators.components import connected_components, with_component
from skyledger.operators.joins import skew_aware_join
from skyledger.session import materialize, materialize_and_clean_up


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash ``fingerprint`` from all its ASCII-lowercased word shingles.

    A text shorter than the shingle size forms one shingle. A text with no words has fingerprint 0.
    """
    tokens = F.col("tokens")

    def build_shingle(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get(tokens, start + n) for n in range(shingle_words))
        )

    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - shingle_words, F.lit(0)))
    tokenized = keyed_texts(docs).withColumn(
        "tokens", words(ascii_lower(F.col("text")))
    )
    return simhash(
        tokenized,
        DOCUMENT_KEY,
        F.when(F.size(tokens) > 0, F.transform(starts, build_shingle)),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the minimum id in its component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all
    documents with no words are connected. Rows are deduplicated by id and text. A document with a
    null id is connected like any other but never supplies the component id. Other columns are
    ignored.
    """
    doc_fingerprints = materialize(fingerprints(docs, shingle_words))

    def compute_components() -> DataFrame:
        distinct = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        )
        links = hamming_links(distinct.select("fingerprint"), max_distance)
        with_root = materialize(
            with_component(distinct, "fingerprint", connected_components(links), "root")
        )
        component_ids = with_root.groupBy("root").agg(
            F.min("first").alias("component_id")
        )
        return skew_aware_join(with_root, component_ids, "root").select(
            "fingerprint", "component_id"
        )

    labeled = doc_fingerprints.join(
        materialize_and_clean_up(docs.sparkSession, compute_components), "fingerprint"
    )
    return labeled.select(*DOCUMENT_KEY, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    keys_to_drop = materialize(
        groups.filter("doc_id > component_id").select(*DOCUMENT_KEY)
    )
    retained = join_document_results(
        docs, keys_to_drop, temp_column_name(), "left_anti"
    )
    id_counts = (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.count("*").alias("copies"))
    )
    duplicate_ids = materialize(id_counts.filter("copies > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return retained
    deduped = retained.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        retained.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduped)
        .to(docs.schema.toNullable())
    )


def hamming_links(
    distinct: DataFrame,
    max_distance: int,
    n_tables: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return all (``fingerprint``, ``other``) pairs within Hamming distance ``max_distance``.

    Expects materialized, distinct fingerprints. A pair may appear more than once. ``n_tables`` and
    ``max_bucket_size`` affect performance but not which pairs are found.
    """
    if max_bucket_size is None:
        max_bucket_size = sum(
            comb(BITS, n_flips) for n_flips in range(max_distance + 1)
        )
    fingerprint = F.col("fingerprint")
    entries = []
    probes = []
    for table, bits in enumerate(bit_segments(n_tables)[: max_distance + 1]):
        # A pair outside the search radius in every table differs in more than max_distance bits.
        radius = (max_distance - table) // n_tables
        segment = fingerprint.bitwiseAND(bit_mask(bits))
        keyed = distinct.select(
            fingerprint, F.lit(table).alias("table"), segment.alias("key")
        )
        neighbors = keyed.withColumn(
            "flips", F.explode(long_array_literal(_hamming_ball_masks(bits, radius)))
        )
        neighbors = neighbors.withColumn("key", segment.bitwiseXOR(F.col("flips")))
        entries.append(keyed)
        probes.append(neighbors.filter(F.col("key") <= segment))
    entries = reduce(DataFrame.union, entries)
    probes = reduce(DataFrame.union, probes)

    join_keys = ["table", "key"]
    bucket_sizes = entries.groupBy(*join_keys).count()
    hot_buckets = materialize(
        bucket_sizes.filter(F.col("count") > max_bucket_size).select(*join_keys)
    )
    index = entries.join(hot_buckets, join_keys, "left_anti").withColumnRenamed(
        "fingerprint", "other"
    )
    is_canonical_pair = (F.col("flips") != 0) | (fingerprint < F.col("other"))
    is_match = is_canonical_pair & (
        hamming_distance("fingerprint", "other") <= max_distance
    )
    links = (
        probes.join(index, join_keys).filter(is_match).select("fingerprint", "other")
    )
    if hot_buckets.isEmpty():
        return links
    hot_fingerprints = (
        entries.join(hot_buckets, join_keys, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return links.union(
        _links_by_ball_enumeration(hot_fingerprints, distinct, max_distance)
    )


def _links_by_ball_enumeration(
    queries: DataFrame, distinct: DataFrame, radius: int
) -> DataFrame:
    exploded = queries.withColumn(
        "flips", F.explode(long_array_literal(_hamming_ball_masks(range(BITS), radius)))
    )
    probes = exploded.filter("flips != 0").selectExpr(
        "fingerprint", "fingerprint ^ flips AS other"
    )
    return probes.join(distinct.toDF("other"), "other").select("fingerprint", "other")


def _hamming_ball_masks(bits: range, radius: int) -> list[int]:
    """Return every XOR mask that flips at most ``radius`` of the given bits."""
    return [
        bit_mask(flips)
        for count in range(radius + 1)
        for flips in combinations(bits, count)
    ]
