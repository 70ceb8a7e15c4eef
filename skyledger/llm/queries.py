"""Queries that run the corpus operators on a data directory with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import quality, vector_search
from skyledger.llm.byte_bpe import ByteBpe
from skyledger.llm.documents import in_fold, text_or_empty, words
from skyledger.llm.language_model import score_corpus
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.llm.packing import pack_documents
from skyledger.llm.repeated_passages import remove_repeated_passages
from skyledger.llm.tables import read_table, tokenizer_file

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = vector_search.quantize(read_table(spark, data_dir, "embeddings"))
    index = vector_search.build_index(vectors)
    return vector_search.search(index, vectors.filter("vec_id % 20 = 0"), k=20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    return score_corpus(
        read_table(spark, data_dir, "documents"), held_out=in_fold(2, 7)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 2/3 of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels")
    model = quality.fit_quality_model(docs.filter(~held_out), labels.filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.THRESHOLD).cast("int")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe.from_file(tokenizer_file(RANK_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", tokenizer.round_trip("text").alias("trip")).select(
        "doc_id",
        F.expr("octet_length(trip.ids) DIV 4").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, tokenizer_file(TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component.

    Two documents are linked if the Hamming distance between their fingerprints is at most 2.
    """
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words removed per document by 50-word passage dedup, with a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.array_join(words(text_or_empty()), " "), 256).alias("kept_sha256")
    return remove_repeated_passages(docs).select(
        "doc_id", "cuts.n_words", "cuts.n_removed", digest
    )
