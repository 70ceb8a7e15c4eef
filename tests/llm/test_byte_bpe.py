import base64
import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import chunked_encoding, queries
from skyledger.llm.byte_bpe import ByteBpe
from skyledger.llm.chunked_encoding import SPLIT_PATTERN, ChunkedEncoder
from skyledger.llm.perfect_hash import PerfectHash
from skyledger.llm.tables import tokenizer_file
from tests.comparison import data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_CHARACTERS,
    make_docs_df,
    read_input_table,
    random_words,
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(tokenizer_file(queries.RANK_FILE))


@pytest.fixture(scope="module")
def library_ids():
    lines = map(
        bytes.split, tokenizer_file(queries.RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_tokenizer = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        reference_tokenizer.encode_ordinary(text or ""), "<u4"
    ).tobytes()


@pytest.mark.parametrize("count", [1, 2, 7, 3000])
def test_perfect_hash_is_minimal(count):
    keys = [b"key %d" % n for n in range(count)]
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(count))
    assert set(table.slots([b"other %d" % n for n in range(99)])) <= set(range(count))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARACTERS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_tiktoken_across_chunk_boundaries(
    vocabulary, library_ids, texts
):
    token_ids = ChunkedEncoder(vocabulary.encode_chunks)(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(library_ids, texts))


def test_chunk_caching_and_eviction_preserve_token_ids(
    vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(chunked_encoding, "_REMEMBERED_BYTES", 3000)
    encode = ChunkedEncoder(vocabulary.encode_chunks)
    for seed in range(20):
        text = " ".join(random_words(seed // 3, 30 + seed))
        assert encode(pa.array([text])).to_pylist() == [library_ids(text)]


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "".join(random_words(0, 20_000)),
        " " * 3000 + "z",
        " ".join(random_words(1, 9999)),
    ]
    docs = make_docs_df(spark, list(enumerate(texts))).withColumn(
        "ids", vocabulary.encode("text")
    )
    rows = sorted(docs.select("doc_id", "ids", vocabulary.decode("ids")).collect())
    assert rows == [
        (n, library_ids(text), (text or "").encode()) for n, text in enumerate(texts)
    ]
    assert make_docs_df(spark, []).select(vocabulary.round_trip("text")).collect() == []


def test_decode_raises_on_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode_batch(pa.array([np.array([60_000], "<u4").tobytes()]))


def test_query_digests_match_tiktoken(spark, library_ids):
    expected = []
    for row in read_input_table("documents").to_pylist():
        token_bytes = library_ids(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_bytes, row["text"].encode())
        )
        expected.append((row["doc_id"], len(token_bytes) // 4, *digests))
    result = queries.token_round_trips(spark, data_dir("sf0.01"))
    assert sorted(result.collect()) == sorted(expected)
