import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.packing import (
    TextEncoder,
    TournamentTree,
    assemble_sequences,
    pack_documents,
)
from skyledger.llm.tables import tokenizer_file
from skyledger.session import materialize
from tests.comparison import data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_CHARACTERS,
    make_docs_df,
    read_input_table,
    random_words,
    with_clashing_columns,
)


def reference_token_bytes(tokenizer, text, *suffix_ids):
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, *suffix_ids], "<u4").tobytes()


def assert_contiguous(pieces, key_col, offset_col):
    """Assert that each key's pieces are contiguous from offset 0; return total length per key."""
    lengths = {}
    for row in sorted(pieces, key=lambda row: row[offset_col]):
        assert row[offset_col] == lengths.get(row[key_col], 0)
        lengths[row[key_col]] = row[offset_col] + row["length"]
    return lengths


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = tokenizer_file(request.param).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def test_tournament_tree_matches_linear_first_fit():
    rng = random.Random(0)
    tree = TournamentTree(100)
    bin_loads = [0] * 900
    for size in rng.choices(range(1, 101), k=900):
        bin_index = next(n for n, load in enumerate(bin_loads) if load + size <= 100)
        assert tree.first_fit(size) == (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += size


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_CHARACTERS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [reference_token_bytes(reference_tokenizer, text) for text in texts]
    assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


def test_packs_every_token_once_regardless_of_partitioning(spark, path):
    texts = [*EDGE_CASE_TEXTS, *(" ".join(random_words(n, n % 40)) for n in range(200))]
    docs = with_clashing_columns(
        make_docs_df(spark, [*enumerate(texts), (None, "no id")])
    )
    options = {"end_id": 7, "sequence_length": 64, "group_documents": 50}
    packed_df = materialize(pack_documents(docs, path, **options))
    pieces = sorted(packed_df.collect(), key=lambda row: row["start"])
    assert set(pack_documents(docs.coalesce(1), path, **options).collect()) == set(
        pieces
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 9, 64).collect()
    }
    lengths = assert_contiguous(pieces, "sequence_id", "offset")
    assert {
        sequence_id: row.n_tokens for sequence_id, row in sequences.items()
    } == lengths
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * (
            64 - row.n_tokens
        )
    reconstructed = dict.fromkeys([*range(len(texts)), None], b"")
    for row in pieces:
        reconstructed[row.doc_id] += sequences[row.sequence_id].ids[4 * row.offset :][
            : 4 * row.length
        ]
    reference_tokenizer = Tokenizer.from_file(str(path))
    assert list(reconstructed.values()) == [
        reference_token_bytes(reference_tokenizer, t, 7) for t in [*texts, "no id"]
    ]


def test_duplicate_rows_and_empty_table(spark, path):
    pieces = pack_documents(make_docs_df(spark, [(1, "the")] * 3), path, 1).collect()
    assert sorted((row.sequence_id, row.offset) for row in pieces) == [
        (0, 0),
        (0, 2),
        (0, 4),
    ]
    assert pack_documents(make_docs_df(spark, []), path, 1).isEmpty()


def test_query_packs_reference_token_ids_with_low_padding(spark, path):
    reference_tokenizer = Tokenizer.from_file(str(path))
    documents = read_input_table("documents").to_pylist()
    token_bytes = {
        row["doc_id"]: reference_token_bytes(reference_tokenizer, row["text"], 1)
        for row in documents
    }
    pieces = queries.packed_pieces(spark, data_dir("sf0.01")).collect()
    assert assert_contiguous(pieces, "doc_id", "start") == {
        n: len(b) // 4 for n, b in token_bytes.items()
    }
    for row in pieces:
        assert row.doc_tokens == len(token_bytes[row.doc_id]) // 4
        assert row.ids_crc32 == zlib.crc32(
            token_bytes[row.doc_id][4 * row.start :][: 4 * row.length]
        )
    lengths = assert_contiguous(pieces, "sequence_id", "offset").values()
    assert max(lengths) == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)
