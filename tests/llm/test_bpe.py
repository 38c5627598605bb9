import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from partpulse.llm import bpe
from partpulse.llm.chunks import SPLIT_PATTERN, ChunkEncoder, get_tokenizer_path
from partpulse.llm.queries import read_table, token_digests
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose
from tests.support import to_multiset

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encoders(ranks):
    return (
        ChunkEncoder(bpe.TreeEncoder(ranks).encode_chunks),
        make_tiktoken_encoding(ranks).encode_ordinary,
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.text("astlreZ'1.é日 \n\t  \u0085\x1c€", max_size=25), min_size=1))
def test_chunked_encoding_matches_tiktoken(encoders, texts):
    chunk_encoder, reference_encoder = encoders
    ids, bounds = chunk_encoder(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == list(
        map(reference_encoder, texts)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True),
    st.text("ab", max_size=150),
)
def test_tree_encoder_matches_tiktoken_for_any_merge_order(tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + i for i, token in enumerate(tokens)
    }
    expected = pack_token_ids(make_tiktoken_encoding(ranks).encode_ordinary(text))
    assert bpe.TreeEncoder(ranks).encode_chunks([text]) == [expected]


def test_join_cascades_merges_through_earlier_tokens():
    pairs = [b"gh", b"fg", b"ef", b"de", b"cd", b"bc", b"ab"]
    encoder = bpe.TreeEncoder(
        SINGLE_BYTE_RANKS | {pair: 256 + i for i, pair in enumerate(pairs)}
    )
    left = encoder.reduce(b"abcdefg")
    assert left == (b"a", b"bc", b"de", b"fg")
    assert encoder.join(left, (b"h",)) == (b"ab", b"cd", b"ef", b"gh")
    assert encoder.join(left, ()) == encoder.join((), left) == left


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, encoders):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(random.Random(1), 10_000).replace(" ", ""),
    ]
    docs = documents(spark, texts).withColumns({"ids": lit(1), "decoded": lit(2)})
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        expected = encoders[1](row.text or "")
        assert (row.ids, row.n_tokens) == (pack_token_ids(expected), len(expected))
        assert row.decoded == (row.text or "").encode()


def test_decode_handles_unknown_ids_nulls_and_empty_input(spark, ranks):
    df = spark.createDataFrame([(pack_token_ids([1, 10**9]),), (None,)], "ids binary")
    assert [row.decoded for row in bpe.decode(df, ranks).collect()] == [None, b""]
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []


def test_query_matches_tiktoken(spark, corpus_dir, encoders):
    expected = []
    for row in read_table(spark, corpus_dir, "documents").collect():
        ids = encoders[1](row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row.text.encode())
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert to_multiset(token_digests(spark, corpus_dir).collect()) == to_multiset(
        expected
    )
