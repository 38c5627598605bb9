import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from partpulse.llm.chunks import get_tokenizer_path
from partpulse.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_sequences,
)
from partpulse.llm.queries import packed_documents, read_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, frame


@pytest.fixture(scope="module")
def tokenizer_path():
    return get_tokenizer_path("byte_bpe_50k.json")


def expected_pieces(path, rows, max_length):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece_idx, end in enumerate(reversed(range(len(ids), 0, -max_length))):
            start = max(end - max_length, 0)
            yield doc_id, piece_idx, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def collect_sequence_tokens(rows):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    return token_counts


def reference_bin_packing(lengths, capacity):
    residuals, limits = [], capacity.limits
    for length in lengths:
        demand = np.array([length, 1, min(length**2, limits[2])])
        norms = [
            ((((residual - demand) / limits) ** 2 * capacity.weights).sum(), bin_idx)
            for bin_idx, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        if not norms:
            residuals.append(limits.copy())
        bin_idx = min(norms)[1] if norms else len(residuals) - 1
        yield bin_idx, limits[0] - residuals[bin_idx][0]
        residuals[bin_idx] -= demand


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 32), max_size=80),
    st.integers(1, 6),
    st.sampled_from([0.1, 0.4, 1.0]),
    st.sampled_from([(1, 0.001, 0.001), (1, 1, 1), (0, 0, 1)]),
)
def test_batched_best_fit_matches_sequential_reference(
    lengths, max_documents, attention, weights
):
    capacity = SequenceCapacity(32, max_documents, attention, weights)
    lengths = sorted(lengths)[::-1]
    actual = best_fit(np.array(lengths, np.int64), capacity)
    assert list(zip(*actual)) == list(reference_bin_packing(lengths, capacity))


def test_best_fit_enforces_each_capacity_limit():
    def assign_sequence_ids(**limits):
        return best_fit(np.array([4, 4, 1, 1]), SequenceCapacity(**limits))[0].tolist()

    assert assign_sequence_ids(tokens=10) == [0, 0, 0, 0]
    assert assign_sequence_ids(tokens=9) == [0, 0, 0, 1]
    assert assign_sequence_ids(tokens=10, documents=2) == [0, 0, 1, 1]
    assert assign_sequence_ids(tokens=10, attention=0.25) == [0, 1, 0, 0]


def test_packed_sequences_match_tokenizer_ids(spark, tokenizer_path):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64]
    docs = documents(spark, texts).withColumns({"pieces": lit(1), "length": lit(2)})
    packed_df = pack_sequences(
        split_into_pieces(docs, tokenizer_path, 64),
        SequenceCapacity(64),
        group_pieces=300,
    )
    expected = list(expected_pieces(tokenizer_path, enumerate(texts), 64))
    rows = packed_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert max(collect_sequence_tokens(rows).values()) == 64
    unpacked = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.documents, row.offsets, [*row.offsets[1:], 64]
        )
    ]
    assert to_multiset(unpacked) == to_multiset(
        (piece[0], piece[4]) for piece in expected
    )


def test_duplicate_pieces_are_packed_and_invalid_lengths_are_unassigned(spark):
    rows = [(1, 0, 5)] * 3 + [(None, 0, 5), (2, 0, None), (3, 0, 11)]
    pieces_df = frame(spark, rows, doc_id="bigint", piece="int", length="bigint")
    pieces_df = pieces_df.withColumns(
        {name: lit("own") for name in ("offset", "row", "own")}
    )
    packed_df = pack_sequences(pieces_df, SequenceCapacity(10))
    assert list(
        collect_sequence_tokens(packed_df.dropna(subset="offset").collect()).values()
    ) == [10, 10]
    assert sorted(
        row.doc_id for row in packed_df.filter("sequence_id IS NULL").collect()
    ) == [2, 3]


def test_handles_empty_input(spark, tokenizer_path):
    assert (
        assemble_sequences(
            pack_sequences(split_into_pieces(documents(spark, []), tokenizer_path))
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        split_into_pieces(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))


def test_query_packing_is_near_optimal(spark, corpus_dir, tokenizer_path):
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (*p[:4], zlib.crc32(p[4])) for p in expected_pieces(tokenizer_path, docs, 2048)
    ]
    rows = packed_documents(spark, corpus_dir).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    token_counts = collect_sequence_tokens(rows)
    assert max(token_counts.values()) <= 2048
    assert len(token_counts) <= math.ceil(sum(token_counts.values()) / 2048) + 1
