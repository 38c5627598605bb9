"""SimHash text fingerprints and near-duplicate grouping by Hamming distance.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku, Jain
and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

import math
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, conv, cos, greatest, lit, substring

from partpulse.llm.batches import binary_to_matrix, map_groups, with_computed_columns
from partpulse.llm.linking import (
    EDGE_SCHEMA,
    Buckets,
    connect_tiles,
    spanning_edges,
    with_group_id,
)
from partpulse.llm.words import mix64, word_shingles
from partpulse.operators.components import contract_edges
from partpulse.sources.scratch import materialize

BITS = 128

_HEX_DIGITS = BITS // 4
# Lookup table from a byte value to the votes of its eight bits: +1 if set, otherwise -1.
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def with_fingerprint(
    documents: DataFrame,
    text_column: str = "text",
    output_column: str = "fingerprint",
    shingle_words: int = 5,
) -> DataFrame:
    """Add the 128-bit SimHash fingerprint of each text as a hex string.

    Terms are word shingles, weighted by ``floor(log2(count)) + 1`` so that a repeated line cannot
    dominate the fingerprint. Tied bits are 0, so null and blank texts get an all-zero fingerprint.
    """
    kernel = partial(_compute_fingerprints, shingle_words)
    return with_computed_columns(
        documents, {output_column: "string"}, kernel, text_column
    )


def hamming_distance(left: str, right: str) -> Column:
    """Return the number of bits that differ between two fingerprint columns."""

    def parse_chunk(column: str, start: int) -> Column:
        return conv(substring(column, start, 8), 16, 10).cast("bigint")

    return sum(
        bit_count(parse_chunk(left, i).bitwiseXOR(parse_chunk(right, i)))
        for i in range(1, _HEX_DIGITS, 8)
    )


def estimate_cosine_similarity(left: str, right: str) -> Column:
    """Estimate the cosine similarity of two texts from their fingerprints, clamped to [0, 1]."""
    return greatest(cos(hamming_distance(left, right) * (math.pi / BITS)), lit(0.0))


def hamming_groups(
    df: DataFrame,
    radius: int = 6,
    num_blocks: int = 8,
    id_column: str = "doc_id",
    fingerprint_column: str = "fingerprint",
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return each distinct fingerprint with ``group_id``, the minimum id in its connected component.

    Two fingerprints are connected if they differ in at most ``radius`` bits. When split into
    ``num_blocks`` blocks, they then match on at least ``num_blocks - radius`` of them. One hash
    table is built for each combination of that many blocks, so every such pair shares a bucket.
    More blocks give more tables with smaller buckets. Rows with a null id or fingerprint are dropped.
    """
    if not 0 <= radius < num_blocks <= _HEX_DIGITS:
        raise ValueError(f"need more blocks than the radius, and at most {_HEX_DIGITS}")
    fingerprints = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(fingerprint_column).alias("digits"),
    )
    distinct_df = materialize(
        fingerprints.dropna().groupBy("digits").agg(F.min("id").alias("id"))
    )
    block_bounds = pairwise(
        _HEX_DIGITS * block // num_blocks for block in range(num_blocks + 1)
    )
    block_exprs = [
        f"substring(digits, {start + 1}, {end - start})" for start, end in block_bounds
    ]
    tables = enumerate(combinations(block_exprs, num_blocks - radius))
    bucket_keys = ", ".join(
        f"xxhash64({table_id}, {', '.join(key_blocks)})"
        for table_id, key_blocks in tables
    )
    entries = distinct_df.selectExpr(
        f"explode(array({bucket_keys})) AS bucket", "id", "1L AS weight"
    )
    buckets = Buckets(entries, bucket_rows)
    bits_df = distinct_df.selectExpr("id", "unhex(digits) AS bits")

    def find_edges(tiles: DataFrame) -> DataFrame:
        return map_groups(
            tiles.join(bits_df, "id"),
            EDGE_SCHEMA,
            partial(_link_near_fingerprints, radius),
            "tile",
            "id",
        )

    components = contract_edges(find_edges(buckets.first_tiles()))
    if buckets.any_crowded:
        components = contract_edges(
            components.union(find_edges(buckets.remaining_tiles(components)))
        )
    grouped_df = with_group_id(distinct_df, "id", components, "group_id")
    return grouped_df.select(col("digits").alias(fingerprint_column), "group_id")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> tuple[list[str]]:
    terms = word_shingles(texts, shingle_words)
    weights = np.floor(np.log2(terms.counts)) + 1
    bin_offsets = terms.owners * 256
    term_bytes = (
        np.stack([terms.hashes, mix64(terms.hashes)], axis=1)
        .astype("<u8")
        .view(np.uint8)
    )
    # Summing weights by byte value accumulates the votes for eight bits in one pass over the terms.
    histograms = (
        np.bincount(bin_offsets + byte, weights, len(texts) * 256)
        for byte in term_bytes.T
    )
    votes = np.hstack([histogram.reshape(-1, 256) @ _VOTES for histogram in histograms])
    return ([row.tobytes().hex() for row in np.packbits(votes > 0, axis=1)],)


def _link_near_fingerprints(
    radius: int, tiles: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    halves = binary_to_matrix(tiles["bits"], np.uint64).T

    def is_within_radius(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            sum(np.bitwise_count(half[left] ^ half[right]) for half in halves) <= radius
        )

    return spanning_edges(
        tiles["id"].to_numpy(), connect_tiles(tiles, is_within_radius)
    )
