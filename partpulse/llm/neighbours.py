"""Approximate nearest neighbour search by cosine similarity, over a sharded binary multi-index.

Rows are hash-partitioned into shards by id, so heavily duplicated vectors cause no skew. Each block
of queries is searched against every shard. Within a shard, the Hamming radius grows until it very
likely covers any vector nearer than the current matches, and every code within it is reranked. One
work unit (``visit``) searches a query block against a group of shards (``tour``) in order
(``turn``), so matches from one shard reduce the search radius for the next.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, mode, size

from partpulse.llm.batches import (
    binary_to_matrix,
    map_slices,
    matrix_to_binary,
    run_bounds,
    with_computed_columns,
)
from partpulse.llm.multi_index import (
    SUBSTRING,
    SUBSTRING_BITS,
    MultiIndex,
    compute_binary_codes,
    learn_rotation,
)
from partpulse.llm.sampling import sample
from partpulse.operators.ordering import top_n
from partpulse.sources.scratch import materialize_with_metric

# Number of vector components per shard, and the maximum per reranking step.
SHARD_VALUES = 1 << 21
_RERANKED_VALUES = 1 << 19
_QUERY_BATCH_SIZE = 32
# A work unit holds one shard in memory at a time, plus a query block the size of a few shards.
_MAX_SHARDS_PER_PROBE = 16
_MAX_BLOCK_SHARDS = 4

_MATCHES_SCHEMA = {"query_id": "bigint", "vec_id": "bigint", "score": "double"}


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``rows`` (``id``, ``vector``, ``code``), their count and the encoding rotation."""

    rows: DataFrame
    count: int
    rotation: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.95,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_values: int = SHARD_VALUES,
    ) -> DataFrame:
        """Return up to ``k`` matches per ``query_id``: ``rank``, ``vec_id`` and cosine ``score``.

        ``recall`` is the target probability of finding the k-th nearest neighbour; it is higher for
        nearer ones. Ties are broken by lowest id, and rows with the query's own id are excluded.
        Queries that are not valid for indexing return no rows.
        """
        encoded_queries, num_queries = _encode(
            _filter_valid_vectors(queries, id_column, vector_column), self.rotation
        )
        rows_per_shard = max(shard_values // max(len(self.rotation), 64), 1)
        num_shards = max(math.ceil(self.count / rows_per_shard), 1)
        shards_per_group = min(math.isqrt(num_shards), _MAX_SHARDS_PER_PROBE)
        num_shard_groups = math.ceil(num_shards / shards_per_group)
        num_blocks = max(
            math.ceil(
                num_queries
                / (rows_per_shard * min(shards_per_group, _MAX_BLOCK_SHARDS))
            ),
            1,
        )
        index_rows = self.rows.selectExpr(
            "*",
            f"explode(sequence(0L, {num_blocks - 1}L)) AS block",
            f"pmod(xxhash64(id), {num_shard_groups}) AS tour",
            f"1 + pmod(hash(id), {shards_per_group}) AS turn",
        )
        query_rows = encoded_queries.selectExpr(
            "*",
            f"pmod(xxhash64(id), {num_blocks}) AS block",
            f"explode(sequence(0L, {num_shard_groups - 1}L)) AS tour",
            "0 AS turn",
        )
        work_units = index_rows.union(query_rows).selectExpr(
            f"block * {num_shard_groups} + tour AS visit", "* EXCEPT (block, tour)"
        )
        partitioned = work_units.repartition("visit").sortWithinPartitions(
            "visit", "turn"
        )
        matches = map_slices(
            partitioned,
            _MATCHES_SCHEMA,
            partial(_probe_shards, k, NormalDist().inv_cdf(recall)),
        )
        ranked = top_n(matches, k, [desc("score"), "vec_id"], ["query_id"], "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame,
    bits: int = 256,
    max_training_rows: int = 4_096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Learn the rotation from up to ``max_training_rows`` rows and index each distinct valid row.

    A row is valid if it has an id and a vector of the most common dimension that is not all zeros
    and has no null or non-finite component.
    """
    if bits <= 0 or bits % 64:
        raise ValueError("bits must be a multiple of 64")
    valid_rows = _filter_valid_vectors(vectors, id_column, vector_column)
    dimension = valid_rows.agg(mode(size("vector"), deterministic=True)).first()[0]
    training_sample = sample(
        valid_rows.filter(size("vector") == dimension), max_training_rows, "id"
    ).toArrow()
    matrix, norms = (
        _scale_vectors(training_sample["vector"])
        if dimension
        else (np.ones((1, 1)), np.ones(1))
    )
    rotation = learn_rotation(matrix / norms[:, None], bits)
    return VectorIndex(*_encode(valid_rows, rotation), rotation)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    projected = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = "forall(vector, x -> (abs(x) < double('inf')) IS TRUE)"
    return projected.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _encode(df: DataFrame, rotation: np.ndarray) -> tuple[DataFrame, int]:
    def encode_batch(vectors: pa.Array) -> tuple[pa.Array]:
        return (
            matrix_to_binary(
                compute_binary_codes(_scale_vectors(vectors)[0], rotation)
            ),
        )

    deduplicated = df.filter(size("vector") == len(rotation)).distinct()
    encoded = with_computed_columns(
        deduplicated, {"code": "binary"}, encode_batch, "vector"
    )
    return materialize_with_metric(encoded, F.count("*"))


def _scale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as doubles, scaled by powers of two to avoid overflow, and their norms."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


class _Vectors:
    def __init__(self, batch: pa.RecordBatch) -> None:
        self.ids = batch["id"].to_numpy()
        self.codes = binary_to_matrix(batch["code"], SUBSTRING)
        self.matrix, self.norms = _scale_vectors(batch["vector"])


class _TopKSearch:
    """Tracks each query's top ``k`` matches and the Hamming radius that could hold better ones."""

    def __init__(self, queries: _Vectors, k: int, margin: float) -> None:
        self._queries = queries
        self._k = k
        self._margin = margin
        self._bits = queries.codes.shape[1] * SUBSTRING_BITS
        self._reach = np.full(len(queries.ids), float(self._bits))
        self._best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    @property
    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self._queries.ids[self._best[0]], *self._best[1:]

    def probe(self, shard: _Vectors, index: MultiIndex) -> None:
        queries = self._queries
        seen = queries.ids[:, None] == shard.ids
        for radius in range(self._bits + 1):
            active_queries = np.flatnonzero(self._reach >= radius)
            if not len(active_queries):
                break
            query_idx, row_idx = index.probe(queries.codes[active_queries], radius)
            is_new = ~seen[active_queries[query_idx], row_idx]
            query_idx = active_queries[query_idx[is_new]]
            row_idx = row_idx[is_new]
            seen[query_idx, row_idx] = True
            in_radius = (
                index.distances(queries.codes, query_idx, row_idx)
                <= self._reach[query_idx]
            )
            query_idx = query_idx[in_radius]
            row_idx = row_idx[in_radius]
            if len(row_idx):
                self._keep_best(
                    query_idx,
                    shard.ids[row_idx],
                    _cosine_similarities(queries, query_idx, shard, row_idx),
                )

    def _keep_best(self, *candidates: np.ndarray) -> None:
        query_idx, ids, scores = map(np.concatenate, zip(self._best, candidates))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._best = query_idx[top_k], ids[top_k], scores[top_k]
        # Each bit differs with probability angle / pi, so the Hamming distance is binomial.
        flip_prob = np.arccos(np.clip(scores[kth], -1, 1)) / np.pi
        stddev = np.sqrt(self._bits * flip_prob * (1 - flip_prob))
        self._reach[query_idx[kth]] = self._bits * flip_prob + self._margin * stddev + 1


def _probe_shards(
    k: int, margin: float, parts: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the matches of each work unit. Its queries come first (``turn`` 0), then its shards."""
    for _, batches in groupby(_rebatch_by_turn(parts), lambda batch: batch["visit"][0]):
        searches = []
        for batch in batches:
            if batch["turn"][0].as_py() == 0:
                starts = range(0, len(batch), _QUERY_BATCH_SIZE)
                query_batches = (
                    _Vectors(batch.slice(start, _QUERY_BATCH_SIZE)) for start in starts
                )
                searches = [
                    _TopKSearch(queries, k, margin) for queries in query_batches
                ]
            elif searches:
                shard = _Vectors(batch)
                index = MultiIndex(shard.codes)
                for search in searches:
                    search.probe(shard, index)
        yield from (search.matches for search in searches)


def _rebatch_by_turn(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_keys(batch: pa.RecordBatch) -> np.ndarray:
        return (
            batch["visit"].to_numpy() * (_MAX_SHARDS_PER_PROBE + 1)
            + batch["turn"].to_numpy()
        )

    slices = (
        part[start:end]
        for part in parts
        for start, end in pairwise(run_bounds(get_keys(part)))
    )
    return (
        pa.concat_batches(list(group))
        for _, group in groupby(slices, lambda s: get_keys(s[:1])[0])
    )


def _cosine_similarities(
    queries: _Vectors, query_idx: np.ndarray, shard: _Vectors, row_idx: np.ndarray
) -> np.ndarray:
    num_chunks = len(row_idx) * shard.matrix.shape[1] // _RERANKED_VALUES + 1
    chunks = zip(
        np.array_split(query_idx, num_chunks), np.array_split(row_idx, num_chunks)
    )
    dot_products = np.concatenate(
        [(queries.matrix[q] * shard.matrix[r]).sum(axis=1) for q, r in chunks]
    )
    return dot_products / (queries.norms[query_idx] * shard.norms[row_idx])
