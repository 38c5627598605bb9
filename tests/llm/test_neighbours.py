import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from partpulse.llm.multi_index import MultiIndex, compute_binary_codes, learn_rotation
from partpulse.llm.neighbours import build_index
from partpulse.llm.queries import nearest_embeddings, read_table


def table(spark, ids, vectors):
    columns = pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def recall(rows, matrix, query_ids):
    """Return recall@5 against exact search, asserting that scores and ranks are correct."""
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = normalized @ normalized[query_id]
        cosines[query_id] = -2
        neighbours = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(abs(row.score - cosines[row.vec_id]) < 1e-12 for row in neighbours)
        hits += len({row.vec_id for row in neighbours} & set(np.argsort(-cosines)[:5]))
    return hits / (5 * len(query_ids))


def test_probe_finds_all_codes_within_hamming_radius():
    codes = np.random.default_rng(1).integers(0, 1 << 16, (2_000, 4)).astype("<u2")
    index, queries = MultiIndex(codes), codes[:5]
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    retrieved = np.zeros(distances.shape, bool)
    for radius in range(65):
        query_idx, code_idx = index.probe(queries, radius)
        assert (
            index.distances(queries, query_idx, code_idx)
            == distances[query_idx, code_idx]
        ).all()
        retrieved[query_idx, code_idx] = True
        assert retrieved[distances <= radius].all()
        assert radius > 10 or retrieved.mean() < 0.02


def test_learned_rotation_is_orthogonal_and_reduces_quantization_error():
    vectors = np.random.default_rng(2).standard_normal((500, 64))
    initial = learn_rotation(vectors, 64, steps=0)
    learned = learn_rotation(vectors, 64)
    assert np.allclose(learned @ learned.T, np.eye(64))
    assert np.abs(vectors @ learned).mean() > 1.03 * np.abs(vectors @ initial).mean()
    assert compute_binary_codes(vectors, learned).shape == (500, 4)


@pytest.mark.parametrize(("dimensions", "spread"), [(64, 100.0), (300, 0.5), (3, 1.0)])
def test_recall_across_multiple_shards_and_blocks(spark, dimensions, spread):
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((20, dimensions))[np.arange(1_500) % 20]
    matrix = centroids + spread * rng.standard_normal(centroids.shape)
    vectors_df = table(spark, range(1_500), list(matrix))
    index = build_index(vectors_df, max_training_rows=300)
    result_df = index.search(
        vectors_df.filter("vec_id % 3 = 0"), shard_values=400 * max(dimensions, 64)
    )
    assert (
        index.count == 1_500
        and recall(result_df.collect(), matrix, range(0, 1_500, 3)) >= 0.95
    )


def test_ties_across_shards_are_broken_by_lowest_id(spark):
    vectors_df = table(spark, range(200), [[1.0, 2.0]] * 200)
    result_df = (
        build_index(vectors_df).search(vectors_df, shard_values=8 * 64).drop("score")
    )
    lowest_ids = {
        query_id: [i for i in range(6) if i != query_id][:5] for query_id in range(200)
    }
    expected = [
        (q, rank, i) for q, ids in lowest_ids.items() for rank, i in enumerate(ids, 1)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_invalid_vectors_are_excluded_and_ties_are_broken_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    valid = [[1.0, 0.0]] * 8 + [[1e300, 0.0], [-1.0, 0.0]]
    vectors_df = table(spark, [*range(17), 8, None], [*invalid, *valid, *valid[:2]])
    vectors_df = vectors_df.withColumns(
        {name: lit("own") for name in ("id", "code", "rank")}
    )
    rows = (
        build_index(vectors_df)
        .search(vectors_df, k=20)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert {row.query_id for row in rows} == set(range(7, 17))
    expected = [(i, 1.0) for i in (7, 8, 10, 11, 12, 13, 14, 15)] + [(16, -1.0)]
    assert [(row.vec_id, row.score) for row in rows if row.query_id == 9] == expected


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]]])
def test_search_without_candidates_returns_no_rows(spark, vectors):
    vectors_df = table(spark, range(len(vectors)), vectors)
    assert build_index(vectors_df).search(vectors_df).collect() == []


def test_query_recall_is_at_least_90_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embedding_rows = (
        read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    )
    matrix = np.array([r.embedding for r in embedding_rows])
    result_df = nearest_embeddings(spark, data_dir)
    assert recall(result_df.collect(), matrix, range(0, len(matrix), 50)) >= 0.9
