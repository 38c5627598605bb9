import random
from collections import defaultdict
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from partpulse.llm.chosen_path import ChosenPathForest
from partpulse.llm.linking import Buckets
from partpulse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from partpulse.llm.queries import near_duplicate_documents
from partpulse.llm.words import word_shingles
from partpulse.statements import load_statement
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_connected_components,
    prose,
)
from tests.support import to_multiset, frame


def brute_force_clusters(texts, threshold_pct=75):
    words = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    component_ids = reference_connected_components(list(range(len(texts))), edges)
    return [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


def generate_duplicate_clusters():
    """Generate near-duplicates, sliding windows, texts sharing a passage, and exact duplicates."""
    rng = random.Random(1)
    base = prose(rng, 120)
    passage = prose(rng, 60)
    chain_words = prose(rng, 400).split()
    texts = [replace_random_words(rng, base, rng.randint(0, 6)) for _ in range(150)]
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [f"{prose(rng, rng.randint(5, 60))} {passage}" for _ in range(150)]
    texts += [base.upper()] * 100
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("node_shingles", [1 << 18, 1 << 13])
def test_groups_match_brute_force_regardless_of_node_size_limit(spark, node_shingles):
    texts = generate_duplicate_clusters() + EDGE_CASE_TEXTS * 2
    result_df = near_duplicate_groups(
        documents(spark, texts), node_shingles=node_shingles
    )
    assert to_multiset(result_df.collect()) == to_multiset(brute_force_clusters(texts))


def test_groups_match_brute_force_with_oversized_nodes_at_max_depth(spark):
    texts = generate_duplicate_clusters()
    forest = ChosenPathForest(threshold_pct=80, depth=1)
    result_df = near_duplicate_groups(
        documents(spark, texts), forest, node_shingles=1 << 12
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_clusters(texts, 80)
    )


def test_jaccard_threshold_is_inclusive(spark):
    rng, texts = random.Random(2), []
    for shared_shingles in [75, 74] * 500:
        words = prose(rng, 104).split()
        texts += [" ".join(words), " ".join(words[: shared_shingles + 4])]
    duplicates_df = near_duplicate_groups(documents(spark, texts)).filter("NOT kept")
    assert sorted(row.doc_id for row in duplicates_df.collect()) == list(
        range(1, 2_000, 4)
    )


def test_sketch_collision_rate_approximates_jaccard_similarity():
    rng = random.Random(3)
    full_texts = [prose(rng, 104) for _ in range(200)]
    prefixes = [" ".join(text.split()[:79]) for text in full_texts]
    for tokens in ChosenPathForest().embed(
        word_shingles(pa.array(full_texts + prefixes), 5)
    ):
        assert (tokens[:200] == tokens[200:]).mean() == pytest.approx(0.75, abs=0.02)


def test_higher_recall_requires_more_trees():
    low_recall = ChosenPathForest(recall=0.9)
    high_recall = ChosenPathForest()
    assert low_recall.trees < high_recall.trees
    assert high_recall.loss(high_recall.trees, high_recall.depth) <= 0.001
    assert high_recall.loss(high_recall.trees - 1, high_recall.depth) > 0.001
    assert high_recall.loss(high_recall.trees, 1) < 1e-6


def test_oversized_bucket_tiles_are_bounded_and_cover_all_unlinked_pairs(spark):
    members = ((1, i, 1) for i in range(600))
    buckets = Buckets(
        frame(spark, members, bucket="bigint", id="bigint", weight="bigint"), 40
    )
    edges_df = spark.range(1, 500).selectExpr("id AS high", "0L AS low")
    tiles = defaultdict(list)
    for row in buckets.remaining_tiles(edges_df).collect():
        tiles[row.tile].append(row.id)
    covered_pairs = {
        pair for ids in tiles.values() for pair in combinations(sorted(ids), 2)
    }
    assert covered_pairs >= {
        (low, high) for high in range(500, 600) for low in range(high)
    }
    assert max(map(len, tiles.values())) <= 100


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(7, "a b"), (7, "a b"), (9, "A  b"), (None, "a b"), (3, None), (4, None)]
    docs = frame(spark, rows, doc_id="bigint", text="string")
    docs = docs.withColumns(
        {name: lit("own") for name in ("id", "kept", "component_id")}
    )
    expected = [(7, 1, 7, True)] * 2 + [(9, 1, 7, False), (None, 1, None, True)]
    expected += [(3, 0, 3, True), (4, 0, 4, True)]
    assert to_multiset(near_duplicate_groups(docs).collect()) == to_multiset(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id").collect()) == to_multiset(
        [(7,), (None,), (3,), (4,)]
    )


def test_deduplication_aggregates_only_when_ids_are_duplicated(spark):
    deduplicated_df = drop_near_duplicates(documents(spark, ["a b", "c d", "a b"]))
    assert (
        "Aggregate"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        [(0, "a b"), (1, "c d")]
    )
    rows = [(None, "a"), (None, "b"), (1, "c"), (1, "d")]
    duplicate_ids_df = frame(
        spark, [*rows * 2, (2, "e")], doc_id="bigint", text="string"
    )
    assert to_multiset(drop_near_duplicates(duplicate_ids_df).collect()) == to_multiset(
        [*rows, (2, "e")]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
        expected = conn.sql(load_statement("near_duplicate_documents")).fetchall()
    assert to_multiset(
        near_duplicate_documents(spark, corpus_dir).collect()
    ) == to_multiset(expected)
