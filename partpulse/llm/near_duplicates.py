"""Near-duplicate document detection using a chosen-path similarity join.

1. Each document is reduced to MinHash tokens of its shingles. Identical sets are deduplicated.
2. The tokens route documents down independent trees until their nodes are small. A document that is
   alone in most of its first-level nodes is pruned, so a common line or footer causes no skew.
3. All pairs in a small node are compared by sketch. Candidate documents form a batch, and batches
   that many trees agree on are merged, so each text is shuffled to only a few tasks.
4. Within a batch, candidates are verified on the full sets. The resulting edges are then merged
   into connected components.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
)
from xxhash import xxh3_128_digest

from partpulse.llm.batches import (
    binary_to_matrix,
    map_groups,
    matrix_to_binary,
    run_bounds,
    with_computed_columns,
)
from partpulse.llm.chosen_path import SKETCH_TOKENS, ChosenPathForest
from partpulse.llm.linking import (
    EDGE_SCHEMA,
    Buckets,
    connect_tiles,
    spanning_edges,
    union_pairs,
    with_group_id,
)
from partpulse.llm.words import word_shingles
from partpulse.operators.components import contract_edges
from partpulse.operators.joins import aggregate_per_key
from partpulse.sources.scratch import materialize, materialize_with_metric

NODE_SHINGLES = 1 << 18

# Fixed weight added to each document's shingle count, which caps the documents in a small node.
_DOCUMENT_WEIGHT = 256
_NODES_PER_BATCH = 4
_MATRIX_COLUMNS = 1024

_SKETCH_SCHEMA = {
    "n_shingles": "bigint",
    "set_key": "binary",
    "nodes": "array<bigint>",
    "sketch": "binary",
}
_CANDIDATES_SCHEMA = {
    "first_id": "bigint",
    "ids": "array<bigint>",
    "weights": "array<bigint>",
}


def near_duplicate_groups(
    documents: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    node_shingles: int = NODE_SHINGLES,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (its group's lowest id) and ``kept``.

    Two documents are linked if the Jaccard similarity of their word shingles reaches the forest's
    threshold, and a group is a connected component. A text shorter than one shingle counts as a
    single shingle. Rows with a null or blank text, or a null id, are never linked. Rows that share
    an id are treated as one document. A node is small if it holds up to ``node_shingles`` shingles.
    """
    texts = documents.select(
        col(id_column).cast("bigint").alias("id"), col(text_column).alias("text")
    )
    sketched = with_computed_columns(
        texts, _SKETCH_SCHEMA, partial(_compute_sketches, forest, shingle_words), "text"
    )
    sketches = materialize(sketched.drop("text"))
    is_eligible = expr("id IS NOT NULL AND n_shingles > 0")
    eligible = sketches.filter(is_eligible)
    representatives = materialize(
        eligible.groupBy("set_key").agg(F.min("id").alias("id"))
    )
    weight = least(col("n_shingles") + _DOCUMENT_WEIGHT, lit(node_shingles // 4))
    candidate_ids = _find_candidate_ids(
        eligible.join(representatives, ["id", "set_key"], "left_semi"), forest
    )
    sets = eligible.select("id", "nodes", "sketch", weight.alias("weight"))
    sets = materialize(sets.join(candidate_ids, "id", "left_semi").distinct())

    component_edges = _build_component_edges(
        sets, texts, forest, shingle_words, node_shingles
    )
    set_components = with_group_id(
        representatives, "id", component_edges, "component_id"
    ).drop("id")
    ineligible = sketches.filter(~is_eligible).withColumn("component_id", col("id"))
    return (
        eligible.join(set_components, "set_key")
        .unionByName(ineligible)
        .selectExpr("id", "n_shingles", "component_id", "id <=> component_id AS kept")
        .withColumnRenamed("id", id_column)
    )


def drop_near_duplicates(
    documents: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one copy of the lowest-id document in each group from ``near_duplicate_groups``.

    Rows with a duplicate or null id are kept once per distinct text. Only those rows' texts are
    shuffled for this step, and the shuffle key includes the text so that a hot id causes no skew.
    """
    groups = near_duplicate_groups(
        documents, forest, shingle_words, id_column, text_column
    )
    by_id = groups.groupBy(col(id_column).alias("id"))
    id_stats = by_id.agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
    flagged_ids, has_repeated_ids = materialize_with_metric(
        id_stats.filter("NOT kept OR rows > 1"), bool_or("kept")
    )
    join_condition = documents[id_column] == flagged_ids["id"]
    if not has_repeated_ids:
        return documents.join(flagged_ids, join_condition, "left_anti")
    unique_rows = documents.filter(isnotnull(id_column)).join(
        flagged_ids, join_condition, "left_anti"
    )
    rows_to_dedupe = documents.join(
        flagged_ids.filter("kept"), join_condition, "left_semi"
    )
    rows_to_dedupe = rows_to_dedupe.union(documents.filter(isnull(id_column)))
    return unique_rows.union(rows_to_dedupe.dropDuplicates([id_column, text_column]))


def _find_candidate_ids(sets: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Return the ids of sets that share enough first-level nodes with others to be candidates."""
    members = (
        sets.select("id", "nodes").distinct().selectExpr("id", "explode(nodes) AS node")
    )
    shared_nodes = aggregate_per_key(members, ["node"], count("*").alias("n")).filter(
        "n > 1"
    )
    counts = members.join(shared_nodes, "node", "left_semi").groupBy("id").count()
    return counts.filter(col("count") >= forest.min_shared_nodes).select("id")


def _build_component_edges(
    sets: DataFrame,
    texts: DataFrame,
    forest: ChosenPathForest,
    shingle_words: int,
    node_shingles: int,
) -> DataFrame:
    """Return edges from each linked set to the lowest id of its connected component."""
    buckets = Buckets(
        sets.selectExpr("explode(nodes) AS bucket", "id", "weight"), node_shingles
    )
    batches = materialize(
        _build_candidate_batches(buckets.first_tiles(), sets, forest, node_shingles)
    )
    required_ids = batches.select("id").union(buckets.crowded.select("id")).distinct()
    texts = materialize(texts.join(required_ids, "id", "left_semi").distinct())
    verify = partial(_verify_candidates, forest.threshold_pct, shingle_words)

    def compute_edges(batches: DataFrame) -> DataFrame:
        return map_groups(batches.join(texts, "id"), EDGE_SCHEMA, verify, "batch", "id")

    component_edges = contract_edges(compute_edges(batches))
    if not buckets.any_crowded:
        return component_edges
    splits = (
        partial(_expand_to_child_nodes, sets, forest.fan_out(level))
        for level in range(2, forest.depth + 1)
    )
    batches = _build_candidate_batches(
        buckets.remaining_tiles(component_edges, splits), sets, forest, node_shingles
    )
    return contract_edges(component_edges.union(compute_edges(batches)))


def _expand_to_child_nodes(
    sets: DataFrame, fan_out: int, members: DataFrame
) -> DataFrame:
    """Assign each member to one child node for each sketch token that its node selects."""
    choices = explode(lit(list(range(fan_out))))
    token_expr = f"substring(sketch, int(pmod(xxhash64(bucket, choice), {SKETCH_TOKENS})) + 1, 1)"
    sketched = members.join(sets.select("id", "sketch"), "id").withColumn(
        "choice", choices
    )
    return sketched.withColumn(
        "bucket", expr(f"xxhash64(bucket, choice, {token_expr})")
    )


def _build_candidate_batches(
    tiles: DataFrame, sets: DataFrame, forest: ChosenPathForest, node_shingles: int
) -> DataFrame:
    """Return ``batch`` and ``id`` such that each pair in a tile with similar sketches shares a batch."""
    sketched = tiles.join(sets.drop("nodes"), "id")
    candidates = map_groups(
        sketched,
        _CANDIDATES_SCHEMA,
        partial(_screen_candidates, forest.min_agreement),
        "tile",
        "id",
    )
    merge = partial(_merge, _NODES_PER_BATCH * node_shingles)
    merged = map_groups(candidates, {"ids": "array<bigint>"}, merge, "first_id", "ids")
    return merged.selectExpr("xxhash64(ids) AS batch", "ids").select(
        "batch", explode("ids").alias("id")
    )


def _compute_sketches(
    forest: ChosenPathForest, shingle_words: int, texts: pa.Array
) -> tuple:
    sets = word_shingles(texts, shingle_words)
    set_keys = [
        xxh3_128_digest(sets.hashes[start:end]) for start, end in pairwise(sets.bounds)
    ]
    nodes, sketches = forest.embed(sets)
    return sets.sizes, set_keys, list(nodes), matrix_to_binary(sketches)


def _screen_candidates(min_agreement: int, tiles: pa.RecordBatch) -> tuple:
    """Return candidate lists of the documents in each tile that are connected by similar sketches."""
    sketches = binary_to_matrix(tiles["sketch"], np.uint8)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (sketches[left] == sketches[right]).sum(
            axis=1, dtype=np.uint8
        ) >= min_agreement

    roots = connect_tiles(tiles, is_similar)
    rows = np.flatnonzero(np.bincount(roots)[roots] > 1)
    rows = rows[np.argsort(roots[rows], kind="stable")]
    bounds = run_bounds(roots[rows])
    ids, weights = (tiles[name].take(rows) for name in ("id", "weight"))
    return ids.take(bounds[:-1]), *(
        pa.ListArray.from_arrays(bounds, x) for x in (ids, weights)
    )


def _merge(capacity: int, suspects: pa.RecordBatch) -> tuple:
    """Merge candidate lists with the same ``first_id`` into batches, up to ``capacity`` in weight."""
    batches = []
    for start, end in pairwise(run_bounds(suspects["first_id"].to_numpy())):
        batches.append({})
        for row in suspects[start:end].to_pylist():
            weights = dict(zip(row["ids"], row["weights"]))
            if batches[-1] and sum((batches[-1] | weights).values()) > capacity:
                batches.append({})
            batches[-1] |= weights
    return (sorted({tuple(sorted(batch)) for batch in batches}),)


def _verify_candidates(
    threshold_pct: int, shingle_words: int, batches: pa.RecordBatch
) -> tuple:
    sets = word_shingles(batches["text"], shingle_words)
    roots = np.arange(len(batches))
    all_sizes = sets.sizes
    for start, end in pairwise(run_bounds(batches["batch"].to_numpy())):
        sizes = all_sizes[start:end]
        batch_roots = np.arange(end - start)
        intersection_counts = _count_intersections(
            sets.hashes[sets.bounds[start] : sets.bounds[end]], sizes
        )
        for row in range(1, len(sizes)):
            intersection = intersection_counts[row, :row].astype(np.int64)
            union = sizes[row] + sizes[:row] - intersection
            matched = np.flatnonzero(100 * intersection >= threshold_pct * union)
            union_pairs(batch_roots, matched, np.full_like(matched, row))
        roots[start:end] = start + batch_roots
    return spanning_edges(batches["id"].to_numpy(), roots)


def _count_intersections(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the hashes shared by each pair of different sets, using an incidence matrix product."""
    order = np.argsort(hashes)
    doc_freqs = np.diff(run_bounds(hashes[order]))
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column_blocks, columns = np.divmod(
        np.repeat(np.arange(len(doc_freqs)), doc_freqs), _MATRIX_COLUMNS
    )
    counts = np.zeros((len(sizes), len(sizes)), np.int32)
    for start, end in pairwise(run_bounds(column_blocks)):
        incidence = np.zeros((len(sizes), columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        np.add(counts, incidence @ incidence.T, out=counts, casting="unsafe")
    return counts
