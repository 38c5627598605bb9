"""Link similar items that share a bucket, with handling for skewed bucket sizes.

Items are compared in tiles, which are sets small enough for one task. A bucket within capacity is
one tile. An oversized bucket usually holds a cluster of near-duplicates, which a first pass over
random blocks merges into one group. Pairs within a group need no comparison, so a second pass only
compares the remaining members against all others. Every pair is covered, and pairs are never
materialized as rows.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr

from partpulse.operators.joins import aggregate_per_key
from partpulse.sources.scratch import materialize_with_metric

EDGE_SCHEMA = {"high": "bigint", "low": "bigint"}

# Maximum number of oversized buckets per item in the first pass. Blocks sampled this many times
# overlap enough to connect a cluster of any size.
_FIRST_PASS_BUCKETS = 3
_DENSE_SHARE = 1 / 3
_MEMBER_COLUMNS = ("id", "weight", "label")

# A transform that reassigns the members of oversized buckets to finer-grained buckets.
Split = Callable[[DataFrame], DataFrame]


class Buckets:
    """Builds comparison tiles for buckets with more than one member.

    ``members`` must have the columns ``bucket``, ``id`` and ``weight``. A tile holds one or two
    blocks, each with a total weight of up to roughly ``capacity``. Tile rows have the columns
    ``tile``, ``id`` and ``label``; rows with the same label are already known to be connected.
    """

    def __init__(self, members: DataFrame, capacity: int) -> None:
        self._capacity = capacity
        bucket_sizes = aggregate_per_key(
            members, ["bucket"], expr("count(*) AS n"), expr("sum(weight) AS load")
        )
        shared_members = members.join(bucket_sizes.filter("n > 1").drop("n"), "bucket")
        self._members, max_load = materialize_with_metric(shared_members, F.max("load"))
        self.any_crowded = (max_load or 0) > capacity
        self.crowded = self._members.filter(col("load") > capacity)

    def first_tiles(self) -> DataFrame:
        """Return the first-pass tiles.

        These are the buckets within capacity, plus random blocks of each item's largest oversized
        buckets.
        """
        within_capacity = self._members.filter(col("load") <= self._capacity)
        sorted_buckets_expr = "sort_array(collect_list(struct(load, bucket)), false)"
        top_buckets = self.crowded.groupBy("id").agg(
            expr(f"inline(slice({sorted_buckets_expr}, 1, {_FIRST_PASS_BUCKETS}))")
        )
        block_expr = f"pmod(xxhash64(id, bucket), ceil(load / {self._capacity}))"
        combined = within_capacity.drop("weight").unionByName(top_buckets)
        return combined.selectExpr(
            f"xxhash64(bucket, {block_expr}) AS tile", "id", "id AS label"
        )

    def remaining_tiles(
        self, component_edges: DataFrame, splits: Iterable[Split] = ()
    ) -> DataFrame:
        """Return tiles covering the oversized buckets' pairs not connected by ``component_edges``.

        A bucket is dense if one group has a large share of its load, so splitting would not separate
        its members. Any other bucket goes through the next of the ``splits`` while it has more than
        one block of members outside its largest group. After the last split, it is tiled as is.
        """
        members = with_group_id(
            self.crowded.drop("load"), "id", component_edges, "label"
        )
        is_dense = expr(f"core_load >= {_DENSE_SHARE} * (core_load + loose_load)")
        needs_split = (col("loose_load") > self._capacity) & ~is_dense
        finished = []
        for split in [*splits, None]:
            unconnected, any_needs_split = materialize_with_metric(
                _get_unconnected_members(members), bool_or(needs_split)
            )
            if not (split and any_needs_split):
                break
            finished.append(unconnected.filter(~needs_split))
            members = split(unconnected.filter(needs_split)).select(
                "bucket", *_MEMBER_COLUMNS
            )
        unconnected = reduce(DataFrame.unionByName, finished, unconnected)
        # A cluster fills many buckets with mostly the same members, so merge them to compare once.
        dense = unconnected.filter(is_dense).selectExpr(
            "xxhash64(anchor) AS bucket", *_MEMBER_COLUMNS
        )
        merged_dense = _get_unconnected_members(dense.distinct())
        return self._pair_blocks(
            unconnected.filter(~is_dense).unionByName(merged_dense)
        )

    def _pair_blocks(self, members: DataFrame) -> DataFrame:
        """Build a tile for each pair of blocks in a bucket, unless both are in its largest group."""
        # Round block counts up to powers of two so buckets with similar members get the same blocks.
        block_count_template = (
            f"shiftleft(1L, int(ceil(log2(ceil({{}} / {self._capacity})))))"
        )
        with_counts = members.selectExpr(
            "*",
            f"{block_count_template.format('loose_load')} AS loose",
            f"{block_count_template.format('core_load')} AS cores",
        )
        block_expr = "if(label = core, loose + pmod(xxhash64(id), cores), pmod(xxhash64(id), loose))"
        other_blocks_expr = "sequence(0, loose + if(label = core, 0, cores) - 1)"
        block_pairs = with_counts.selectExpr(
            "*", f"{block_expr} AS block", f"explode({other_blocks_expr}) AS other"
        )
        tile_expr = (
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
        )
        return block_pairs.filter("block != other").selectExpr(tile_expr, "id", "label")


def with_group_id(
    df: DataFrame, id_column: str, component_edges: DataFrame, output_column: str
) -> DataFrame:
    """Add the lowest id of each row's group, given edges that point directly to that id."""
    joined = df.join(
        component_edges.withColumnRenamed("high", id_column), id_column, "left"
    )
    return joined.withColumn(output_column, coalesce("low", id_column)).drop("low")


def connect_tiles(
    tiles: pa.RecordBatch, is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each row's root: the first row in its tile that is connected to it by similar pairs.

    Rows must be sorted by tile. The comparison is vectorized across all tiles: each row is compared
    with the row at offset 1, then at offset 2, and so on.
    """
    tile_ids = tiles["tile"].to_numpy()
    labels = tiles["label"].to_numpy()
    tile_ends = tile_ids.searchsorted(tile_ids, "right")
    roots = np.arange(len(tile_ids))
    rows = np.arange(len(tile_ids))
    for offset in count(1):
        rows = rows[rows + offset < tile_ends[rows]]
        if not len(rows):
            return roots
        unconnected = rows[
            (roots[rows] != roots[rows + offset])
            & (labels[rows] != labels[rows + offset])
        ]
        matched = unconnected[is_similar(unconnected, unconnected + offset)]
        union_pairs(roots, matched, matched + offset)


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of rows in place in ``roots``, which maps each row to its group's first row."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def spanning_edges(ids: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``EDGE_SCHEMA`` edges from each id to the first id of its group.

    Ids must be in ascending order within each group.
    """
    is_non_root = ids != ids[roots]
    return ids[is_non_root], ids[roots[is_non_root]]


def _get_unconnected_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one group, with bucket statistics.

    ``core`` is the label of the bucket's largest group by weight, and ``anchor`` is that group's
    lowest id in the bucket.
    """
    group_aggs = F.sum("weight").alias("load"), F.min("id").alias("id")
    group_stats = members.groupBy("bucket", "label").agg(*group_aggs)
    bucket_aggs = (
        "max(struct(load, label, id)).label AS core",
        "max(struct(load, label, id)).id AS anchor",
        "max(load) AS core_load",
        "sum(load) - max(load) AS loose_load",
    )
    bucket_stats = aggregate_per_key(group_stats, ["bucket"], *map(expr, bucket_aggs))
    return members.join(bucket_stats.filter("loose_load > 0"), "bucket")
