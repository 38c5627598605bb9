import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from partpulse.llm.queries import document_shards, read_table
from partpulse.llm.sharding import (
    assign_shards,
    hilbert_index,
    find_matching_shards,
    read_shards,
    write_shards,
)
from tests.support import to_multiset, frame


def group_by_shard(rows):
    """Group rows by shard, asserting contiguous slots and Hilbert curve order across shards."""
    shards = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(sorted_rows))
    return shards


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_shards_can_be_pruned_by_either_dimension(spark, tmp_path):
    grid_df = spark.range(4_096).selectExpr(
        "id AS doc_id",
        "pow(2, id % 64) AS skewed",
        "printf('site-%02d', id DIV 64) AS source",
    )
    path = str(tmp_path / "shards")
    dimensions = ["skewed", "source"]
    write_shards(assign_shards(grid_df, dimensions, 16), dimensions, path)
    skewed_range = {"skewed": (1, 1_000)}
    source_range = {"source": ("site-00", "site-09")}
    matched = [
        find_matching_shards(spark, path, ranges)
        for ranges in (skewed_range, source_range, skewed_range | source_range)
    ]
    assert list(map(len, matched)) == [4, 4, 1]
    result_df = read_shards(spark, path, skewed_range | source_range).select(
        *grid_df.columns
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        grid_df.filter("doc_id % 64 < 10 AND doc_id < 640").collect()
    )


def test_skewed_and_null_rows_are_sharded_evenly_regardless_of_partitioning(
    spark, configure
):
    rows = (
        [(i, "hot", 5) for i in range(100)]
        + [(7, "hot", 5)] * 30
        + [(None, None, None)] * 9
    )
    rows += [(200 + i, f"s{i % 7}" * (i % 3), i or None) for i in range(64)]
    df = frame(spark, rows, doc_id="bigint", source="string", n="bigint")
    df = df.withColumns({name: lit("own") for name in ("shard", "own", "slice")})
    sharded_rows = assign_shards(df, ["source", "n"], 10).collect()
    assert to_multiset(row[:3] for row in sharded_rows) == to_multiset(rows)
    assert (
        sorted(map(len, group_by_shard(sharded_rows).values())) == [20] * 7 + [21] * 3
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert to_multiset(
        assign_shards(df.repartition(5), ["source", "n"], 10).collect()
    ) == to_multiset(sharded_rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, None)], [(1, -4), (2, 10**17), (3, 0)]]
)
def test_handles_fewer_rows_than_shards_and_edge_case_sizes(spark, rows):
    df = frame(spark, rows, doc_id="bigint", n="bigint")
    sharded_rows = assign_shards(df, ["n"], 400, "n").collect()
    assert to_multiset(row[:2] for row in sharded_rows) == to_multiset(rows)
    assert set(group_by_shard(sharded_rows)) <= set(range(400))


def test_query_balances_shard_bytes_and_colocates_duplicates(spark, corpus_dir):
    texts = dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    rows = document_shards(spark, corpus_dir).orderBy("shard", "slot").collect()
    expected = [
        (i, len(t.encode()) + 16, zlib.crc32(t.encode())) for i, t in texts.items()
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    sizes = np.array(
        [sum(row.size for row in shard) for shard in group_by_shard(rows).values()]
    )
    assert len(sizes) == 40 and np.abs(sizes - sizes.mean()).max() <= max(
        r.size for r in rows
    )
    num_transitions = sum(texts[a.doc_id] != texts[b.doc_id] for a, b in pairwise(rows))
    assert num_transitions == len(set(texts.values())) - 1
