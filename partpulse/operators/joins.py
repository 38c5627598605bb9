"""Helpers for skewed joins and null-safe joins."""

import math
from collections.abc import Callable, Mapping, Sequence
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, lit, xxhash64

from partpulse.operators.lanes import per_lane_expr
from partpulse.sources.scratch import materialize

# Target number of rows per task for high-cardinality aggregations, where most groups have one row.
ROWS_PER_TASK = 250_000

# Skewed keys are split into chunks of about this many output rows, distributed across tasks.
PAIRS_PER_PIECE = 100_000

# Skewed keys are hashed into this many slots, which bounds the size of the broadcast lookup. Other
# keys that collide with such a slot are salted too, which is harmless.
_NUM_HASH_SLOTS = 1 << 16

# Number of hash buckets in which rows are counted to detect hot keys.
_NUM_BUCKETS = 1 << 10

# Maps each column that replaces ``copies`` during deduplication to its aggregate expression,
# written as a ``per_lane_expr`` template.
CountExpressions = Mapping[str, str]
SUM_COPIES_EXPR = "sum(copies{lane})"

UNIT_WEIGHTS = ("1", "1")


class KeySkewStats(NamedTuple):
    """Total row count, a predicate for hot keys (with a few false positives), and its row count."""

    size: int
    is_hot: Column
    hot_size: int


def aggregate_per_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for use as a lookup in a potentially skewed join.

    Spark splits a skewed join only if both sides come directly from a shuffle. With a plain
    aggregate on the join key, the join would reuse its partitioning and process all rows of a hot
    key in one task. Also grouping by the key's hash makes Spark replan the join: as a broadcast if
    the result is small at runtime, otherwise as a shuffle that it can split.
    """
    hashed_df = rows.withColumn("_key_hash", F.hash(*keys))
    if aggregates:
        return hashed_df.groupBy(*keys, "_key_hash").agg(*aggregates).drop("_key_hash")
    return hashed_df.select(*keys, "_key_hash").distinct().drop("_key_hash")


def find_common_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the non-null keys in both tables as an ``aggregate_per_key`` lookup (one shuffle)."""
    union_df = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    is_common = expr("bool_or(is_left) AND NOT bool_and(is_left) AS is_common")
    return (
        aggregate_per_key(union_df.dropna(), keys, is_common)
        .filter("is_common")
        .select(*keys)
    )


def prefilter_by_key_hash(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key shares a hash slot with a key in ``keys_df``, without shuffling them.

    Hash collisions can cause false positives. The keys must have the same types in both tables.
    """
    slots_df = keys_df.select(_slot(keys).alias("_slot")).distinct()
    return rows.join(broadcast(slots_df), _matches_slot(keys), "left_semi")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    transform_left: Callable[[DataFrame], DataFrame] | None = None,
    weights: tuple[str, str] = UNIT_WEIGHTS,
    counts: tuple[CountExpressions, CountExpressions] | None = None,
) -> DataFrame:
    """Inner join distinct rows, splitting each high-fan-out key across a 2D grid of salts.

    Spark detects skew by input size. It misses a key with a hundred thousand rows on both sides,
    where a few megabytes expand to ten billion pairs. ``transform_left`` may filter or add columns
    to the left side after skew is measured. ``weights`` give the number of rows that one row of
    each side represents.

    If ``counts`` is given for each side, the rows need not be distinct: they are deduplicated in
    the join's own shuffle. The inputs are then scanned several times, so they should be read
    directly from a table.

    For inputs from ``mark_skewed_keys``, skew is measured only on the flagged rows.
    """
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    left = left.filter(keys_not_null)
    right = right.filter(keys_not_null)
    skew_filter = "_is_crowded" if "_is_crowded" in left.columns else "true"
    salt_grids_df = _find_skewed_slots(
        left.filter(skew_filter), right.filter(skew_filter), keys, weights
    )
    left = left.drop("_is_crowded")
    right = right.drop("_is_crowded")
    slot_match = _matches_slot(keys)
    if counts:
        sides = (left, right)
        slots_df = broadcast(materialize(salt_grids_df))
        if slots_df.isEmpty():
            return _count_copies_and_join(left, right, keys, transform_left, counts)
        unskewed_sides = (side.join(slots_df, slot_match, "anti") for side in sides)
        # Deduplicate skewed keys across many tasks first, then size their grids from the result.
        skewed_sides = map(
            count_copies,
            (side.join(slots_df, slot_match, "semi") for side in sides),
            counts,
        )
        pairs_df = _count_copies_and_join(*unskewed_sides, keys, transform_left, counts)
        return pairs_df.unionByName(
            salted_join(*skewed_sides, keys, transform_left, weights)
        )

    def salt_and_repartition(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        with_grid_df = rows.join(broadcast(salt_grids_df), slot_match, "left")
        salted_df = with_grid_df.selectExpr(
            *rows.columns,
            f"if({salt_col}s > 1, pmod(xxhash64({', '.join(rows.columns)}), {salt_col}s), 0) AS {salt_col}",
            f"explode(sequence(0, coalesce({replica_col}s, 1) - 1)) AS {replica_col}",
        )
        return _repartition_without_coalescing(salted_df, *keys, "_row", "_column")

    # Force a sort-merge join: Spark's size estimate ignores the replication, so it could wrongly
    # choose a broadcast.
    salted_right = salt_and_repartition(right, "_column", "_row").hint("merge")
    salted_left = salt_and_repartition(
        transform_left(left) if transform_left else left, "_row", "_column"
    )
    return salted_left.join(salted_right, [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def mark_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Flag rows with skewed keys, so that several ``salted_join`` calls share one measurement.

    Both inputs must have a ``copies`` column. Flagged rows on the right side are deduplicated.
    """
    sides = [side.dropna(subset=[*keys]) for side in (left, right)]
    slots_df = broadcast(
        materialize(_find_skewed_slots(*sides, keys, ("copies", "copies")))
    )
    if slots_df.isEmpty():
        return [side.withColumn("_is_crowded", lit(False)) for side in sides]
    is_skewed = isnotnull("_slot").alias("_is_crowded")
    left, right = (
        s.join(slots_df, _matches_slot(keys), "left").select(*s.columns, is_skewed)
        for s in sides
    )
    deduplicated_df = count_copies(right.filter("_is_crowded"))
    return [left, right.filter("NOT _is_crowded").unionByName(deduplicated_df)]


def measure_key_skew(rows: DataFrame, keys: Sequence[str]) -> KeySkewStats:
    """Count rows per hash bucket of the keys and identify the hot buckets.

    A bucket is hot if it exceeds the median size by more than a tenth of ``ROWS_PER_TASK``.
    """
    bucket = xxhash64(*keys).bitwiseAND(_NUM_BUCKETS - 1)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = (
        median(bucket_sizes.get(bucket_id, 0) for bucket_id in range(_NUM_BUCKETS))
        + ROWS_PER_TASK / 10
    )
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return KeySkewStats(
        sum(bucket_sizes.values()),
        bucket.isin(hot_buckets),
        sum(bucket_sizes[bucket_id] for bucket_id in hot_buckets),
    )


def repartition_by_row_count(
    rows: DataFrame, *keys: str, size: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, deriving the number of partitions from the row count.

    A later aggregation on a superset of these keys needs no further shuffle. Its hash table holds
    one such partition, rather than a whole input split or a fixed fraction of the table. Pass
    ``size`` to skip the count if it is already known.
    """
    return _repartition_without_coalescing(
        rows, *keys, size=rows.count() if size is None else size
    )


def count_copies(rows: DataFrame, counts: CountExpressions | None = None) -> DataFrame:
    """Deduplicate rows and add ``copies`` (summed if already present) or the given ``counts``."""
    counts = counts or {
        "copies": SUM_COPIES_EXPR if "copies" in rows.columns else "count(*)"
    }
    aggregates = (
        per_lane_expr(rows, template).alias(name) for name, template in counts.items()
    )
    return rows.groupBy(*rows.drop("copies").columns).agg(*aggregates)


def count_copies_for_join(
    dfs: Sequence[DataFrame], keys: Sequence[str]
) -> list[DataFrame]:
    """Apply ``count_copies`` to each DataFrame within the shuffle needed to join them on ``keys``.

    An extra scan of the keys detects hot ones, which are pre-aggregated across many tasks.
    """
    skew_stats = [measure_key_skew(rows, keys) for rows in dfs]
    size = sum(stats.size for stats in skew_stats)

    def deduplicate(rows: DataFrame, stats: KeySkewStats) -> DataFrame:
        rows = rows if "copies" in rows.columns else rows.withColumn("copies", lit(1))
        preaggregated_df = rows.filter(~stats.is_hot).unionByName(
            count_copies(rows.filter(stats.is_hot))
        )
        return _repartition_and_count_copies(
            preaggregated_df, keys, {"copies": SUM_COPIES_EXPR}, size
        )

    return list(map(deduplicate, dfs, skew_stats))


def split_copies(rows: DataFrame, max_copies: int) -> DataFrame:
    """Split each row into chunks of at most ``max_copies``, identified by offset ``first_copy``."""
    offsets = expr(f"explode(sequence(0L, bigint(copies) - 1, {max_copies}L))")
    chunk_size = expr(f"least(bigint(copies) - first_copy, {max_copies})")
    return rows.withColumn("first_copy", offsets).withColumn("copies", chunk_size)


def explode_copies_locally(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times within its partition, without a shuffle."""
    copy_index = expr("explode(sequence(1L, bigint(copies)))")
    return rows.withColumn("_copy", copy_index).drop("copies", "first_copy", "_copy")


def explode_copies_distributed(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, distributing large counts across tasks."""
    chunks_df = split_copies(rows, PAIRS_PER_PIECE)
    return explode_copies_locally(
        _repartition_without_coalescing(chunks_df, *chunks_df.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _find_skewed_slots(
    left: DataFrame, right: DataFrame, keys: Sequence[str], weights: tuple[str, str]
) -> DataFrame:
    """Return the salt grid size (``_rows``, ``_columns``) of each ``_slot`` with a skewed key."""

    def select_key_weights(rows: DataFrame, side: int) -> DataFrame:
        weight = expr(weights[side]).cast("double")
        return rows.select(xxhash64(*keys), lit(side), weight, F.hash(*rows.columns))

    # Referencing a hash of all columns prevents column pruning. Each side therefore has the same
    # plan here as in the join, and is computed only once.
    union_df = (
        select_key_weights(left, 0)
        .union(select_key_weights(right, 1))
        .toDF("key", "side", "weight", "row_hash")
    )
    size_template = "greatest(count(if(side = {0}, row_hash, NULL)) + sum(if(side = {0}, weight - 1, 0)), 1)"
    left_size, right_size = (expr(size_template.format(side)) for side in (0, 1))
    key_sizes_df = union_df.groupBy("key").agg(
        left_size.alias("height"), right_size.alias("width")
    )
    salt_grids_df = key_sizes_df.filter(
        f"height * width > {PAIRS_PER_PIECE}"
    ).selectExpr(
        f"key & {_NUM_HASH_SLOTS - 1} AS _slot",
        f"ceil(height * width / {PAIRS_PER_PIECE}) AS pieces",
        "least(ceil(sqrt(pieces * height / width)), pieces) AS rows",
    )
    return salt_grids_df.groupBy("_slot").agg(
        expr("max(rows) AS _rows"), expr("max(ceil(pieces / rows)) AS _columns")
    )


def _slot(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).bitwiseAND(_NUM_HASH_SLOTS - 1)


def _matches_slot(keys: Sequence[str]) -> Column:
    return _slot(keys) == col("_slot")


def _count_copies_and_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    transform_left: Callable[[DataFrame], DataFrame] | None,
    counts: tuple[CountExpressions, CountExpressions],
) -> DataFrame:
    """Apply ``count_copies`` and inner join in one shuffle per side. Keys must not be skewed."""
    size = left.count() + right.count()
    counted_left = _repartition_and_count_copies(
        transform_left(left) if transform_left else left, keys, counts[0], size
    )
    return counted_left.join(
        _repartition_and_count_copies(right, keys, counts[1], size).hint("merge"),
        [*keys],
    )


def _repartition_and_count_copies(
    rows: DataFrame, keys: Sequence[str], counts: CountExpressions, size: int
) -> DataFrame:
    """Deduplicate and count with a window, which shares the join's sort and needs no hash table."""
    partition_cols = [*keys, *rows.drop(*keys, "copies").columns]
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {keys[0]}"
    over_clause = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    aggregates = (
        per_lane_expr(rows, f"{template} {over_clause}").alias(name)
        for name, template in counts.items()
    )
    row_number = expr(f"row_number() OVER ({window_spec}) AS _number")
    counted_df = _repartition_without_coalescing(rows, *keys, size=size).select(
        *rows.drop("copies").columns, *aggregates, row_number
    )
    return counted_df.filter("_number = 1").drop("_number")


def _repartition_without_coalescing(
    rows: DataFrame, *keys: str, size: int = 0
) -> DataFrame:
    """Repartition with an explicit partition count, so that AQE does not coalesce the result.

    The partitions may be small until a later step multiplies their rows. There are at least enough
    of them for ``size`` rows.
    """
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(min_partitions, math.ceil(size / ROWS_PER_TASK)), *keys)
