"""Size-balanced sharding with Hilbert clustering, for data skipping on multiple columns.

Each column is bucketed into equal-frequency cells. Rows are sorted along a Hilbert curve through
the resulting grid and then split into shards. The curve preserves locality, so each shard covers a
narrow range of every column. See Skilling, "Programming the Hilbert Curve" (2004).
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)

from partpulse.llm.batches import with_computed_columns
from partpulse.sources.scratch import materialize, materialize_with_metric

# Capped because a table with one row per shard is broadcast.
MAX_SHARDS = 1_000_000

_PLACEMENT_COLUMNS = ("curve_index", "shard", "slot")


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size_column: str | None = None,
    tie_break: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and a consecutive ``slot`` within the shard.

    Each row is assigned to the shard containing its midpoint, so a shard deviates from the target
    size by at most one row's size. Without ``size_column``, row counts differ by at most one. Null
    or negative sizes count as 0. Each dimension has up to ``2 ** bits`` cells, with nulls in the
    first. Rows within a cell are ordered by ``tie_break``, and duplicate rows get separate slots.
    """
    if not (
        0 < num_shards <= MAX_SHARDS
        and 0 < bits <= 16
        and 0 < bits * len(dimensions) < 64
    ):
        raise ValueError(
            "need a shard, a dimension, and up to 16 bits each and 63 bits in all"
        )
    size = greatest(col(size_column).cast("bigint"), lit(0)) if size_column else lit(1)
    row_struct = struct(*(f"`{name}`" for name in df.drop(*_PLACEMENT_COLUMNS).columns))
    sized_df, total_size = materialize_with_metric(
        df.select(row_struct.alias("own"), size.alias("n")), F.sum("n")
    )
    dim_columns = [col("own")[name] for name in dimensions]
    kernel = partial(
        _compute_curve_positions,
        _compute_cell_starts(sized_df, dim_columns, bits),
        bits,
    )
    indexed_df = materialize(
        with_computed_columns(sized_df, {"curve_index": "bigint"}, kernel, *dim_columns)
    )

    ordered_df = _with_running_totals(
        indexed_df, ["curve_index", *(col("own")[c] for c in tie_break)]
    )
    shard_expr = f"CAST(2 * n_before + n AS decimal(38,0)) * {num_shards} DIV {2 * (total_size or 1)}"
    sharded_df = ordered_df.selectExpr(
        "*", f"int(least({shard_expr}, {num_shards - 1})) AS shard"
    )
    shard_starts = sharded_df.groupBy("shard").agg(F.min("rows_before").alias("start"))
    return sharded_df.join(broadcast(shard_starts), "shard").selectExpr(
        "own.*", "curve_index", "shard", "rows_before - start AS slot"
    )


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write one file per shard in slot order to a new directory, then per-shard min/max stats."""
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{path}/rows")
    sharded_df.limit(0).write.parquet(f"{path}/schema")
    min_max_aggs = (
        struct(F.min(d).alias("low"), F.max(d).alias("high")).alias(d)
        for d in dimensions
    )
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{path}/rows"
    )
    written_df.groupBy("shard").agg(*min_max_aggs).write.parquet(f"{path}/ranges")


def find_matching_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> list[int]:
    """Return the shards whose min/max stats overlap every inclusive ``(low, high)`` range."""
    overlaps = (
        (col(name)["high"] >= low) & (col(name)["low"] <= high)
        for name, (low, high) in ranges.items()
    )
    matching_df = spark.read.parquet(f"{path}/ranges").filter(
        reduce(and_, overlaps, lit(True))
    )
    return sorted(row.shard for row in matching_df.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within ``ranges``, scanning only the shards from ``find_matching_shards``."""
    df = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )
    range_filters = (col(name).between(*bounds) for name, bounds in ranges.items())
    shard_filter = col("shard").isin(find_matching_shards(spark, path, ranges))
    return df.filter(reduce(and_, range_filters, shard_filter))


def hilbert_index(cells: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one coordinate array per dimension."""
    axes = [np.array(axis, np.int64) for axis in cells]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Rotate and reflect each point's sub-cube back to the curve's base orientation.
            upper_half = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - upper_half))
            axes[0] ^= swap_mask | (low_mask * upper_half)
            axis ^= swap_mask
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are the Gray code of the index.
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _compute_cell_starts(
    df: DataFrame, dim_columns: Sequence[Column], bits: int
) -> list[pa.Table]:
    """Return each non-empty ``cell`` and its minimum ``value`` per dimension, using exact ranks."""
    names = [f"value_{axis}" for axis in range(len(dim_columns))]
    values_df = df.select(*dim_columns).toDF(*names)
    axis = array_position(array(*map(isnotnull, names)), True) - 1
    counts = values_df.groupingSets([[name] for name in names], *names).agg(
        count("*").alias("n")
    )
    ranked_df = _with_running_totals(
        counts.withColumn("axis", axis).filter("axis >= 0"), ["axis", *names]
    )
    axis_stats = ranked_df.groupBy("axis").agg(
        F.min("n_before").alias("start"), F.sum("n").alias("total")
    )
    cell = expr(f"(2 * (n_before - start) + n) * {1 << bits} DIV (2 * total)").alias(
        "cell"
    )
    by_cell = ranked_df.join(broadcast(axis_stats), "axis").groupBy("axis", cell)
    table = (
        by_cell.agg(*(F.min(name).alias(name) for name in names))
        .toArrow()
        .sort_by("cell")
    )
    return [
        table.select(["cell", n]).drop_null().rename_columns(["cell", "value"])
        for n in names
    ]


def _compute_curve_positions(
    starts: Sequence[pa.Table], bits: int, *columns: pa.Array
) -> tuple:
    cells = np.zeros((len(columns), len(columns[0])), np.int64)
    for axis, table, column in zip(cells, starts, columns):
        indices = np.asarray(table["value"]).searchsorted(
            np.asarray(column.drop_null()), "right"
        )
        axis[np.asarray(column.is_valid())] = table["cell"].to_numpy()[indices - 1]
    return (hilbert_index(cells, bits),)


def _with_running_totals(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``rows_before`` and ``n_before``: the row count and sum of ``n`` over preceding rows.

    Rows are range-partitioned, and each partition's prefix sums are computed in parallel and offset
    by the totals of the preceding partitions. Range boundaries come from sampling, so the
    partitioned data is materialized before it is read twice.
    """
    order_by = [*order_by, "n"]
    ranged_df = df.repartitionByRange(*order_by)
    partitioned_df = materialize(ranged_df.withColumn("slice", spark_partition_id()))

    def exclusive_sum(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    partition_totals = partitioned_df.groupBy("slice").agg(
        count("*").alias("rows"), F.sum("n").alias("n")
    )
    global_window = Window.orderBy("slice")
    local_window = Window.partitionBy("slice").orderBy(*order_by)
    offsets = partition_totals.select(
        "slice",
        *(
            exclusive_sum(col(c), global_window).alias(f"{c}_shift")
            for c in ("rows", "n")
        ),
    )
    local_sums_df = partitioned_df.withColumns(
        {
            "rows_before": exclusive_sum(lit(1), local_window),
            "n_before": exclusive_sum(col("n"), local_window),
        }
    )
    global_sum_exprs = {
        f"{c}_before": expr(f"{c}_before + {c}_shift") for c in ("rows", "n")
    }
    return local_sums_df.join(broadcast(offsets), "slice").withColumns(global_sum_exprs)
