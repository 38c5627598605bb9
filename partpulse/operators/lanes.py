"""Helpers for batching several comparisons in one DataFrame.

A multi-lane DataFrame has distinct rows, and its ``copies`` column is a struct of counts. Each
field, or lane, holds the row's number of occurrences in one comparison, or 0 if it is absent. Each
row is then shuffled once for all comparisons. All functions also accept DataFrames without lanes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType


def get_lane_names(df: DataFrame) -> list[str]:
    """Return the lane names, or an empty list if the DataFrame has no lanes."""
    copies_type = df.schema["copies"].dataType if "copies" in df.columns else None
    return copies_type.names if isinstance(copies_type, StructType) else []


def per_lane_expr(df: DataFrame, template: str) -> Column:
    """Expand a SQL template for each lane. Write ``{lane}`` after each count column's name."""
    fields = [
        f"{template.format(lane=f'.{lane}')} AS {lane}" for lane in get_lane_names(df)
    ]
    return expr(f"struct({', '.join(fields)})" if fields else template.format(lane=""))


def filter_nonzero_in_any_lane(
    df: DataFrame, template: str = "copies{lane}"
) -> DataFrame:
    """Drop multi-lane rows whose count, given as a ``per_lane_expr`` template, is 0 in all lanes."""
    count_exprs = [template.format(lane=f".{lane}") for lane in get_lane_names(df)]
    if count_exprs and template == "copies{lane}":
        # Compare the whole struct: under a window, a filter that references each lane doubles
        # Spark's planning work per lane.
        return df.filter(col("copies") != per_lane_expr(df, "0L"))
    return (
        df.filter(f"greatest(0, {', '.join(count_exprs)}) > 0") if count_exprs else df
    )


def pad_missing_lanes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a null-padded row per key for the lanes it is missing from, as an outer join would."""
    if not get_lane_names(df):
        return df
    padding_df = df.groupBy(*keys).agg(
        per_lane_expr(df, "bigint(max(copies{lane}) = 0)").alias("copies")
    )
    return df.unionByName(
        filter_nonzero_in_any_lane(padding_df), allowMissingColumns=True
    )


def explode_lanes(df: DataFrame, *count_cols: str) -> DataFrame:
    """Explode to one row per zero-based ``lane`` in which all ``count_cols`` are positive."""
    lane_structs = [
        f"struct({index} AS lane, {', '.join(f'{name}.{lane} AS {name}' for name in count_cols)})"
        for index, lane in enumerate(get_lane_names(df))
    ]
    if not lane_structs:
        return df
    exploded_df = df.selectExpr(
        *df.drop(*count_cols).columns, f"inline(array({', '.join(lane_structs)}))"
    )
    return exploded_df.filter(" AND ".join(f"{name} > 0" for name in count_cols))
