"""Compare row counts and metric sums across two or more tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from partpulse.functions.ratios import zero_if_null


def pivot_by_side(
    df: DataFrame,
    side_col: str,
    sides: Sequence[str],
    keys: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Pivot on ``side_col`` into a ``<side>_rows`` count and ``<side>_<metric>`` sums per key.

    A sum is null if its side has no rows, and 0 if it has only nulls. This is a full outer join of
    per-side aggregates done as one aggregation: it takes one shuffle, and null keys match.
    """
    agg_exprs = []
    for side in sides:
        is_side = col(side_col) == side
        agg_exprs.append(count_if(is_side).alias(f"{side}_rows"))
        agg_exprs += [
            F.sum(when(is_side, zero_if_null(m))).alias(f"{side}_{m}") for m in metrics
        ]
    return df.groupBy(*keys).agg(*agg_exprs)


def compare_tables(
    tables: Mapping[str, DataFrame], keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Union the tables and apply ``pivot_by_side``, using each table's name as its side."""
    tagged_dfs = (
        df.select(lit(name).alias("_side"), *keys, *metrics)
        for name, df in tables.items()
    )
    return pivot_by_side(
        reduce(DataFrame.union, tagged_dfs), "_side", list(tables), keys, metrics
    )
