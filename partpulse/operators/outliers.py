"""Outlier-robust means using iterative sigma clipping.

Clipping only removes the lowest and highest values, so Spark reduces each key to its moments and a
bounded number of values from each tail, and the iteration runs on that summary. If it exhausts a
tail, Spark filters the full data by the current bounds and starts another pass.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partpulse.functions.ratios import MONEY_TOTAL, rounded_ratio
from partpulse.operators.ordering import top_n
from partpulse.sources.scratch import materialize, materialize_with_metric

_BIG_INTEGER_TYPE = "decimal(38,0)"
# Squaring can overflow a decimal, so values are first split into two digits in this base.
_BASE = 10**11
_CLIP_PASS_SCHEMA = f"""
    key bigint, first_count bigint, first_total {_BIG_INTEGER_TYPE}, last_count bigint, last_total {_BIG_INTEGER_TYPE},
    removals int, low {_BIG_INTEGER_TYPE}, high {_BIG_INTEGER_TYPE}, settled boolean"""


def compute_clipped_means(
    values_df: DataFrame, key: str, num_stddevs: int = 3, values_per_end: int = 10_000
) -> DataFrame:
    """Compute the sigma-clipped mean per non-null integer key, iterating until convergence.

    ``values_df`` has a ``value`` with two decimal places and its frequency in ``copies``. The
    result has ``change_count`` and ``plain_mean`` before clipping, ``kept_count`` and
    ``clipped_mean`` after it, and ``removal_rounds``. It does not depend on ``values_per_end``.
    """
    scaled_value = expr(
        f"CAST(CAST(value AS {MONEY_TOTAL}) * 100 AS {_BIG_INTEGER_TYPE}) AS x"
    )
    frequency = expr("bigint(sum(copies)) AS n")
    histogram_df = values_df.groupBy(col(key).alias("key"), scaled_value).agg(frequency)
    pass_results, unconverged = [], True
    while unconverged:
        histogram_df = materialize(histogram_df)
        clipped_df = _compute_moments_and_tails(
            histogram_df, values_per_end
        ).mapInArrow(
            _make_clip_function(num_stddevs, values_per_end), _CLIP_PASS_SCHEMA
        )
        clipped_df, unconverged = materialize_with_metric(
            clipped_df, expr("count_if(NOT settled)")
        )
        pass_results.append(clipped_df)
        inliers_df = histogram_df.join(clipped_df.where("NOT settled"), "key").where(
            "x BETWEEN low AND high"
        )
        histogram_df = inliers_df.select(*histogram_df.columns)

    plain_mean = rounded_ratio(
        "max_by(first_total, first_count)", "100 * max(first_count)"
    )
    clipped_mean = rounded_ratio(
        "min_by(last_total, last_count)", "100 * min(last_count)"
    )
    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy(col("key").alias(key))
        .agg(
            F.max("first_count").alias("change_count"),
            F.min("last_count").alias("kept_count"),
            F.sum("removals").cast("int").alias("removal_rounds"),
            plain_mean.cast("double").alias("plain_mean"),
            clipped_mean.cast("double").alias("clipped_mean"),
        )
    )


def _compute_moments_and_tails(
    histogram_df: DataFrame, values_per_end: int
) -> DataFrame:
    digit_exprs = (
        f"CAST(x DIV {_BASE} AS {_BIG_INTEGER_TYPE}) AS a",
        f"CAST(x % {_BASE} AS {_BIG_INTEGER_TYPE}) AS b",
    )
    moments_df = (
        histogram_df.selectExpr("*", *digit_exprs)
        .groupBy("key")
        .agg(
            expr("count(*) AS distinct_values"),
            expr("sum(n) AS count"),
            expr("sum(x * n) AS total"),
            expr(
                "array(sum(b * b * n), 2 * sum(a * b * n), sum(a * a * n)) AS squares"
            ),
        )
    )
    lower_tail_df, upper_tail_df = (
        top_n(histogram_df, values_per_end, [order], ["key"], "place")
        for order in ("x", desc("x"))
    )
    tails_df = (
        lower_tail_df.union(upper_tail_df)
        .groupBy("key")
        .agg(expr("collect_set(struct(x, n)) AS ends"))
    )
    return moments_df.join(tails_df, "key")


def _make_clip_function(
    num_stddevs: int, values_per_end: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that clips each key using arbitrary-precision integers.

    The functions are nested so that they are serialized with the task, and executors do not need
    this package installed.
    """

    def clip(row: dict) -> tuple:
        count, total = row["count"], int(row["total"])
        sum_squares = sum(
            int(part) * _BASE**power for power, part in enumerate(row["squares"])
        )
        tails = sorted((int(value["x"]), value["n"]) for value in row["ends"])
        # Values that were not collected lie between the innermost values of the two tails.
        innermost = (
            tails[values_per_end - 1 :][:2]
            if len(tails) < row["distinct_values"]
            else []
        )
        low, high, removal_rounds, tails_sufficient = tails[0][0], tails[-1][0], 0, True
        while count > 1 and tails_sufficient:
            # A value x is kept if |count * x - total| is at most this threshold.
            threshold = isqrt(
                num_stddevs**2 * count * (count * sum_squares - total**2) // (count - 1)
            )
            low, high = max(low, -((threshold - total) // count)), min(
                high, (total + threshold) // count
            )
            outliers = [(x, n) for x, n in tails if not low <= x <= high]
            if not outliers:
                break
            tails = [(x, n) for x, n in tails if low <= x <= high]
            for x, n in outliers:
                count = count - n
                total = total - n * x
                sum_squares = sum_squares - n * x * x
            removal_rounds += 1
            tails_sufficient = all(low <= x <= high for x, _ in innermost)
        return (
            row["key"],
            row["count"],
            row["total"],
            count,
            total,
            removal_rounds,
            low,
            high,
            tails_sufficient,
        )

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (row.as_py() for row in batch.to_struct_array())
            results = [dict(zip(schema.names, clip(row))) for row in rows]
            yield pa.RecordBatch.from_pylist(results, schema)

    schema = to_arrow_schema(StructType.fromDDL(_CLIP_PASS_SCHEMA))
    return clip_batches
