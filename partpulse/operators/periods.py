"""Assign rows to reporting periods."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, isnotnull, lit, when

from partpulse.functions.calendar import Span


def explode_by_period(
    df: DataFrame,
    time_col: str,
    periods: Mapping[str, Span],
    period_col: str = "period_name",
) -> DataFrame:
    """Explode to one row per period containing ``time_col``, with its name in ``period_col``.

    Periods may overlap and still need only one scan, which skips rows outside all of them.
    """
    conditions = {period: span.contains(time_col) for period, span in periods.items()}
    labels = array(
        *(when(condition, period) for period, condition in conditions.items())
    )
    filtered_df = df.filter(reduce(operator.or_, conditions.values()))
    return filtered_df.withColumn(period_col, explode(labels)).filter(
        isnotnull(period_col)
    )


def build_label_grid(spark: SparkSession, **labels: Sequence) -> DataFrame:
    """Return the Cartesian product of the labels, for report rows required even without data."""
    df = spark.range(1, numPartitions=1)
    for name, values in labels.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df.select(*labels)
