"""Top-N selection and row numbering for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n(
    df: DataFrame,
    n: int,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so large groups are safe.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_no`` in the given order within each group.

    Each group is sorted by a single task, so use this only for report-sized data: one row per
    brand, vendor, team or agent.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("row_no", row_number.cast("bigint"))
