"""Cost pass-through: how much of a cost change each brand passes on to its prices."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, try_divide

from partpulse.operators.history import get_cost_and_price_changes
from partpulse.sources.tables import InputTables

_CHANGE_COLUMNS = ("cost_pct", "price_pct")


def cost_pass_through_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price change on cost change per brand, using least squares with no intercept.

    A ``pass_through`` of 1 means that prices follow costs in full. The fit needs only three sums
    per brand, so all brands are fitted in one aggregation.
    """
    tables = InputTables(spark, data_dir)
    priced_products = tables["product_versions"].filter(
        "today_cost > 0 AND today_price > 0"
    )
    changes = get_cost_and_price_changes(
        priced_products, tables.product_version_numbers, "manufacturer_id"
    )
    sum_xx, sum_xy, sum_yy = (
        _sum_of_products(*pair)
        for pair in combinations_with_replacement(_CHANGE_COLUMNS, 2)
    )
    return (
        changes.filter("cost_pct != 0 AND manufacturer_id IS NOT NULL")
        .groupBy("manufacturer_id")
        .agg(
            count("*").alias("observation_count"),
            (sum_xy / sum_xx).alias("pass_through"),
            try_divide(sum_xy * sum_xy, sum_xx * sum_yy).alias("r_squared"),
        )
    )


def _sum_of_products(left_col: str, right_col: str) -> Column:
    """Sum the product of two columns.

    Uses decimals so the result is independent of row order, and falls back to doubles if a value
    overflows the decimal type.
    """
    decimal_product = f"try_cast({left_col} AS decimal(14,2)) * try_cast({right_col} AS decimal(14,2))"
    return expr(
        f"if(count({decimal_product}) = count(*), double(sum({decimal_product})), sum({left_col} * {right_col}))"
    )
