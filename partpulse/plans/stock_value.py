"""Changes in stock value between consecutive product loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, posexplode

from partpulse.functions.positions import number_at, index_of
from partpulse.operators.joins import repartition_by_row_count
from partpulse.sources.tables import InputTables

# The four change components reconcile the opening value exactly to the closing value.
_BRIDGE_EXPRESSIONS = {
    "opening_value": "old_quantity * old_cost",
    "added_value": "if(old_cost IS NULL, new_quantity * new_cost, NULL)",
    "removed_value": "if(new_cost IS NULL, old_quantity * old_cost, NULL)",
    "quantity_effect": "(new_quantity - old_quantity) * old_cost",
    "cost_effect": "(new_cost - old_cost) * new_quantity",
    "closing_value": "new_quantity * new_cost",
}


def stock_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in stock value per version and brand.

    The components are added products, removed products, quantity changes and cost changes. A
    product is valued at quantity times cost when both are non-null, whether or not it is for sale.
    Negative stock counts as zero. A product that changes brand counts as removed from the old
    brand and added to the new one.
    """
    tables = InputTables(spark, data_dir)
    versions = tables.product_version_numbers
    next_version = number_at(versions, index_of(versions, "version_no") + 1)
    valid_df = tables["product_versions"].dropna(
        subset=["total_quantity", "today_cost"]
    )
    repartitioned_df = repartition_by_row_count(valid_df, "id", "manufacturer_id")
    # Emit each row twice: as the new side of its own version and the old side of the next.
    exploded_df = repartitioned_df.select(
        "id",
        "manufacturer_id",
        greatest("total_quantity", lit(0)).alias("quantity"),
        col("today_cost").alias("cost"),
        posexplode(array("version_no", next_version)).alias("side", "version_no"),
    )
    pivot_exprs = (
        F.expr(f"max(if(side = {side}, {measure}, NULL)) AS {prefix}_{measure}")
        for side, prefix in enumerate(("new", "old"))
        for measure in ("quantity", "cost")
    )
    comparable_df = exploded_df.filter(col("version_no").isin(versions[1:]))
    product_changes = comparable_df.groupBy("version_no", "manufacturer_id", "id").agg(
        *pivot_exprs
    )
    sum_exprs = (
        f"CAST(coalesce(sum({expr}), 0) AS decimal(38,2)) AS {name}"
        for name, expr in _BRIDGE_EXPRESSIONS.items()
    )
    brand_totals = product_changes.groupBy("version_no", "manufacturer_id").agg(
        *map(F.expr, sum_exprs)
    )
    previous_version = number_at(versions, index_of(versions, "version_no") - 1)
    bridge_df = brand_totals.withColumn("previous_version", previous_version)
    return bridge_df.select(
        "version_no", "previous_version", "manufacturer_id", *_BRIDGE_EXPRESSIONS
    )
