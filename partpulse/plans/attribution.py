"""Attribute booked revenue to the agents who took the orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, trunc

from partpulse.functions.ratios import MONEY_TOTAL
from partpulse.sources.tables import InputTables

_AGENT_KEY = ("sales_region", "team_no", "agent_no")


def agent_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booked sales and returns by month and agent.

    First-touch attribution assigns each order to the earliest contact that references it, so no
    order line is counted twice. Unattributed orders are grouped into one row per month.
    """
    order_lines, activity = InputTables(spark, data_dir).require(
        "revenue_lines", "agent_activity"
    )
    first_touch = expr(
        f"min(struct(ts IS NULL, ts, activity_id, {', '.join(_AGENT_KEY)})) AS claim"
    )
    order_agents = (
        activity.filter("order_id IS NOT NULL").groupBy("order_id").agg(first_touch)
    )
    # Pre-aggregate to one row per order and month so that large orders do not skew the join.
    orders = (
        order_lines.filter("order_type IN ('Sale', 'Return')")
        .groupBy(trunc("order_date", "month").alias("month_start"), "order_id")
        .agg(
            expr(
                "sum(coalesce(gross_revenue, 0)) FILTER (WHERE order_type = 'Sale') AS sold"
            ),
            expr(
                "sum(coalesce(gross_revenue, 0)) FILTER (WHERE order_type != 'Sale') AS back"
            ),
        )
    )
    attributed_orders = orders.join(order_agents, "order_id", "left").selectExpr(
        "*", "claim IS NOT NULL AS claimed", *(f"claim.{name}" for name in _AGENT_KEY)
    )
    monthly_totals = attributed_orders.groupBy(
        "month_start", "claimed", *_AGENT_KEY
    ).agg(
        expr("count(order_id, sold) AS sold_orders"),
        expr("count(order_id, back) AS returned_orders"),
        expr(f"CAST(coalesce(sum(sold), 0) AS {MONEY_TOTAL}) AS sales_revenue"),
        expr(f"CAST(coalesce(sum(back), 0) AS {MONEY_TOTAL}) AS return_revenue"),
    )
    net_revenue = col("sales_revenue") + col("return_revenue")
    return monthly_totals.withColumn("net_revenue", net_revenue.cast(MONEY_TOTAL))
