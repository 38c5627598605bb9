"""Streaming aggregation of order lines into daily revenue."""

from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from partpulse.functions.ratios import MONEY_TOTAL, money_sum
from partpulse.operators.sales import (
    NAME_KEY,
    best_sellers,
    revenue_by_name,
    filter_sales_lines,
)
from partpulse.settings import DEFAULTS, Settings
from partpulse.sources.store import Dataset, Revision, Store
from partpulse.sources.tables import InputTables
from partpulse.streaming.runner import CATCH_UP, Pace, run_into

DAILY_REVENUE = Dataset(
    "daily_revenue",
    {
        "week": "date",
        "order_date": "date",
        "entity_kind": "string",
        "source_name": "string",
        "line_count": "bigint",
        "gross_revenue": MONEY_TOTAL,
    },
    partition_by="week",
)


def daily_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    order_type: str = "Sale",
) -> DataFrame:
    """Maintain daily revenue per brand or vendor name, so rankings need not rescan order lines.

    Each batch is aggregated and upserted into the affected week partitions. The table is the only
    state, so order lines may arrive arbitrarily late. Each order type has a separate table.
    """

    def filter_dated_sales(lines: DataFrame) -> DataFrame:
        return filter_sales_lines(lines, order_type=order_type).filter(
            "order_date IS NOT NULL"
        )

    store_name = (
        "daily_revenue"
        if order_type == "Sale"
        else f"daily_revenue_{quote_plus(order_type)}"
    )
    store = Store(spark, output_dir, store_name)
    run_into(
        store,
        data_dir,
        "revenue_lines",
        _upsert_daily_revenue,
        pace,
        filter_dated_sales,
    )
    return store.read(DAILY_REVENUE).drop("week")


def best_sellers_from_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top brands and vendors, using the stored daily revenue instead of order lines."""
    order_type = settings.catalog_alert_order_type
    daily_revenue = daily_revenue_stream(
        spark, data_dir, output_dir, order_type=order_type
    )
    recent = daily_revenue.filter(col("order_date") >= settings.sales_since)
    if settings.sales_through:
        recent = recent.filter(col("order_date") <= settings.sales_through)
    revenue = recent.groupBy(*NAME_KEY).agg(
        money_sum("gross_revenue").alias("gross_revenue")
    )
    catalog_names = InputTables(spark, data_dir)["catalog_names"]
    top_sellers = best_sellers(revenue, catalog_names, settings.catalog_alert_top)
    return top_sellers.select(
        "entity_kind", "revenue_rank", "entity_id", "source_name", "gross_revenue"
    )


def _upsert_daily_revenue(revision: Revision, lines: DataFrame) -> None:
    daily_revenue = revenue_by_name(lines, by=["order_date"])
    revision.upsert(
        DAILY_REVENUE,
        daily_revenue.withColumn("week", trunc("order_date", "week")),
        _merge_daily_revenue,
    )


def _merge_daily_revenue(stored: DataFrame, new: DataFrame) -> DataFrame:
    grouped = stored.unionByName(new).groupBy("week", "order_date", *NAME_KEY)
    return grouped.agg(
        F.sum("line_count").alias("line_count"),
        money_sum("gross_revenue").alias("gross_revenue"),
    )
