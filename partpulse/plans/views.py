"""Alert results exposed as temporary views for ad hoc SQL."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from partpulse.plans import catalog_alert, price_alert, price_moves, revenue
from partpulse.session import run_concurrently
from partpulse.settings import DEFAULTS, Settings
from partpulse.sources.scratch import materialize

VIEWS = (
    price_moves.price_changes,
    catalog_alert.inventory_changes,
    revenue.top_brands,
    revenue.top_vendors,
    price_alert.brand_increase_summary,
    price_alert.vendor_increase_summary,
    catalog_alert.brand_change_summary,
    catalog_alert.vendor_change_summary,
)

# Brands and vendors in either alert, with their revenue rank and their counts of rows with a cost
# or price increase and rows that went out of stock.
ALERTED_ENTITIES_SQL = """
WITH increases (entity_kind, entity_id, entity_name, price_up_share) AS (
    SELECT 'brand', manufacturer_id, brand, price_up_share FROM brand_increase_summary
    UNION ALL
    SELECT 'vendor', today_vendor_id, vendor_name, price_up_share FROM vendor_increase_summary
), changes (entity_kind, entity_id, entity_name, out_of_stock_share) AS (
    SELECT 'brand', manufacturer_id, brand, out_of_stock_share FROM brand_change_summary
    UNION ALL
    SELECT 'vendor', today_vendor_id, vendor_name, out_of_stock_share FROM vendor_change_summary
), ranks (entity_kind, entity_id, best_rank) AS (
    SELECT 'brand', manufacturer_id, min(revenue_rank) FROM top_brands GROUP BY manufacturer_id
    UNION ALL
    SELECT 'vendor', vendor_id, min(revenue_rank) FROM top_vendors GROUP BY vendor_id
), moves (brand_id, vendor_id, rose) AS (
    SELECT manufacturer_id, today_vendor_id, true
    FROM price_changes WHERE cost_pct > :rise_pct OR price_pct > :rise_pct
    UNION ALL
    SELECT manufacturer_id, today_vendor_id, false
    FROM inventory_changes WHERE out_of_stock_mark = 1
), counts AS (
    SELECT entity_kind, entity_id, count_if(rose) AS risen, count_if(NOT rose) AS sold_out
    FROM moves
    LATERAL VIEW stack(2, 'brand', brand_id, 'vendor', vendor_id) AS entity_kind, entity_id
    GROUP BY entity_kind, entity_id
)
SELECT entity_kind, entity_id, coalesce(i.entity_name, c.entity_name) AS entity_name,
    CASE
        WHEN out_of_stock_share IS NULL THEN 'price'
        WHEN price_up_share IS NULL THEN 'catalog'
        ELSE 'both'
    END AS alerted_by,
    price_up_share, out_of_stock_share, best_rank,
    coalesce(risen, 0) AS risen_rows, coalesce(sold_out, 0) AS sold_out_rows
FROM increases i
FULL JOIN changes c USING (entity_kind, entity_id)
LEFT JOIN ranks USING (entity_kind, entity_id)
LEFT JOIN counts USING (entity_kind, entity_id)
"""


def alert_views_for_sql(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    sql: str = ALERTED_ENTITIES_SQL,
) -> DataFrame:
    """Run a SQL query against the alerts' comparisons, rankings and summaries.

    Each function in ``VIEWS`` is registered as a temporary view of the same name, which replaces
    any existing view and remains in the session. The query can reference the ``rise_pct`` setting
    as the named parameter ``:rise_pct``.

    Inputs shared by several views are materialized first: the storefront's parts, and each alert's
    comparison sides, totals and best sellers. Joined pairs are not materialized, because a hot key
    produces far more pairs than it has input rows.
    """
    price_plan = price_alert.PriceAlert(spark, data_dir, settings)
    catalog_plan = catalog_alert.CatalogAlert(spark, data_dir, settings)
    storefront_parts = materialize(
        price_plan.tables.storefront_links.parts(settings.storefront)
    )
    price_plan.prepare_summaries(storefront_parts)
    catalog_plan.prepare_summaries(storefront_parts)
    extra_args = {
        price_moves.price_changes: [price_plan.shared],
        catalog_alert.inventory_changes: [catalog_plan.shared],
        price_alert.brand_increase_summary: [price_plan],
        price_alert.vendor_increase_summary: [price_plan],
        catalog_alert.brand_change_summary: [catalog_plan],
        catalog_alert.vendor_change_summary: [catalog_plan],
    }
    steps = (
        partial(view, spark, data_dir, settings, *extra_args.get(view, []))
        for view in VIEWS
    )
    for view, df in zip(VIEWS, run_concurrently(spark, *steps)):
        df.createOrReplaceTempView(view.__name__)
    return spark.sql(sql, {"rise_pct": settings.rise_pct})
