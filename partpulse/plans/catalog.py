"""Catalogue reports: sizes, promotions, storefront coverage and data quality."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from partpulse.functions.text import promo_text
from partpulse.operators import entities
from partpulse.operators.baselines import versions_as_of
from partpulse.operators.entities import (
    BRAND_AND_VENDOR,
    ENTITY_KEY,
    explode_by_entity,
    select_entity_kind,
)
from partpulse.operators.pairing import PAIRING_KEY
from partpulse.operators.sketches import approx_distinct
from partpulse.operators.snapshots import (
    at_version,
    for_sale,
    is_for_sale,
    with_shipping,
    get_zone_rates,
)
from partpulse.settings import DEFAULTS, Settings
from partpulse.sources.tables import InputTables

EXAMPLE_TIMESTAMP = datetime(2026, 3, 17, 7, tzinfo=UTC)


def for_sale_snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    moment: datetime = EXAMPLE_TIMESTAMP,
) -> DataFrame:
    """Return the products for sale and their shipping rates as of ``moment`` (time travel)."""
    tables = InputTables(spark, data_dir)
    product_version, shipping_version = versions_as_of(
        tables["table_commits"], moment, "product", "shipping"
    )
    products = for_sale(at_version(tables["product_versions"], product_version))
    rates = get_zone_rates(
        at_version(tables["shipping_versions"], shipping_version),
        settings.shipping_zone,
    )
    products_with_shipping = with_shipping(products, rates)
    return products_with_shipping.select(
        *products.columns, "shipping_price", "shipping_cost"
    )


def catalog_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct part numbers per brand and vendor in the live catalogue."""
    return entities.catalog_sizes(
        InputTables(spark, data_dir).live_catalog, BRAND_AND_VENDOR
    )


def approx_catalog_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate catalogue sizes for every version, shuffling sketches instead of part numbers."""
    products = explode_by_entity(
        InputTables(spark, data_dir)["product_versions"], BRAND_AND_VENDOR
    )
    return (
        products.filter("entity_id IS NOT NULL")
        .groupBy("entity_id", "entity_kind", "version_no")
        .agg(
            count("*").alias("stored_rows"), approx_distinct("mpn").alias("approx_mpn")
        )
        .select("version_no", *ENTITY_KEY, "stored_rows", "approx_mpn")
    )


def last_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest promotion end time per brand and vendor, which may be in the future."""
    tables = InputTables(spark, data_dir)
    promotion_ends = entities.get_last_promotion_end(
        tables.live_catalog, tables["promotions"], BRAND_AND_VENDOR
    )
    return promotion_ends.withColumn("last_promo_end", promo_text("last_end_ts"))


def storefront_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parts shown on each storefront."""
    return InputTables(spark, data_dir).storefront_links.parts_by_storefront()


def storefront_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return for-sale products missing from the storefront, and thus from alerts, with the reason."""
    tables = InputTables(spark, data_dir)
    for_sale_products = for_sale(tables.live_catalog)
    products = for_sale_products.select(
        "id", "manufacturer_id", "mpn", "total_quantity"
    ).distinct()
    return tables.storefront_links.gaps(products, settings.storefront)


def approx_storefront_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct parts and vehicles per storefront and brand."""
    storefront_fitments = InputTables(spark, data_dir).storefront_links.chains()
    return storefront_fitments.groupBy("storefront", "manufacturer_id").agg(
        approx_distinct("mpn").alias("approx_parts"),
        approx_distinct("vehicle_id").alias("approx_vehicles"),
    )


def snapshot_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that distort alerts, per product version.

    The checks cover duplicate rows and, among products for sale, null or non-unique pairing keys,
    missing amounts and unknown ids. Counts are rolled up from product to pairing key to version.
    """
    tables = InputTables(spark, data_dir)
    flagged_rows = tables["product_versions"].select(
        "version_no",
        "id",
        *PAIRING_KEY,
        is_for_sale().alias("on_sale"),
        expr("coalesce(today_cost, 0) = 0 AS no_cost"),
        expr("coalesce(today_price, 0) = 0 AS no_price"),
    )
    products = flagged_rows.groupBy(*flagged_rows.columns).agg(
        count("*").alias("copies")
    )
    key_counts = products.groupBy("version_no", *PAIRING_KEY).agg(
        expr("sum(copies) AS stored_rows"),
        expr("sum(copies - 1) AS repeated_rows"),
        expr("count_if(on_sale) AS for_sale"),
        expr("count_if(on_sale AND no_cost) AS no_cost"),
        expr("count_if(on_sale AND no_price) AS no_price"),
    )
    has_null_key = " OR ".join(f"{column} IS NULL" for column in PAIRING_KEY)
    count_exprs = {
        "stored_rows": "stored_rows",
        "repeated_rows": "repeated_rows",
        "for_sale": "for_sale",
        "null_key": f"if({has_null_key}, for_sale, 0)",
        "shared_key": f"if({has_null_key} OR for_sale = 1, 0, for_sale)",
        "no_cost": "no_cost",
        "no_price": "no_price",
    }
    for entity in BRAND_AND_VENDOR:
        id_column = entity.id_column
        known_flag = f"known_{entity.kind}"
        known_ids = select_entity_kind(tables["catalog_names"], entity).selectExpr(
            id_column, f"true AS {known_flag}"
        )
        key_counts = key_counts.join(known_ids, id_column, "left")
        count_exprs[f"unknown_{entity.kind}"] = (
            f"if({known_flag} OR {id_column} IS NULL, 0, for_sale)"
        )
    return key_counts.groupBy("version_no").agg(
        *(
            expr(f"sum({count_expr}) AS {name}")
            for name, count_expr in count_exprs.items()
        )
    )
