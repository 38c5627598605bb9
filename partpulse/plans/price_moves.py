"""Reports on per-product cost and price changes against a baseline from about a day earlier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from partpulse.functions.calendar import Span
from partpulse.functions.ratios import margin, share
from partpulse.operators.baselines import VersionPair, filter_commits
from partpulse.operators.entities import (
    BRAND,
    BRAND_AND_VENDOR,
    CATEGORY,
    ENTITY_KEY,
    VENDOR,
    explode_by_entity,
    with_entity_name,
    with_entity_name_columns,
)
from partpulse.operators.joins import aggregate_per_key
from partpulse.operators.outliers import compute_clipped_means
from partpulse.operators.pairing import (
    COST_AND_PRICE,
    PRODUCT_MEASURES,
    ScopeFilter,
    SharedJoinInputs,
    change_columns,
    distinct_pairs,
    pair_rows,
    find_unpaired_products,
    with_change_flags,
)
from partpulse.operators.snapshots import at_version, for_sale
from partpulse.plans.alert import PART_COLUMNS
from partpulse.plans.commits import get_lookback_versions
from partpulse.settings import DEFAULTS, Settings
from partpulse.sources.tables import InputTables


def build_price_pairs(
    tables: InputTables,
    versions: VersionPair,
    scope: ScopeFilter | None = None,
    per_product: bool = False,
    shared: SharedJoinInputs | None = None,
) -> DataFrame:
    """Return the distinct pairs of for-sale products from the current and baseline versions."""
    snapshots = _get_for_sale_snapshots(tables, versions)
    return distinct_pairs(
        *snapshots,
        PRODUCT_MEASURES,
        scope=scope,
        per_product=per_product,
        shared=shared,
    )


def price_changes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    shared: SharedJoinInputs | None = None,
) -> DataFrame:
    """Join each for-sale product to the same offer about a day earlier, including unchanged ones."""
    tables = InputTables(spark, data_dir)
    pairs = pair_rows(
        *_get_for_sale_snapshots(tables, get_lookback_versions(tables, settings)),
        PRODUCT_MEASURES,
        shared=shared,
    )
    named = with_entity_name_columns(
        pairs, tables["catalog_names"], BRAND, CATEGORY, VENDOR
    )
    return with_change_flags(named, COST_AND_PRICE).select(
        "id",
        *PART_COLUMNS,
        "current_quantity",
        "previous_quantity",
        *(name for m in COST_AND_PRICE for name in (*change_columns(m), f"{m}_mark")),
    )


def unpaired_products(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the for-sale products left unmatched by the price comparison, with the reason."""
    tables = InputTables(spark, data_dir)
    products = tables["product_versions"]
    versions = get_lookback_versions(tables, settings)
    return find_unpaired_products(
        at_version(products, versions.current), at_version(products, versions.baseline)
    )


def change_size_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bucket each brand's and vendor's cost and price changes by size and direction for charting."""
    tables = InputTables(spark, data_dir)
    pairs = build_price_pairs(tables, get_lookback_versions(tables, settings))
    metrics = [col(f"{measure}_pct").alias(measure) for measure in COST_AND_PRICE]
    entity_pairs = explode_by_entity(pairs, BRAND_AND_VENDOR)
    changes = entity_pairs.unpivot([*ENTITY_KEY, "products"], metrics, "metric", "pct")
    pct, threshold = col("pct"), settings.rise_pct
    buckets = {
        "large_falls": pct < -threshold,
        "small_falls": (pct >= -threshold) & (pct < 0),
        "unchanged": pct == 0,
        "small_rises": (pct > 0) & (pct <= threshold),
        "large_rises": pct > threshold,
    }
    counts = changes.groupBy(*ENTITY_KEY, "metric").agg(
        *(
            F.sum(col("products") * condition.cast("int")).alias(bucket)
            for bucket, condition in buckets.items()
        )
    )
    named = with_entity_name(counts, tables["catalog_names"])
    return named.select(*ENTITY_KEY, "entity_name", "metric", *buckets)


def absorbed_cost_increases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return parts whose cost rose over 5% with no price increase, with margins before and after."""
    tables = InputTables(spark, data_dir)
    pairs = build_price_pairs(
        tables, get_lookback_versions(tables, settings), per_product=True
    )
    absorbed = pairs.filter(
        (col("cost_pct") > settings.rise_pct) & (col("price_pct") <= 0)
    )
    metric_columns = ["current_quantity", *change_columns(*COST_AND_PRICE)]
    parts = absorbed.select(
        "id", "manufacturer_id", "mpn", "today_vendor_id", *metric_columns
    ).distinct()
    margins = (
        margin(f"{prefix}_price", f"{prefix}_cost").alias(f"{prefix}_margin")
        for prefix in ("current", "previous")
    )
    return with_entity_name_columns(
        parts, tables["catalog_names"], BRAND, VENDOR
    ).select(
        "id",
        "manufacturer_id",
        "brand",
        "mpn",
        "today_vendor_id",
        "vendor_name",
        *metric_columns,
        *margins,
        expr("coalesce(current_price < current_cost, false) AS below_cost"),
    )


def increases_after_promotion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count, per brand, the large price increases that follow a promotion ending between the loads."""
    tables = InputTables(spark, data_dir)
    versions = get_lookback_versions(tables, settings)
    commits = filter_commits(tables["table_commits"], table="product")
    baseline_ts, current_ts = (
        commits.filter(col("version_no") == version).select("commit_ts").scalar()
        for version in (versions.baseline, versions.current)
    )
    ended_between_loads = (col("start_date") <= baseline_ts) & Span(
        baseline_ts, current_ts
    ).contains("end_date")
    ended_promotions = (
        tables["promotions"].filter(ended_between_loads).selectExpr("product_id AS id")
    )
    promoted_products = aggregate_per_key(ended_promotions, ["id"]).withColumn(
        "promoted", lit(True)
    )

    pairs = build_price_pairs(tables, versions, per_product=True)
    price_increases = pairs.filter(col("price_pct") > settings.rise_pct)
    brand_counts = (
        price_increases.join(promoted_products, "id", "left")
        .groupBy("manufacturer_id")
        .agg(
            count("*").alias("price_up_count"),
            count("promoted").alias("after_promo_count"),
        )
    )
    return with_entity_name_columns(
        brand_counts, tables["catalog_names"], BRAND
    ).select(
        "manufacturer_id",
        "brand",
        "price_up_count",
        "after_promo_count",
        share("after_promo_count", "price_up_count").alias("after_promo_share"),
    )


def clipped_mean_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each brand's mean price change, excluding outliers such as misplaced decimal points."""
    tables = InputTables(spark, data_dir)
    changed_pairs = build_price_pairs(
        tables, get_lookback_versions(tables, settings)
    ).filter("price_pct != 0")
    pct_changes = changed_pairs.selectExpr(
        "manufacturer_id", "price_pct AS value", "copies"
    )
    return compute_clipped_means(pct_changes, "manufacturer_id")


def _get_for_sale_snapshots(
    tables: InputTables, versions: VersionPair
) -> tuple[DataFrame, DataFrame]:
    products = for_sale(tables["product_versions"])
    return at_version(products, versions.current), at_version(
        products, versions.baseline
    )
