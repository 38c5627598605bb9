"""Streaming jobs that update the catalogue and stock tables as product versions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct, when

from partpulse.operators.history import stock_steps
from partpulse.operators.snapshots import is_for_sale, list_versions
from partpulse.session import run_concurrently
from partpulse.sources.schemas import PRODUCT_ATTRIBUTES, get_column_types
from partpulse.sources.scratch import materialize
from partpulse.sources.store import Dataset, Revision, Store
from partpulse.streaming.runner import CATCH_UP, Pace, run_into

_OWNER_COLUMNS = get_column_types(
    "product_versions", "manufacturer_id", "mpn", "today_vendor_id"
)
_STOCK_LEVEL_SCHEMA = {
    "id": "bigint",
    "version_no": "bigint",
    **_OWNER_COLUMNS,
    "current_quantity": "bigint",
}

CATALOG = Dataset(
    "products",
    {
        "id": "bigint",
        "first_version": "bigint",
        "last_version": "bigint",
        **get_column_types("product_versions", *PRODUCT_ATTRIBUTES),
    },
)
STOCK_LEVELS = Dataset(
    "stock_levels", _STOCK_LEVEL_SCHEMA, partition_by="version_no", regroup=False
)
LATEST_STOCK_LEVELS = Dataset("latest_stock_levels", _STOCK_LEVEL_SCHEMA)
STOCK_FLIPS = Dataset(
    "flips",
    {
        "id": "bigint",
        "version_no": "bigint",
        "previous_version": "bigint",
        "flip": "string",
        **_OWNER_COLUMNS,
        "current_quantity": "bigint",
        "previous_quantity": "bigint",
    },
    partition_by="version_no",
)


def live_catalog_upsert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert product versions into a table with the latest state of every product ever seen.

    The highest version takes precedence regardless of arrival order. A version contains nearly
    every product, so each batch is merged with the full table in a single aggregation.
    ``is_deleted`` is derived at read time, because a deletion only shows up as a product's absence
    from a version.
    """
    store = Store(spark, output_dir, "live_catalog")

    def process_batch(revision: Revision, batch: DataFrame) -> None:
        updates = batch.selectExpr(
            "id",
            "version_no AS first_version",
            "version_no AS last_version",
            *PRODUCT_ATTRIBUTES
        )
        revision.replace(
            CATALOG, _get_latest_product_state(store.read(CATALOG).unionByName(updates))
        )

    run_into(store, data_dir, "product_versions", process_batch, pace)
    catalog = store.read(CATALOG)
    is_deleted = col("last_version") < catalog.agg(F.max("last_version")).scalar()
    return catalog.select(
        "id",
        "first_version",
        "last_version",
        is_deleted.alias("is_deleted"),
        *PRODUCT_ATTRIBUTES
    )


def stock_flips_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Record an event whenever a product for sale goes out of stock or is restocked.

    In-order versions are compared only with each product's latest stock level. The full history is
    also stored, so that a product's flips can be recomputed when one of its rows arrives late.
    """
    store = Store(spark, output_dir, "stock_flips")
    run_into(store, data_dir, "product_versions", _record_stock_flips, pace)
    return store.read(STOCK_FLIPS)


def _get_latest_product_state(products: DataFrame) -> DataFrame:
    state = struct("last_version", *PRODUCT_ATTRIBUTES)
    merged = products.groupBy("id").agg(
        F.min("first_version").alias("first_version"),
        max_by(state, "last_version").alias("state"),
    )
    return merged.select("id", "first_version", "state.*")


def _record_stock_flips(revision: Revision, batch: DataFrame) -> None:
    store = revision.store
    batch_versions = list_versions(batch)
    if not batch_versions:
        return
    seen_versions = store.notes.get("versions", [])
    revision.notes["versions"] = sorted({*seen_versions, *batch_versions})
    affected_versions = [
        version
        for version in revision.notes["versions"]
        if version >= batch_versions[0]
    ]
    is_in_order = all(version <= batch_versions[0] for version in seen_versions)

    quantity = when(is_for_sale(), col("total_quantity"))
    new_levels = batch.withColumn("current_quantity", quantity).select(
        *STOCK_LEVELS.columns
    )
    flips, latest_levels = store.read(STOCK_FLIPS, affected_versions), store.read(
        LATEST_STOCK_LEVELS
    )
    if is_in_order:
        # A version may span several batches, and the flips from its earlier batches remain valid.
        history, latest_levels = latest_levels, latest_levels.limit(0)
    else:
        product_ids = materialize(new_levels.select("id").distinct())
        history = store.read(STOCK_LEVELS).join(product_ids, "id", "left_semi")
        flips, latest_levels = (
            df.join(product_ids, "id", "left_anti") for df in (flips, latest_levels)
        )
    transitions = materialize(
        stock_steps(history.union(new_levels)).filter("flip IS NOT NULL OR is_latest")
    )
    new_flips = transitions.filter(
        isnotnull("flip") & col("version_no").isin(affected_versions)
    )
    flips = flips.union(new_flips.select(*STOCK_FLIPS.columns)).distinct()
    latest_levels = latest_levels.union(
        transitions.filter("is_latest").select(*LATEST_STOCK_LEVELS.columns)
    )
    run_concurrently(
        store.spark,
        lambda: revision.replace(STOCK_FLIPS, flips, affected_versions),
        lambda: revision.replace(LATEST_STOCK_LEVELS, latest_levels),
        lambda: revision.append(STOCK_LEVELS, new_levels, batch_versions),
    )
