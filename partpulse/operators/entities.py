"""Operators for brand, vendor and category entities.

Per-entity results are keyed by ``entity_kind`` and ``entity_id``. This lets several kinds share
one scan and one shuffle, and gives names, catalog sizes and promotions the same join key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

ENTITY_KEY = ["entity_kind", "entity_id"]


@dataclass(frozen=True)
class Entity:
    """An entity kind and its id and name columns in product reports."""

    kind: str
    id_column: str
    name_column: str


BRAND = Entity("brand", "manufacturer_id", "brand")
VENDOR = Entity("vendor", "today_vendor_id", "vendor_name")
CATEGORY = Entity("category", "ptype_group_id", "category")
BRAND_AND_VENDOR = (BRAND, VENDOR)


def explode_by_entity(products: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Explode each row into one row per entity kind, adding the entity key."""
    key_exprs = [
        (f"'{e.kind}' AS entity_kind", f"{e.id_column} AS entity_id") for e in entities
    ]
    if len(key_exprs) == 1:
        return products.selectExpr("*", *key_exprs[0])
    structs_sql = ", ".join(f"struct({kind}, {id_})" for kind, id_ in key_exprs)
    return products.selectExpr("*", f"inline(array({structs_sql}))")


def select_entity_kind(df: DataFrame, entity: Entity) -> DataFrame:
    """Filter to one entity kind and rename the id and name to that kind's column names."""
    entity_df = df.filter(col("entity_kind") == entity.kind).drop("entity_kind")
    rename_map = {"entity_id": entity.id_column, "entity_name": entity.name_column}
    return entity_df.withColumnsRenamed(rename_map)


def filter_by_cohort(
    products: DataFrame, cohort: DataFrame, entity: Entity
) -> DataFrame:
    """Keep the product rows whose entity is in the cohort."""
    cohort_ids = select_entity_kind(cohort, entity).select(entity.id_column)
    return products.join(cohort_ids, entity.id_column, "left_semi")


def with_entity_name_columns(
    products: DataFrame, entity_names: DataFrame, *entities: Entity
) -> DataFrame:
    """Add the name of each given entity to product rows, or null if unknown."""
    for entity in entities:
        lookup_df = select_entity_kind(entity_names, entity).select(
            entity.id_column, entity.name_column
        )
        products = products.join(lookup_df, entity.id_column, "left")
    return products


def with_entity_name(df: DataFrame, entity_names: DataFrame) -> DataFrame:
    """Add ``entity_name`` by joining on the entity key, or null if unknown."""
    return df.join(entity_names.select(*ENTITY_KEY, "entity_name"), ENTITY_KEY, "left")


def catalog_sizes(
    products: DataFrame, entities: Sequence[Entity], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the distinct part numbers per entity as ``total_mpn``."""
    entity_df = explode_by_entity(products, entities).filter("entity_id IS NOT NULL")
    return entity_df.groupBy(*group_cols, *ENTITY_KEY).agg(
        count_distinct("mpn").alias("total_mpn")
    )


def get_last_promotion_end(
    products: DataFrame, promotions: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Return ``last_end_ts``, the latest promotion end date across each entity's products.

    Products and promotions are unioned and aggregated by id instead of joined, so partial
    aggregation collapses the duplicates in both before the shuffle.
    """
    entity_id_cols = [entity.id_column for entity in entities]
    end_dates = promotions.selectExpr("product_id AS id", "end_date")
    unioned_df = products.select("id", *entity_id_cols).unionByName(
        end_dates, allowMissingColumns=True
    )
    per_product_df = unioned_df.groupBy("id").agg(
        *(F.max(name).alias(name) for name in (*entity_id_cols, "end_date"))
    )
    entity_df = explode_by_entity(per_product_df, entities).filter(
        "entity_id IS NOT NULL"
    )
    return entity_df.groupBy(*ENTITY_KEY).agg(F.max("end_date").alias("last_end_ts"))
