"""Revenue by brand and vendor name, and the best-seller rankings derived from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    lit,
    when,
)

from partpulse.functions.ratios import money_sum
from partpulse.operators.entities import (
    BRAND,
    BRAND_AND_VENDOR,
    ENTITY_KEY,
    VENDOR,
    Entity,
)
from partpulse.operators.ordering import top_n

NAME_KEY = ["entity_kind", "source_name"]


def filter_sales_lines(
    sales_df: DataFrame,
    since: date | None = None,
    through: date | None = None,
    order_type: str = "Sale",
) -> DataFrame:
    """Filter sales lines by order type and an optional inclusive date range."""
    condition = col("order_type") == order_type
    if since:
        condition &= col("order_date") >= since
    if through:
        condition &= col("order_date") <= through
    return sales_df.filter(condition)


def revenue_by_name(
    sales_df: DataFrame,
    entities: Sequence[Entity] = BRAND_AND_VENDOR,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``line_count`` and ``gross_revenue`` by raw source name, including null."""
    name_cols = [entity.kind for entity in entities]
    unpivoted_df = sales_df.unpivot([*by, "gross_revenue"], name_cols, *NAME_KEY)
    return unpivoted_df.groupBy(*by, *NAME_KEY).agg(
        count("*").alias("line_count"),
        money_sum("gross_revenue").alias("gross_revenue"),
    )


def explode_source_names(names_df: DataFrame) -> DataFrame:
    """Return one row per brand or vendor id and each ``source_name`` it has in the sales data."""
    kind = col("entity_kind")
    source_names = when(kind == BRAND.kind, array("entity_name")).when(
        kind == VENDOR.kind, array_distinct("source_names")
    )
    exploded_df = names_df.select(
        *ENTITY_KEY, explode(source_names).alias("source_name")
    )
    return exploded_df.filter("source_name IS NOT NULL")


def resolve_ids(revenue_df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Left join each name to every matching ``entity_id``. Unmatched names get a null id."""
    return revenue_df.join(explode_source_names(names_df), NAME_KEY, "left")


def best_sellers(revenue_df: DataFrame, names_df: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` ``revenue_by_name`` rows per entity kind, with ids and ``revenue_rank``.

    Ranking is by name, not id: two spellings of a vendor rank separately, a name shared by two ids
    takes two ranks, and an unmatched name also takes one.
    """
    order_by = [
        desc_nulls_last("gross_revenue"),
        asc_nulls_last("source_name"),
        asc_nulls_last("entity_id"),
    ]
    return top_n(
        resolve_ids(revenue_df, names_df), n, order_by, ["entity_kind"], "revenue_rank"
    )


def flag_best_sellers(
    df: DataFrame, best_sellers_df: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a Yes/No flag for membership in ``best_sellers_df``, a top-N small enough to broadcast."""
    lookup_df = broadcast(
        best_sellers_df.select(*on).distinct().withColumn(flag_col, lit("Yes"))
    )
    return df.join(lookup_df, list(on), "left").fillna("No", [flag_col])
