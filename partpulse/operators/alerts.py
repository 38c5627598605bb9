"""Aggregate product pairs into brand and vendor alerts.

Input pairs come from ``pairing.distinct_pairs`` and include ``products`` and ``on_storefront``.
One aggregation computes the totals per entity; summaries and means are derived from those totals.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from partpulse.functions.ratios import MONEY_TOTAL, rounded_ratio, share
from partpulse.functions.text import pct_text
from partpulse.operators.entities import (
    ENTITY_KEY,
    VENDOR,
    Entity,
    explode_by_entity,
    catalog_sizes,
)
from partpulse.operators.pairing import ALL_MEASURES, COST_AND_PRICE

INCREASE_METRICS = (
    "total_mpn",
    "cost_up_count",
    "cost_up_share",
    "price_up_count",
    "price_up_share",
)
CHANGE_KINDS = ("in_stock", "out_of_stock", "cost", "price", "ship_cost", "ship_price")
CHANGE_SHARES = tuple(f"{kind}_share" for kind in CHANGE_KINDS)


def increase_totals(
    pairs: DataFrame,
    entities: Sequence[Entity],
    threshold_pct: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count storefront pairs per entity whose cost or price rose by more than ``threshold_pct``.

    ``total_mpn``, the denominator for these counts, is the number of matched storefront parts.
    """
    count_conditions = {
        f"{m}_up_count": f"{m}_pct > {threshold_pct}" for m in COST_AND_PRICE
    }
    totals = _aggregate_by_entity(
        pairs, entities, count_conditions, COST_AND_PRICE, group_cols
    )
    return totals.withColumnRenamed("matched_mpn", "total_mpn")


def with_vendor_catalog_size(
    totals: DataFrame, catalog: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Set each vendor's ``total_mpn`` to its part count in ``catalog``, or null if absent."""
    sizes = catalog_sizes(catalog, [VENDOR], group_cols).withColumnRenamed(
        "total_mpn", "carried"
    )
    total_mpn = expr(f"if(entity_kind = '{VENDOR.kind}', carried, total_mpn)")
    joined_df = totals.join(sizes, [*group_cols, *ENTITY_KEY], "left")
    return joined_df.withColumn("total_mpn", total_mpn).drop("carried")


def filter_widespread_increases(totals: DataFrame, min_share_pct: float) -> DataFrame:
    """Keep entities whose cost and price increases both reach ``min_share_pct`` of ``total_mpn``.

    The numerator counts pairs and the denominator counts part numbers, so a share can exceed 100.
    """
    lowest_share = share("least(cost_up_count, price_up_count)", "total_mpn")
    shares = {
        f"{m}_up_share": share(f"{m}_up_count", "total_mpn") for m in COST_AND_PRICE
    }
    return totals.filter(
        col("on_storefront") & (lowest_share >= min_share_pct)
    ).withColumns(shares)


def change_totals(
    pairs: DataFrame, entities: Sequence[Entity], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count storefront pairs per entity for each of the six change flags."""
    count_conditions = {f"{kind}_count": f"{kind}_mark = 1" for kind in CHANGE_KINDS}
    return _aggregate_by_entity(
        pairs, entities, count_conditions, ALL_MEASURES, group_cols
    )


def filter_widespread_changes(totals: DataFrame, min_share_pct: float) -> DataFrame:
    """Keep entities where any kind of change reaches ``min_share_pct`` of the matched parts."""
    count_cols = [f"{kind}_count" for kind in CHANGE_KINDS]
    highest_share = share(f"greatest({', '.join(count_cols)})", "matched_mpn")
    shares = {
        name: share(count_col, "matched_mpn")
        for name, count_col in zip(CHANGE_SHARES, count_cols)
    }
    return totals.filter(highest_share >= min_share_pct).withColumns(shares)


def has_mean_increase(threshold_pct: float) -> Column:
    """Match totals whose unrounded mean cost or price change exceeds ``threshold_pct - 0.01``."""
    lower_bound = Decimal(str(threshold_pct)) - Decimal("0.01")
    return expr(f"greatest(cost_pct_sum, price_pct_sum) > pair_count * {lower_bound}")


def with_mean_changes(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``mean_<measure>_change``, the mean over an entity's pairs, as a percentage string."""
    means = {
        f"mean_{m}_change": rounded_ratio(f"{m}_pct_sum", "pair_count")
        for m in measures
    }
    return totals.withColumns(means).withColumns(
        {name: pct_text(name) for name in means}
    )


def has_in_stock_increase(threshold_pct: float) -> Column:
    """Match pairs with stock to reprice whose cost or price rose by at least ``threshold_pct``."""
    return expr(
        f"(cost_pct >= {threshold_pct} OR price_pct >= {threshold_pct}) AND current_quantity != 0"
    )


def has_any_change(measures: Sequence[str]) -> Column:
    """Match pairs with a non-zero rounded change in at least one measure."""
    return expr(" OR ".join(f"{m}_pct != 0" for m in measures))


def _aggregate_by_entity(
    pairs: DataFrame,
    entities: Sequence[Entity],
    count_conditions: Mapping[str, str],
    measures: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Aggregate pairs per entity.

    Counts use distinct storefront pairs. The sums used for means cover all pairs, including
    duplicates.
    """
    weighted_changes = {
        m: f"CAST(nullif({m}_pct, 0) AS {MONEY_TOTAL}) * copies" for m in measures
    }
    agg_exprs = [
        "bool_or(on_storefront) AS on_storefront",
        "count(DISTINCT if(on_storefront, mpn, NULL)) AS matched_mpn",
        *(
            f"sum(if(on_storefront AND {condition}, products, 0)) AS {name}"
            for name, condition in count_conditions.items()
        ),
        "sum(copies) AS pair_count",
        *(
            f"coalesce(sum({change}), 0) AS {m}_pct_sum"
            for m, change in weighted_changes.items()
        ),
    ]
    return (
        explode_by_entity(pairs, entities)
        .groupBy(*group_cols, *ENTITY_KEY)
        .agg(*map(expr, agg_exprs))
    )
