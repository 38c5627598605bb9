"""Join the products of two snapshots and compute the changes between them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from partpulse.functions.ratios import pct_change
from partpulse.operators.joins import (
    SUM_COPIES_EXPR,
    UNIT_WEIGHTS,
    find_common_keys,
    count_copies,
    explode_copies_locally,
    salted_join,
    split_copies,
    mark_skewed_keys,
)
from partpulse.operators.lanes import (
    filter_nonzero_in_any_lane,
    get_lane_names,
    per_lane_expr,
    explode_lanes,
)
from partpulse.operators.snapshots import for_sale, is_for_sale, with_distinct_shipping
from partpulse.sources.scratch import materialize

# An offer is identified by its part and vendors, regardless of product id. The most selective
# column comes first, because Spark's sort compares a prefix of it before comparing full rows.
PAIRING_KEY = ("mpn", "manufacturer_id", "today_vendor_id", "original_vendor_id")

# Maps each measure name to its source column in a snapshot.
MEASURE_COLUMNS = {
    "quantity": "total_quantity",
    "cost": "today_cost",
    "price": "today_price",
    "ship_cost": "shipping_cost",
    "ship_price": "shipping_price",
}
PRODUCT_MEASURES = ("quantity", "cost", "price")
ALL_MEASURES = tuple(MEASURE_COLUMNS)
COST_AND_PRICE = ("cost", "price")

# Conditions for going out of stock or back in stock. Negative stock counts as non-zero.
STOCK_FLIP_CONDITIONS = {
    "out_of_stock": "previous_quantity != 0 AND current_quantity = 0",
    "in_stock": "previous_quantity = 0 AND current_quantity != 0",
}

_DESCRIPTIVE_COLUMNS = (
    "id",
    "manufacturer_id",
    "mpn",
    "ptype_id",
    "ptype_group_id",
    "today_vendor_id",
)

# Maximum number of duplicates that one row represents in a join whose result is exploded again.
_MAX_COPIES_PER_ROW = 16

# A transform that filters product rows or adds columns to them, such as the storefront scope.
ScopeFilter = Callable[[DataFrame], DataFrame]


class ShippingRates(NamedTuple):
    """One zone's shipping rates for the current and previous product snapshots."""

    current: DataFrame
    previous: DataFrame


@dataclass
class SharedJoinInputs:
    """Cache of join inputs for pairings that use the same snapshots, measures and rates.

    The first pairing deduplicates the snapshots, joins their rates and measures key skew. Later
    pairings reuse the result.
    """

    stored: Sequence[DataFrame] = ()


def change_columns(*measures: str) -> list[str]:
    """Return the current, previous and percentage change column names for each measure."""
    return [
        name for m in measures for name in (f"current_{m}", f"previous_{m}", f"{m}_pct")
    ]


def select_comparison_columns(products_df: DataFrame) -> DataFrame:
    """Select the product version columns needed for pairing."""
    measure_cols = (MEASURE_COLUMNS[m] for m in PRODUCT_MEASURES)
    return products_df.select(
        "version_no",
        *dict.fromkeys([*PAIRING_KEY, *_DESCRIPTIVE_COLUMNS]),
        *measure_cols,
    )


def pair_rows(
    current: DataFrame,
    previous: DataFrame,
    measures: Sequence[str],
    key: Sequence[str] = PAIRING_KEY,
    rates: ShippingRates | None = None,
    shared: SharedJoinInputs | None = None,
) -> DataFrame:
    """Inner join the current and previous rows on ``key``. Duplicate keys multiply the output."""
    join_inputs = _prepare_join_inputs(
        current, previous, measures, key, rates, shared=shared
    )
    left, right = (split_copies(side, _MAX_COPIES_PER_ROW) for side in join_inputs)
    right = right.withColumnsRenamed({"copies": "_previous", "first_copy": "_first"})
    pairs_df = salted_join(left, right, key, weights=("copies", "_previous")).drop(
        "_first"
    )
    return with_pct_changes(
        explode_copies_locally(_multiply_copies(pairs_df)), measures
    )


def distinct_pairs(
    current: DataFrame,
    previous: DataFrame,
    measures: Sequence[str],
    key: Sequence[str] = PAIRING_KEY,
    rates: ShippingRates | None = None,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
    scope: ScopeFilter | None = None,
    per_product: bool = True,
    shared: SharedJoinInputs | None = None,
) -> DataFrame:
    """Return the distinct rows of ``pair_rows``, with their occurrence counts in ``copies``.

    Each side is deduplicated before the join, so a million duplicates of a product yield one pair
    and the result needs no further deduplication. To batch several comparisons, distinguish them
    with ``by`` columns present in all inputs, or ``carry`` columns present only in ``previous``.
    ``scope`` is applied to the deduplicated current side, which avoids another join on the pairs.

    Counts and means do not need ids. If ``per_product`` is false, current products that differ
    only in their id are collapsed into one row, and ``products`` holds their count.

    If all inputs have the same lanes, their comparisons share every shuffle. The result is the
    same as running each comparison separately, with its index in ``lane``.
    """
    left, right = _prepare_join_inputs(
        current, previous, measures, key, rates, by, carry, shared
    )
    count_exprs = {"copies": SUM_COPIES_EXPR}
    if not per_product:
        left = left.drop("id")
        count_exprs["products"] = (
            "count_if(copies{lane} > 0)" if get_lane_names(left) else "count(*)"
        )
    if shared or get_lane_names(left):
        counts_per_side = (count_exprs, {"_previous": SUM_COPIES_EXPR})
        pairs_df = salted_join(
            left, right, [*key, *by], scope, UNIT_WEIGHTS, counts_per_side
        )
    else:
        left = left if per_product else count_copies(left, count_exprs)
        right = right.withColumnRenamed("copies", "_previous")
        pairs_df = salted_join(left, right, [*key, *by], scope)
    changes_df = with_pct_changes(
        filter_nonzero_in_any_lane(pairs_df, "least(copies{lane}, _previous{lane})"),
        measures,
    )
    return _multiply_copies(explode_lanes(changes_df, *count_exprs, "_previous"))


def with_pct_changes(pairs_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_pct`` from ``current_<measure>`` and ``previous_<measure>``."""
    return pairs_df.withColumns(
        {f"{m}_pct": pct_change(f"current_{m}", f"previous_{m}") for m in measures}
    )


def with_change_flags(pairs_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add 0/1 flags for a non-zero rounded change in each measure and for stock status changes."""
    conditions = {**{m: f"{m}_pct != 0" for m in measures}, **STOCK_FLIP_CONDITIONS}
    flag_exprs = (
        f"if({condition}, 1, 0) AS {name}_mark"
        for name, condition in conditions.items()
    )
    return pairs_df.selectExpr("*", *flag_exprs)


def find_unpaired_products(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return unpaired products for sale in either snapshot, with the first matching ``reason``."""
    columns = ("id", *PAIRING_KEY, "today_price", is_for_sale().alias("on_sale"))
    union_df = current.select(lit(True).alias("is_current"), *columns).union(
        previous.select(lit(False), *columns)
    )
    state_struct = f"struct({', '.join(PAIRING_KEY)}, today_price, on_sale)"
    products_df = union_df.groupBy("id").agg(
        expr(f"max({state_struct}) FILTER (WHERE is_current) AS now"),
        expr(f"max({state_struct}) FILTER (WHERE NOT is_current) AS before"),
    )
    # Nearly all products match their own previous version, so only the rest need the anti joins.
    is_same_offer = " AND ".join(
        f"now.{c} = before.{c}" for c in (*PAIRING_KEY, "on_sale")
    )
    products_df = products_df.filter(
        f"(now.on_sale OR before.on_sale) AND ({is_same_offer}) IS NOT TRUE"
    )
    paired_keys_df = find_common_keys(
        for_sale(current), for_sale(previous), PAIRING_KEY
    )
    for side in ("now", "before"):
        join_condition = " AND ".join(
            [f"{side}.on_sale", *(f"{side}.{c} = {c}" for c in PAIRING_KEY)]
        )
        products_df = products_df.join(
            paired_keys_df, expr(join_condition), "left_anti"
        )
    has_null_key = " OR ".join(
        f"{s}.{c} IS NULL" for s in ("now", "before") for c in PAIRING_KEY
    )
    return products_df.selectExpr(
        "id",
        f"""CASE
            WHEN before IS NULL THEN 'new'
            WHEN now IS NULL THEN 'removed'
            WHEN NOT before.on_sale THEN 'listed'
            WHEN NOT now.on_sale THEN 'delisted'
            WHEN {has_null_key} THEN 'null_key'
            WHEN now.today_vendor_id != before.today_vendor_id THEN 'vendor_switched'
            ELSE 'key_changed'
        END AS reason""",
        "coalesce(now, before).manufacturer_id AS manufacturer_id",
        "coalesce(now, before).mpn AS mpn",
        "now.today_vendor_id AS current_vendor_id",
        "before.today_vendor_id AS previous_vendor_id",
        "now.today_price AS current_price",
        "before.today_price AS previous_price",
    )


def _prepare_join_inputs(
    current: DataFrame,
    previous: DataFrame,
    measures: Sequence[str],
    key: Sequence[str],
    rates: ShippingRates | None,
    by: Sequence[str] = (),
    carry: Sequence[str] = (),
    shared: SharedJoinInputs | None = None,
) -> Sequence[DataFrame]:
    """Project each snapshot to the columns needed for pairing, as distinct rows with ``copies``.

    Multi-lane and shared inputs are read from tables, and deduplication of their previous side is
    deferred to the join.
    """
    if shared and shared.stored:
        return shared.stored
    key = [*key, *by]
    measure_cols = [
        MEASURE_COLUMNS[m] for m in measures if not rates or m in PRODUCT_MEASURES
    ]
    dimension_cols = list(dict.fromkeys([*key, *_DESCRIPTIVE_COLUMNS]))
    is_distinct = get_lane_names(current) and {*current.columns} == {
        *dimension_cols,
        *measure_cols,
        "copies",
    }
    current = current.select(*dimension_cols, *measure_cols, _copies_column(current))
    previous = previous.select(
        *dict.fromkeys([*key, "id", *carry]), *measure_cols, _copies_column(previous)
    )
    if rates:
        current = with_distinct_shipping(current, rates.current, by, eager=bool(shared))
        previous = with_distinct_shipping(
            previous, rates.previous, by, eager=bool(shared)
        )
    elif not is_distinct:
        current = count_copies(current)
    left = _side(current, "current", measures, dimension_cols)
    right = _side(previous, "previous", measures, [*key, *carry])
    if not (shared or get_lane_names(left)):
        return left, count_copies(right)
    left = materialize(left) if rates or shared else left
    right = materialize(right) if rates else right
    if shared:
        left, right = shared.stored = mark_skewed_keys(left, right, key)
    return left, right


def _multiply_copies(pairs_df: DataFrame) -> DataFrame:
    copies = expr("CAST(copies AS decimal(19,0)) * _previous")
    return pairs_df.withColumn("copies", copies).drop("_previous")


def _side(
    df: DataFrame, prefix: str, measures: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    measure_exprs = (f"{MEASURE_COLUMNS[m]} AS {prefix}_{m}" for m in measures)
    return df.selectExpr(*keep, *measure_exprs, "copies")


def _copies_column(df: DataFrame) -> Column:
    return col("copies") if "copies" in df.columns else lit(1).alias("copies")
