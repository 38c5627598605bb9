"""Single-version snapshots of the product and shipping tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from partpulse.functions.ratios import zero_if_null
from partpulse.operators.joins import (
    count_copies,
    count_copies_for_join,
    explode_copies_distributed,
)
from partpulse.operators.lanes import (
    filter_nonzero_in_any_lane,
    get_lane_names,
    per_lane_expr,
    pad_missing_lanes,
)

# Every stored version is a full copy of its table, so real retention is far below this.
MAX_STORED_VERSIONS = 10_000

_RATE_KEY = ("id", "today_vendor_id")
_RATE_AMOUNTS = ("shipping_price", "shipping_cost")


def list_versions(table: DataFrame) -> list[int]:
    """Return the distinct version numbers of a versioned table in ascending order."""
    versions = table.select("version_no").distinct().orderBy("version_no")
    version_rows = versions.take(MAX_STORED_VERSIONS + 1)
    if len(version_rows) > MAX_STORED_VERSIONS:
        raise ValueError(f"the table holds more than {MAX_STORED_VERSIONS} versions")
    return [row.version_no for row in version_rows]


def at_version(table: DataFrame, version: int | None) -> DataFrame:
    """Return the snapshot at ``version``, or no rows if it is None.

    Filtering on a literal lets the scan prune other versions.
    """
    return table.filter(col("version_no") == lit(version)).drop("version_no")


def is_for_sale() -> Column:
    """Return a predicate that is false only when ``forsale`` is null or exactly ``no``."""
    return expr("forsale IS NOT NULL AND forsale != 'no'")


def for_sale(products: DataFrame) -> DataFrame:
    return products.filter(is_for_sale()).drop("forsale")


def get_zone_rates(shipping: DataFrame, zone_id: int) -> DataFrame:
    """Return one zone's shipping rates, with join keys renamed to match the product table."""
    rates = shipping.filter(col("shipping_zone_id") == zone_id).drop("shipping_zone_id")
    return rates.withColumnsRenamed(
        {"product_id": "id", "vendor_id": "today_vendor_id"}
    )


def with_shipping(products: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join products to the shipping rates of today's vendor, one row per match.

    Missing rates and null amounts default to 0.
    """
    return explode_copies_distributed(with_distinct_shipping(products, rates))


def with_distinct_shipping(
    products: DataFrame,
    rates: DataFrame,
    extra_keys: Sequence[str] = (),
    eager: bool = False,
) -> DataFrame:
    """Join like ``with_shipping``, but count duplicate rows in ``copies`` instead of repeating them.

    Products and rates may both be pre-aggregated into the same lanes. With ``eager``, the join keys
    of inputs without lanes are counted immediately, which saves each input one of its two shuffles.
    """
    join_keys = [*extra_keys, *_RATE_KEY]
    rates = rates.select(
        *join_keys, *_RATE_AMOUNTS, *(["copies"] if get_lane_names(rates) else [])
    )
    rates = _fill_null_rates(pad_missing_lanes(rates, join_keys))
    if get_lane_names(products):
        rates = _deduplicate_zero_rates(rates)
    elif eager:
        products, rates = count_copies_for_join([products, rates], join_keys)
    else:
        products = count_copies(products)
        rates = count_copies(rates)
    joined = products.join(
        rates.withColumnRenamed("copies", "_rates"), join_keys, "left"
    )
    copies_sql = "copies{lane} * coalesce(_rates{lane}, 1)"
    counted = filter_nonzero_in_any_lane(joined, copies_sql).withColumn(
        "copies", per_lane_expr(joined, copies_sql)
    )
    return _fill_null_rates(counted.drop("_rates"))


def _deduplicate_zero_rates(rates: DataFrame) -> DataFrame:
    """Deduplicate rates that have a zero amount.

    Rates aggregated into lanes are already distinct, except where a null was filled with 0.
    """
    has_zero = expr(f"0 IN ({', '.join(_RATE_AMOUNTS)})")
    return rates.filter(~has_zero).unionByName(count_copies(rates.filter(has_zero)))


def _fill_null_rates(df: DataFrame) -> DataFrame:
    return df.withColumns({column: zero_if_null(column) for column in _RATE_AMOUNTS})
