"""Sums, percentages and averages.

Every ratio is rounded exactly to two decimal places, with ties rounded away from zero.
Percentages are then cast to double, so comparisons with literals such as 5 or 4.99 are exact.
Ratio operands are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Wide enough for any total or count; also removes floating-point noise from double inputs.
_EXACT_DECIMAL = "decimal(32,6)"


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, casting to a fixed type so re-aggregation does not widen it."""
    return F.sum(amount).cast(MONEY_TOTAL)


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Return the quotient as a decimal with two places, or null if undefined."""
    return expr(_ratio_sql(numerator, denominator))


def share(part: str, whole: str) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is null or 0."""
    return expr(_percent_sql(part, whole))


def pct_change(current: str, previous: str) -> Column:
    """Return the percent change, or 0 if either value is null or ``previous`` is 0.

    This runs for every product pair and decimal division is slow, so it uses doubles whenever 100
    times their floating-point error would not change the result, and falls back to decimals.
    """
    basis_points = f"(double({current}) / double({previous}) - 1) * 10000"
    lower, upper = (f"rint({basis_points} * (1 {sign} 1e-9))" for sign in "-+")
    exact_pct = _percent_sql(
        f"{_cast_exact_sql(current)} - {_cast_exact_sql(previous)}", previous
    )
    return expr(f"""CASE
            WHEN (({current}) != ({previous}) AND ({previous}) != 0) IS NOT TRUE THEN 0
            WHEN {lower} = {upper} THEN bigint({lower}) / 100
            ELSE coalesce({exact_pct}, 0)
        END""")


def margin(price: str, cost: str) -> Column:
    """Return the gross margin as a percentage of the price."""
    return share(f"{_cast_exact_sql(price)} - {_cast_exact_sql(cost)}", price)


def conversion(orders: str, interactions: str) -> Column:
    """Return the conversion rate in orders per 100 interactions, or 0 if undefined."""
    return expr(f"coalesce({_percent_sql(orders, interactions)}, 0)")


def average_order_value(revenue: str, orders: str) -> Column:
    """Return revenue per order, or 0 if undefined."""
    return expr(f"coalesce({_ratio_sql(revenue, orders)}, 0)")


def _cast_exact_sql(value: str) -> str:
    return f"CAST({value} AS {_EXACT_DECIMAL})"


def _percent_sql(part: str, whole: str) -> str:
    return f"CAST({_ratio_sql(part, whole, times=100)} AS double)"


def _ratio_sql(numerator: str, denominator: str, times: int = 1) -> str:
    """Avoid double rounding: Spark rounds wide decimal quotients to six places, so 0.0049999 could
    end up as 0.01. Subtracting the remainder first gives an exact three-place quotient.
    """
    dividend = f"{_cast_exact_sql(numerator)} * {1_000 * times}"
    divisor = _cast_exact_sql(denominator)
    quotient = (
        f"try_divide({dividend} - try_mod({dividend}, {divisor}), {divisor} * 1000)"
    )
    return f"CAST({quotient} AS {MONEY_TOTAL})"
