"""Column expressions that format values as display text and colours."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace, unix_micros, when

from partpulse.functions.ratios import MONEY_TOTAL
from partpulse.functions.times import local_date

# 1970-01-01 00:00:02 UTC, the promotions table's sentinel for "no end date".
_NO_END_MICROS = 2_000_000

# Characters to escape in HTML text. The ampersand must come first to avoid double escaping.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def plain_text(column: str) -> Column:
    """Cast the value to a string, replacing null with an empty string."""
    return expr(f"coalesce(string({column}), '')")


def pct_text(column: str, fixed: bool = True) -> Column:
    """Format as ``12.50%``, or ``12.5%`` when not ``fixed``. Null becomes an empty string."""
    digits = f"string(CAST({column} AS {MONEY_TOTAL}))"
    if not fixed:
        digits = f"regexp_replace({digits}, '0$', '')"
    return plain_text(f"{digits} || '%'")


def promo_text(end_column: str) -> Column:
    """Format a promotion's UTC end date, or return ``-`` if it has none."""
    has_end_date = unix_micros(end_column) != _NO_END_MICROS
    return when(has_end_date, local_date(end_column, "UTC").cast("string")).otherwise(
        "-"
    )


def share_colour(column: str, threshold: float) -> Column:
    """Return ``red`` for a number or percentage string at or above the threshold, else null."""
    number = f"try_cast(btrim(string({column}), '%') AS double)"
    return expr(f"if({number} >= {threshold}, 'red', NULL)")


def flag_colour(flag: str) -> Column:
    """Return ``green`` if the flag is ``Yes``, else null."""
    return expr(f"if({flag} = 'Yes', 'green', NULL)")


def escape_html(text: Column) -> Column:
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text
