"""Join-free lookups in small integer lists, such as the stored version numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, expr, get


def number_array(numbers: Sequence[int]) -> Column:
    return expr(f"CAST(array({', '.join(map(str, numbers))}) AS array<bigint>)")


def index_of(numbers: Sequence[int], value: str) -> Column:
    """Return the zero-based index of a column or SQL expression in ``numbers``, or -1 if absent."""
    return array_position(number_array(numbers), expr(value)).cast("int") - 1


def number_at(numbers: Sequence[int], index: Column) -> Column:
    """Return the number at a zero-based index, or null if out of bounds."""
    return get(number_array(numbers), index)
