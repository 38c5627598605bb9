"""Approximate distinct counts in bounded memory using HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations out.
_LOG2_REGISTERS = 14


def approx_distinct(column: str) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null values.

    The sketch starts out sparse and allocates its registers only when needed, which suits many
    small groups. Values are hashed first because the sketch would ignore empty strings.
    """
    hashed = when(isnotnull(column), xxhash64(column))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _LOG2_REGISTERS))
