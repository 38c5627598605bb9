"""Deterministic, size-bounded training samples that are independent of input partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from partpulse.operators.ordering import top_n

MAX_CLASSES = 256

# Pre-filter to this multiple of the sample size so that only the candidate rows are shuffled.
_OVERSAMPLING_FACTOR = 1.25


def sample(df: DataFrame, size: int, key: str) -> DataFrame:
    """Sample at most ``size`` rows by the hash of ``key``. Return all rows if the input fits."""
    candidates = df.filter(
        _hash_to_unit_interval(key) * df.count() < _OVERSAMPLING_FACTOR * size
    )
    return candidates.orderBy(_hash_to_unit_interval(key), *df.columns).limit(size)


def sample_per_class(df: DataFrame, size: int, key: str, label: str) -> DataFrame:
    """Sample at most ``size`` rows per non-null ``label``. Raise if labels exceed ``MAX_CLASSES``."""
    counts = df.filter(isnotnull(label)).groupBy(label).count().take(MAX_CLASSES + 1)
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} values")
    if not counts:
        return df.limit(0)
    class_size = create_map(*(lit(value) for row in counts for value in row))[
        col(label)
    ]
    candidates = df.filter(
        _hash_to_unit_interval(key) * class_size < _OVERSAMPLING_FACTOR * size
    )
    return top_n(
        candidates, size, [_hash_to_unit_interval(key), *df.columns], [label], "_rank"
    ).drop("_rank")


def _hash_to_unit_interval(key: str) -> Column:
    """Hash the ``key`` column to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(key), 11) / float(1 << 53)
