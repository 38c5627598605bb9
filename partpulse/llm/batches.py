"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partpulse.sources.files import HadoopFileSystem
from partpulse.sources.schemas import to_ddl
from partpulse.sources.scratch import get_checkpoint_dir

SLICE_BYTES = 2 << 20

# Estimated per-row overhead on top of the text size, so slices of short rows are bounded too.
_ROW_BYTES = 256
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())

# A kernel returns one array or list per output column.
Kernel = Callable[..., Sequence]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame,
    columns: Mapping[str, str],
    kernel: Kernel,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the typed ``columns`` by applying ``kernel`` to Arrow arrays of the ``inputs``.

    Only the inputs are sent to Python. Each task gets its own kernel copy, which may keep a cache.
    """
    _ship_package(df.sparkSession)
    schema = StructType.fromDDL(to_ddl(columns))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slice_batch(
                pa.RecordBatch.from_struct_array(batch), slice_bytes
            ):
                yield _to_record_batch(kernel(*part.columns), schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    kernel_udf = arrow_udf(compute, schema).asNondeterministic()
    input_columns = (col(c) if isinstance(c, str) else c for c in inputs)
    temp_column = f"result_{uuid.uuid4().hex}"
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(input_columns))
    )
    output_columns = {name: col(temp_column)[name] for name in columns}
    return (
        df.withColumn(temp_column, kernel_udf(input_struct))
        .withColumns(output_columns)
        .drop(temp_column)
    )


def map_slices(
    df: DataFrame,
    columns: Mapping[str, str],
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's slices, with ``columns`` as the output schema."""
    _ship_package(df.sparkSession)
    schema = StructType.fromDDL(to_ddl(columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in partition_fn(
            part for batch in batches for part in slice_batch(batch)
        ):
            yield _to_record_batch(result, schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    columns: Mapping[str, str],
    kernel: Kernel,
    key: str,
    *order_by: Column | str,
) -> DataFrame:
    """Apply ``kernel`` to batches of whole groups, sorted by the integer ``key`` and ``order_by``.

    Unlike ``applyInArrow``, this processes many small groups in one call. The caller must ensure
    that every group is small.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key, *order_by)
    return map_slices(
        sorted_df, columns, lambda parts: map(kernel, _rebatch_by_group(parts, key))
    )


def slice_batch(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices exceeding ``slice_bytes`` by at most one row."""
    sizes = np.full(batch.num_rows, _ROW_BYTES)
    for column in batch.columns:
        if column.type in _TEXT_TYPES:
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    bounds = run_bounds((np.cumsum(sizes) - sizes) // slice_bytes)
    return (batch[start:end] for start, end in zip(bounds[:-1], bounds[1:]))


def iter_rows(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for part in parts
        for row in zip(*(column.to_pylist() for column in part.columns))
    )


def to_column_batches(rows: Iterable[tuple]) -> Iterator[list[list]]:
    """Group rows into size-bounded batches and yield each batch as a list of columns."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if buffer_bytes >= SLICE_BYTES:
            yield [list(column) for column in zip(*buffer)]
            buffer, buffer_bytes = [], 0
    if buffer:
        yield [list(column) for column in zip(*buffer)]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + sizes[i])`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``data``, split at the offsets in ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as one binary value."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Decode binary values into matrix rows; the inverse of ``matrix_to_binary``."""
    return flatten_bytes(values)[0].view(dtype).reshape(len(values), -1)


def _rebatch_by_group(
    parts: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for part in parts:
        last_group_start = run_bounds(part[key].to_numpy())[-2]
        if last_group_start or (pending and pending[0][key][0] != part[key][0]):
            yield pa.concat_batches([*pending, part[:last_group_start]])
            pending = []
        pending.append(part[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _to_record_batch(result: Sequence, schema: StructType) -> pa.RecordBatch:
    return pa.record_batch(list(result), schema=to_arrow_schema(schema))


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    checkpoint_dir = get_checkpoint_dir(spark)
    fs = HadoopFileSystem(spark, checkpoint_dir)
    zip_path = f"{fs.folder_until_exit(checkpoint_dir)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    fs.write(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.uri(zip_path))
    _contexts_with_package.add(spark.sparkContext)
