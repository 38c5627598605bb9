"""Helpers for writing small input tables and comparing Spark results against DuckDB."""

import itertools
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from partpulse.sources.schemas import SCHEMAS
from partpulse.statements import load_statement

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}


class SimulatedFailure(Exception):
    """Raised by a test to simulate a job failing mid-run."""


def add_table_file(data_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Append one Parquet file to a table. Columns missing from a row are written as null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()]
    )
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), path / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        add_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> tuple[dict[str, str], list[tuple]]:
    """Run a query in DuckDB and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "**" / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = conn.sql(sql)
        types = (str(dtype).lower() for dtype in result.types)
        schema = {
            name: _SPARK_TYPES.get(dtype, dtype)
            for name, dtype in zip(result.columns, types)
        }
        return schema, result.fetchall()


def statement_with_replacements(sql: str, replacements: Mapping[str, str]) -> str:
    """Substitute constants in a SQL statement, asserting that each one is present."""
    assert all(old in sql for old in replacements)
    return re.sub(
        "|".join(map(re.escape, replacements)),
        lambda match: replacements[match[0]],
        sql,
    )


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def collect(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC to match DuckDB."""

    def normalize(value: object) -> object:
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(normalize, row)) for row in df.collect()]


def assert_matches_statement(df: DataFrame, name: str, data_dir: str) -> None:
    schema, rows = query_duckdb(data_dir, load_statement(name))
    assert df.dtypes == list(schema.items()), set(df.dtypes) ^ set(schema.items())
    actual = to_multiset(collect(df))
    expected = to_multiset(rows)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert actual == expected, f"{name} has {extra[:3]} and lacks {missing[:3]}"


def list_data_files(directory: str) -> set[Path]:
    return {
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and path.suffix != ".crc"
    }


def round_half_up(value: Fraction) -> Decimal:
    """Round to two decimal places, with ties rounded away from zero."""
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(f"{hundredths if value >= 0 else -hundredths}e-2")


def frame(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Create a DataFrame from tuples, with the schema given as `name=type` keyword arguments."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject a failure into the nth call of a method and assert that the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise SimulatedFailure("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield
