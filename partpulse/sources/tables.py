"""Read the input tables and validate their columns.

``data_dir`` is a directory with one Parquet file or directory ``<table>.parquet`` per table. It can
also be ``catalog:<database>``, to read tables of any format from the session catalog.
"""

import re
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from partpulse.operators.snapshots import at_version, list_versions
from partpulse.operators.storefront import StorefrontLinks
from partpulse.sources.files import HadoopFileSystem
from partpulse.sources.footers import find_file_missing_columns
from partpulse.sources.schemas import SCHEMAS, conform_to_schema, to_ddl

LINK_TABLES = ("product_source", "mpn_product", "product_vehicle", "catalog_domain")

_CATALOG_PREFIX = "catalog:"
_VERSION_PARTITION_PATTERN = re.compile(r"/version_no=(-?\d+)/")


class MissingColumnError(ValueError):
    """An input table lacks a declared column, which Spark would silently read as null."""

    def __init__(self, source: str, columns: Iterable[str]) -> None:
        super().__init__(f"{source} lacks the columns {', '.join(sorted(columns))}")


class InputTables:
    """Reads the input tables with their declared schemas.

    Each table is opened once and reused, so all queries built from one instance see the same input.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._location = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self._checked_files: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.checked(name)
        return self._opened[name]

    def checked(self, name: str) -> DataFrame:
        """Read the table's current state, validating that new files have the declared columns."""
        df = self._open(name, self.spark.read)
        if not self._location.startswith(_CATALOG_PREFIX):
            new_files = sorted(set(df.inputFiles()) - self._checked_files)
            if mismatch := find_file_missing_columns(
                self.spark, new_files, set(SCHEMAS[name])
            ):
                raise MissingColumnError(
                    f"the file {mismatch[0]} of {name}.parquet", mismatch[1]
                )
            self._checked_files.update(new_files)
        return df

    def require(self, *names: str) -> list[DataFrame]:
        """Open several tables up front to fail fast if any is missing or invalid."""
        return [self[name] for name in names]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame that reads the table's files as they arrive."""
        self.checked(name)
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return self._open(name, reader)

    def register_views(self, *names: str) -> None:
        """Register the named tables (all by default) as temporary views for ``spark.sql``."""
        for name in names or SCHEMAS:
            self[name].createOrReplaceTempView(name)

    @cached_property
    def product_version_numbers(self) -> list[int]:
        """Product versions in ascending order, from partition paths if possible to avoid a scan."""
        products = self["product_versions"]
        matches = [
            _VERSION_PARTITION_PATTERN.search(file) for file in products.inputFiles()
        ]
        if matches and all(matches):
            return sorted({int(match[1]) for match in matches})
        return list_versions(products)

    @property
    def live_catalog(self) -> DataFrame:
        """The latest stored product snapshot, including products that are not for sale."""
        return at_version(
            self["product_versions"], max(self.product_version_numbers, default=None)
        )

    @property
    def storefront_links(self) -> StorefrontLinks:
        return StorefrontLinks(*self.require(*LINK_TABLES))

    def _open(self, name: str, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self._location.startswith(_CATALOG_PREFIX):
            table_name = f"{self._location.removeprefix(_CATALOG_PREFIX)}.{name}"
            df = reader.table(table_name)
            if missing := SCHEMAS[name].keys() - {
                column.lower() for column in df.columns
            }:
                raise MissingColumnError(table_name, missing)
            return conform_to_schema(df, SCHEMAS[name])

        path = f"{self._location}/{name}.parquet"
        fs = HadoopFileSystem(self.spark, self._location)
        if not fs.exists(path):
            raise FileNotFoundError(f"input table {name} is not at {path}")
        if isinstance(reader, DataStreamReader) and not fs.is_folder(path):
            # The streaming file source accepts a directory or a glob, but not a single file path.
            path = f"{self._location}/{{{name}}}.parquet"
        return reader.schema(to_ddl(SCHEMAS[name])).parquet(path)
