"""Detect Parquet files with missing columns, which Spark would silently read as null."""

from collections.abc import Iterator, Sequence, Set
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from partpulse.sources.files import HadoopFileSystem

# Reading up to this many footers on the driver is faster than launching a Spark job.
# For longer file lists, this is the target number of files per task.
FILES_PER_TASK = 64


def find_file_missing_columns(
    spark: SparkSession, uris: Sequence[str], required_columns: Set[str]
) -> tuple[str, list[str]] | None:
    """Return one file that lacks required columns, with its missing columns, or None.

    The names in ``required_columns`` must be lower case.
    """

    def get_missing_columns(uri: str, file_columns: Sequence[str] | None) -> list[str]:
        partition_columns = (
            segment.partition("=")[0] for segment in uri.split("/") if "=" in segment
        )
        available_columns = {
            name.lower() for name in (*(file_columns or ()), *partition_columns)
        }
        return (
            [] if file_columns is None else sorted(required_columns - available_columns)
        )

    # Nested so that it is serialized with the task and executors do not need this package.
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            with fs.open_input_file(path) as file:
                missing = get_missing_columns(
                    uri, pq.read_schema(file).names if file.size() else None
                )
            if missing:
                yield pa.record_batch({"uri": [uri], "missing": [missing]})

    if len(uris) <= FILES_PER_TASK:
        paths = [unquote(uri) for uri in uris]
        results = (
            (
                path,
                get_missing_columns(
                    path, HadoopFileSystem(spark, path).parquet_columns(path)
                ),
            )
            for path in paths
        )
        return next((result for result in results if result[1]), None)
    uris_df = spark.createDataFrame(pa.table({"uri": uris})).repartition(
        len(uris) // FILES_PER_TASK
    )
    return (
        uris_df.mapInArrow(read_footers, "uri string, missing array<string>")
        .sort("uri")
        .first()
    )
