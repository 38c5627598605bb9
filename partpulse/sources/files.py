"""File operations for the jobs, on any Hadoop-compatible file system.

This module only ever deletes directories that it created itself.
"""

import secrets
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._config = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._config)
        self._made: set[str] = set()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, so that other processes can resolve it."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names(self, directory: str) -> list[str]:
        """List a directory's entry names, sorted, excluding those that Spark treats as hidden."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not _is_hidden(name))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Write a new file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @contextmanager
    def draft_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging directory and delete it when the block exits."""
        staging_dir = self._make_folder(parent, "_draft")
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)

    @contextmanager
    def new_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create an empty directory and delete it if the block raises."""
        directory = self._make_folder(parent, prefix)
        try:
            yield directory
        except BaseException:
            self._system.delete(self._path(directory), True)
            raise
        self._made.add(directory)

    def folder_until_exit(self, parent: str) -> str:
        """Create a scratch directory that is deleted when the application exits."""
        scratch_dir = self._make_folder(parent, "partpulse-scratch")
        self._system.deleteOnExit(self._path(scratch_dir))
        return scratch_dir

    def publish(self, staged_path: str, path: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        self._system.mkdirs(self._path(path).getParent())
        if self.exists(path) or not self._system.rename(
            self._path(staged_path), self._path(path)
        ):
            raise FileExistsError(f"cannot publish {path}; has another run written it?")

    def set_aside(self, path: str, archive_dir: str) -> None:
        """Move ``path`` to a unique name under ``archive_dir`` so that the path can be reused."""
        self.publish(
            path, f"{archive_dir}/{self._path(path).getName()}-{secrets.token_hex(8)}"
        )

    def retire(self, keep: Collection[str]) -> None:
        """Delete directories created by this instance's ``new_folder`` that are not in ``keep``."""
        for directory in self._made - set(keep):
            self._system.delete(self._path(directory), True)
            self._made.remove(directory)

    def parquet_columns(self, path: str) -> list[str] | None:
        """Return a Parquet footer's column names, or None for a zero-byte file (Spark skips it)."""
        if not self._system.getFileStatus(self._path(path)).getLen():
            return None
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_class.open(self._config, self._path(path))
        try:
            schema = reader.getFileMetaData().getSchema()
            return [schema.getFieldName(i) for i in range(schema.getFieldCount())]
        finally:
            reader.close()

    def _make_folder(self, parent: str, prefix: str) -> str:
        directory = f"{parent}/{prefix}-{secrets.token_hex(8)}"
        self._system.mkdirs(self._path(directory))
        return directory


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
