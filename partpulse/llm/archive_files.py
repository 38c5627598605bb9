"""Files on shared storage that Spark tasks write and read by byte range.

Each task attempt writes to unique file names. A file becomes visible only once a committed Spark
table references it, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


class ArchiveFolder:
    """A directory identified by a full URI, such as ``hdfs://host/crawl`` or ``file:/mnt/crawl``."""

    def __init__(self, uri: str) -> None:
        self.uri = uri

    def new_name(self) -> str:
        return uuid.uuid4().hex

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file under a temporary ``.open`` suffix and rename it on success."""
        fs, dir_path = self._location
        fs.create_dir(dir_path)
        with fs.open_output_stream(
            f"{dir_path}/{name}.open", compression=None
        ) as stream:
            yield stream
        fs.move(f"{dir_path}/{name}.open", f"{dir_path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        fs, dir_path = self._location
        return fs.open_input_file(f"{dir_path}/{name}")

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(self.uri.replace("s3a://", "s3://", 1), safe=":/@")
        )
