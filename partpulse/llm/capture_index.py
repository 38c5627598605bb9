"""A two-level index of sorted text lines for prefix search.

Lines are range-partitioned and sorted into parts. Each part is a file of independently compressed
blocks, with a sparse index of each block's first line and byte range::

    <name>.cdx.gz    the blocks, which together form a valid gzip file
    <name>.idx       offset, length and first line of each block
    parts/           a manifest table with the name and first line of each part, written last

A lookup binary-searches the manifest, then a part's block index, and reads only candidate blocks.
"""

import gzip
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from partpulse.llm.archive_files import ArchiveFolder
from partpulse.llm.batches import (
    to_column_batches,
    map_slices,
    iter_rows,
    with_computed_columns,
)

BLOCK_LINES = 1_000
# Cap the number of parts because the manifest is sent to the search tasks.
MAX_PARTS = 20_000
LINES_PER_PART = 2_000_000

_PARTS_SCHEMA = {"first_line": "string", "name": "string"}
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#]*@)?(?P<host>\[[^\]]*+\]|[^/?#:]*+)(?P<port>[^/?#]*+)"
    r"(?P<path>[^?#]*+)\??(?P<query>[^#]*+)"
)
# Sorts after every character that a line can contain.
_PREFIX_END_SENTINEL = "\x7f"


def percent_encode_url(url: str | bytes) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in a URL."""
    return quote(url, safe=punctuation)


def url_key(url: str) -> str:
    """Return a SURT-style sort key: ``https://www.a.org/B?y&x#z`` becomes ``org,a)/b?x&y``."""
    host, port, path, query = _URL_PATTERN.match(
        percent_encode_url(url).lower()
    ).groups()
    labels = host.strip(".").removeprefix("www.").split(".")
    host_key = ",".join(reversed(labels)) + ("" if port in (":80", ":443") else port)
    return f"{host_key}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def write_index(
    lines: DataFrame,
    line_count: int,
    uri: str,
    block_lines: int = BLOCK_LINES,
    part_lines: int = LINES_PER_PART,
) -> None:
    """Index the ``line_count`` values of the ``line`` column, which must be printable ASCII."""
    n_partitions = min(line_count // part_lines + 1, MAX_PARTS)
    sorted_df = lines.repartitionByRange(n_partitions, "line").sortWithinPartitions(
        "line"
    )
    write_partition = partial(_write_part, ArchiveFolder(uri), block_lines)
    map_slices(sorted_df, _PARTS_SCHEMA, write_partition).write.parquet(f"{uri}/parts")


class CaptureIndex:
    """Reader for a complete index written by ``write_index``."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._uri = uri
        self._parts = sorted(
            spark.read.parquet(f"{uri}/parts").select(*_PARTS_SCHEMA).collect()
        )

    def search(self, prefixes: DataFrame) -> DataFrame:
        """Return each distinct non-null ``prefix`` with every ``line`` that starts with it."""
        first_lines = [p.first_line for p in self._parts]
        part_names = [p.name for p in self._parts]

        def find_candidate_parts(prefix_batch: pa.Array) -> tuple[list[list[str]]]:
            return (
                [
                    [part_names[i] for i in _find_prefix_range(first_lines, p)]
                    for p in prefix_batch.to_pylist()
                ],
            )

        distinct_df = prefixes.select("prefix").dropna().distinct()
        candidates_df = with_computed_columns(
            distinct_df, {"parts": "array<string>"}, find_candidate_parts, "prefix"
        )
        lookups_df = candidates_df.select(explode("parts").alias("part"), "prefix")
        sorted_df = lookups_df.hint("rebalance", "part").sortWithinPartitions(
            "part", "prefix"
        )
        search_partition = partial(_search_parts, ArchiveFolder(self._uri))
        return map_slices(
            sorted_df, {"prefix": "string", "line": "string"}, search_partition
        )


def search_part(
    folder: ArchiveFolder, name: str, prefixes: Iterable[str]
) -> Iterator[tuple[str, str]]:
    """Yield ``(prefix, line)`` matches from one part. Sorted prefixes reuse cached blocks."""
    with folder.open(f"{name}.idx") as index_file:
        block_index = [
            entry.split(" ", 2) for entry in index_file.read().decode().splitlines()
        ]
    first_lines = [first_line for _, _, first_line in block_index]
    with folder.open(f"{name}.cdx.gz") as data_file:

        @lru_cache(maxsize=2)
        def read_block(block_id: int) -> list[str]:
            offset, length, _ = block_index[block_id]
            return (
                gzip.decompress(data_file.read_at(int(length), int(offset)))
                .decode()
                .splitlines()
            )

        for prefix in prefixes:
            for lines in map(read_block, _find_prefix_range(first_lines, prefix)):
                matches = lines[
                    bisect_left(lines, prefix) : bisect_left(
                        lines, prefix + _PREFIX_END_SENTINEL
                    )
                ]
                yield from ((prefix, line) for line in matches)


def _find_prefix_range(first_lines: Sequence[str], prefix: str) -> range:
    """Return the indices of parts or blocks that may match ``prefix``, given their first lines."""
    return range(
        max(bisect_left(first_lines, prefix) - 1, 0),
        bisect_left(first_lines, prefix + _PREFIX_END_SENTINEL),
    )


def _write_part(
    folder: ArchiveFolder, block_lines: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    lines = (line for (line,) in iter_rows(parts))
    for first_line in lines:
        name = folder.new_name()
        remaining = chain([first_line], lines)
        with folder.create(f"{name}.cdx.gz") as data_file, folder.create(
            f"{name}.idx"
        ) as index_file:
            while block := list(islice(remaining, block_lines)):
                compressed = gzip.compress(
                    "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
                )
                index_file.write(
                    f"{data_file.tell()} {len(compressed)} {block[0]}\n".encode()
                )
                data_file.write(compressed)
        yield [first_line], [name]


def _search_parts(
    folder: ArchiveFolder, parts: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for name, rows in groupby(iter_rows(parts), itemgetter(0)):
        yield from to_column_batches(
            search_part(folder, name, map(itemgetter(1), rows))
        )
