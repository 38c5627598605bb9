"""Read and write WARC 1.1 web archives, with an index for looking up captures by URL.

Each record is a separate gzip member, which allows random access by byte range::

    <archive>/records/<name>.warc.gz
    <archive>/index/        a ``capture_index`` of "<URL key> <record id> <type> <file> <range>"

Payloads are deduplicated: each is stored once in a response record, and other pages with the same
payload get a revisit record.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    split,
    struct,
)

from partpulse.llm.archive_files import ArchiveFolder
from partpulse.llm.batches import (
    to_column_batches,
    map_slices,
    iter_rows,
    with_computed_columns,
)
from partpulse.llm.capture_index import (
    CaptureIndex,
    percent_encode_url,
    url_key,
    write_index,
)
from partpulse.operators.joins import aggregate_per_key
from partpulse.sources.files import HadoopFileSystem
from partpulse.sources.scratch import materialize, materialize_with_metric

RESPONSE, REVISIT = "response", "revisit"
NO_URL = "about:blank"

RECORD_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "record_id": "string",
    "record_type": "string",
    "payload_digest": "string",
    "refers_to": "bigint",
    "refers_to_url": "string",
    "refers_to_record": "string",
    "payload": "binary",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
# Target number of compressed bytes per read task.
_READ_BYTES = 16 << 20
_LOCATION_COLUMNS = ("file", "offset", "length")


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> "Archive":
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages sharing a payload of at
    least ``min_revisit_bytes``, the lowest id gets the response record and the rest get revisit
    records. Duplicate rows produce duplicate records. Pages with a null id are always responses,
    and null URLs default to ``NO_URL``. Files roll over once they reach ``file_bytes``.
    """
    fs = HadoopFileSystem(pages.sparkSession, path)
    if fs.exists(f"{path}/index/parts"):
        raise FileExistsError(f"{path} already holds an archive")
    uri = fs.uri(path)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_records, ArchiveFolder(f"{uri}/records"), date, file_bytes
    )
    index_lines = map_slices(
        _with_revisit_targets(pages, min_revisit_bytes),
        {"line": "string"},
        write_partition,
    )
    write_index(*materialize_with_metric(index_lines, count("*")), f"{uri}/index")
    return Archive(pages.sparkSession, path)


class Archive:
    """Reader for a complete archive written by ``write_archive``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._uri = HadoopFileSystem(spark, path).uri(path)
        self._index = CaptureIndex(spark, f"{self._uri}/index")

    def captures(self, urls: DataFrame, url_column: str = "url") -> DataFrame:
        """Look up the capture locations for the given URLs, matching on ``url_key``."""
        return self._locate(
            _build_index_prefixes(urls, coalesce(url_column, lit(NO_URL)), lit(""))
        )

    def site_captures(self, host: str) -> DataFrame:
        """Look up the capture locations for a host and all its subdomains."""
        host_key = url_key(host).removesuffix(")/")
        prefixes = explode(lit([f"{host_key})", f"{host_key},", f"{host_key}:"])).alias(
            "prefix"
        )
        return self._locate(self._spark.range(1).select(prefixes))

    def read(self, captures: DataFrame, task_bytes: int = _READ_BYTES) -> DataFrame:
        """Read captures as ``RECORD_SCHEMA`` rows, resolving revisits to their response payloads.

        Payloads are never shuffled. Each revisit is joined to the location of its response and read
        from there, so revisits of the same page are distributed like any other records, at about
        ``task_bytes`` per task. A payload that does not match its digest raises an error.
        """
        captures = materialize(captures)
        responses, revisits = (
            captures.filter(col("record_type") == record_type).select(
                *_LOCATION_COLUMNS
            )
            for record_type in (RESPONSE, REVISIT)
        )
        revisit_headers = materialize(
            self._records(revisits, task_bytes).drop("payload")
        )
        prefixes = _build_index_prefixes(
            revisit_headers, col("refers_to_url"), col("refers_to_record")
        )
        originals = self._locate(prefixes).withColumnRenamed(
            "record_id", "refers_to_record"
        )
        locations = aggregate_per_key(
            originals,
            ["refers_to_record"],
            F.min(struct(*_LOCATION_COLUMNS)).alias("place"),
        )
        resolved_revisits = revisit_headers.join(locations, "refers_to_record").select(
            "place.*", *revisit_headers.columns
        )
        return self._records(responses, task_bytes).union(
            self._records(resolved_revisits, task_bytes)
        )

    def _locate(self, prefixes: DataFrame) -> DataFrame:
        fields = self._index.search(prefixes).select(split("line", " ").alias("fields"))
        return fields.selectExpr(
            "fields[0] AS url_key",
            "fields[1] AS record_id",
            "fields[2] AS record_type",
            "fields[3] AS file",
            "bigint(fields[4]) AS offset",
            "bigint(fields[5]) AS length",
        )

    def _records(self, locations: DataFrame, task_bytes: int) -> DataFrame:
        """Read records, sizing partitions by the bytes to read, which Spark cannot estimate."""
        numbered_df = locations.withColumn("row", monotonically_increasing_id())
        materialized_df, total_bytes = materialize_with_metric(
            numbered_df, F.sum("length")
        )
        num_partitions = (total_bytes or 0) // task_bytes + 1
        partitioned_df = materialized_df.repartitionByRange(
            num_partitions, "file", "offset", "row"
        ).drop("row")
        read_partition = partial(_read_records, ArchiveFolder(f"{self._uri}/records"))
        return map_slices(
            partitioned_df.sortWithinPartitions("file", "offset"),
            RECORD_SCHEMA,
            read_partition,
        )


def _build_index_prefixes(df: DataFrame, url: Column, record_id: Column) -> DataFrame:
    def compute_url_keys(urls: pa.Array) -> tuple[list[str]]:
        return ([url_key(percent_encode_url(url)) for url in urls.to_pylist()],)

    lookup_df = df.select(url.cast("binary").alias("url"), record_id.alias("record_id"))
    keyed_df = with_computed_columns(
        lookup_df, {"key": "string"}, compute_url_keys, "url"
    )
    return keyed_df.selectExpr("concat(key, ' ', record_id) AS prefix")


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the original page's id and URL to each duplicate, matching on payload digest."""
    hashed_df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"binary(coalesce(url, '{NO_URL}')) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("digest", expr("unhex(sha2(payload, 256))"))
    eligible_df = hashed_df.filter(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    digests = materialize(eligible_df.drop("payload"))
    first_page = expr("min(struct(page_id, url)) AS first")
    last_id = expr("max(page_id) AS last")
    originals = aggregate_per_key(digests, ["digest"], first_page, last_id).filter(
        "first.page_id < last"
    )
    revisits = digests.join(originals, "digest").filter("page_id > first.page_id")
    revisits = materialize(revisits.select("page_id", "digest", "first").distinct())
    return hashed_df.join(revisits, ["page_id", "digest"], "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "first.page_id AS first_id",
        "first.url AS first_url",
    )


def _write_records(
    folder: ArchiveFolder, date: str, file_bytes: int, parts: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    def write_and_yield_index_lines() -> Iterator[tuple[str]]:
        pages = iter_rows(parts)
        for first_page in pages:
            filename = f"{folder.new_name()}.warc.gz"
            with folder.create(filename) as file:
                for page in chain([first_page], pages):
                    index_prefix, record = _format_record(date, *page)
                    member = gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)
                    yield (f"{index_prefix} {filename} {file.tell()} {len(member)}",)
                    file.write(member)
                    if file.tell() >= file_bytes:
                        break

    return to_column_batches(write_and_yield_index_lines())


def _read_records(
    folder: ArchiveFolder, parts: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    """Read the record at each location. Rows that carry revisit fields take only its payload."""

    def iter_records(file: pa.NativeFile, rows: Iterator[tuple]) -> Iterator[tuple]:
        for (offset, length), location_rows in groupby(rows, itemgetter(1, 2)):
            *fields, payload = _parse_record(
                gzip.decompress(file.read_at(length, offset))
            )
            yield from (
                (*(row[len(_LOCATION_COLUMNS) :] or fields), payload)
                for row in location_rows
            )

    for filename, rows in groupby(iter_rows(parts), itemgetter(0)):
        with folder.open(filename) as file:
            yield from to_column_batches(iter_records(file, rows))


def _format_record(
    date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    first_id: int | None,
    first_url: bytes | None,
) -> tuple[str, bytes]:
    """Return a page's index line prefix and its serialized WARC record."""
    digest = _digest(payload)
    target_uri = percent_encode_url(url)
    is_revisit = first_id is not None
    record_id = _record_id(page_id, target_uri, digest)
    record_type = REVISIT if is_revisit else RESPONSE
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                first_id, percent_encode_url(first_url), digest
            ),
            "WARC-Refers-To-Target-URI": percent_encode_url(first_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": first_id,
        }
    lines = (
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = f"WARC/1.1{''.join(lines)}".encode() + _BLANK_LINE + block + _BLANK_LINE
    return f"{url_key(target_uri)} {record_id} {record_type}", record


def _parse_record(record: bytes) -> tuple:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == RESPONSE and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_ids = {
        name: int(value) for name, value in headers.items() if name.endswith("Page-ID")
    }
    return (
        page_ids.get("Page-ID"),
        headers["WARC-Target-URI"],
        headers["WARC-Record-ID"],
        headers["WARC-Type"],
        digest,
        page_ids.get("Refers-To-Page-ID"),
        headers.get("WARC-Refers-To-Target-URI"),
        headers.get("WARC-Refers-To"),
        payload,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, target_uri: str, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_uri} {page_id} {digest}').urn}>"
