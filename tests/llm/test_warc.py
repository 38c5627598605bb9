import base64
import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from partpulse.llm.archive_files import ArchiveFolder
from partpulse.llm.capture_index import CaptureIndex, search_part, url_key, write_index
from partpulse.llm.queries import archived_pages, read_table
from partpulse.llm.warc import Archive, write_archive
from tests.support import to_multiset, frame

NOON = datetime(2026, 1, 2, 12, tzinfo=UTC)

# Synthetic test data. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (5, "https://www.shop.example/a", "<p>same</p>"),
    (3, "http://m.shop.example/b?z=1&a=2", "<p>same</p>"),
    (3, "http://m.shop.example/b?z=1&a=2", "<p>same</p>"),
    (9, "https://shop.example/a#top", "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (10, None, None),
    (11, "", ""),
    (12, "http://shopping.example/x y\r\nWARC-Type: forged/ü", "long " * 700_000),
    (None, "http://[::1]:8080", "<p>same</p>"),
]
REVISITS = {5: 3, 11: 10}


def pages(spark, rows):
    return frame(spark, rows, page_id="bigint", url="string", html="string")


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "a crawl"
    conflicting_columns_df = pages(spark, PAGES).withColumns(
        {"digest": lit(1), "payload": lit(2)}
    )
    write_archive(conflicting_columns_df.coalesce(2), str(path), NOON, file_bytes=500)
    return path


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/B?y=1&x=2#part", "org,example)/b?x=2&y=1"),
        ("http://user@a.b.example:80", "example,b,a)/"),
        ("ftp://a.example:21/ü x", "example,a:21)/%c3%bc%20x"),
        ("", ")/"),
    ],
)
def test_url_key_starts_with_reversed_host(url, key):
    assert url_key(url) == key


def test_all_pages_round_trip_through_index(spark, folder):
    archive = Archive(spark, str(folder))
    records_df = archive.read(archive.captures(pages(spark, PAGES)))
    actual_df = records_df.select(
        "page_id", "record_type", "refers_to", "payload", "payload_digest"
    )
    payloads = [(i, (html or "").encode()) for i, _, html in PAGES]
    assert to_multiset(actual_df.collect()) == to_multiset(
        (
            i,
            "revisit" if i in REVISITS else "response",
            REVISITS.get(i),
            payload,
            digest(payload),
        )
        for i, payload in payloads
    )


def test_warc_files_can_be_read_sequentially_without_index(folder):
    record_types = []
    files = list((folder / "records").iterdir())
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                headers = dict(
                    line[:-2].split(b": ", 1) for line in iter(stream.readline, b"\r\n")
                )
                assert stream.read(int(headers[b"Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert stream.read(4) == b"\r\n\r\n"
                record_types.append(headers[b"WARC-Type"])
    assert (
        sorted(record_types) == [b"response"] * 6 + [b"revisit"] * 2 and len(files) > 2
    )


def test_site_captures_include_subdomains_but_not_domains_with_same_prefix(
    spark, folder
):
    archive = Archive(spark, str(folder))
    keys = {row.url_key for row in archive.site_captures("shop.example").collect()}
    assert keys == {"example,shop)/a", "example,shop,m)/b?a=2&z=1"}


def test_completed_archive_is_not_overwritten(spark, folder):
    with pytest.raises(FileExistsError):
        write_archive(pages(spark, []), str(folder), NOON)


def test_small_payloads_are_not_deduplicated_and_orphan_files_are_ignored(
    spark, tmp_path
):
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "lost.warc.gz").write_bytes(b"cut short")
    pages_df = pages(
        spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    captures_df = write_archive(
        pages_df, str(tmp_path), NOON, min_revisit_bytes=3
    ).captures(pages_df)
    assert sorted(row.record_type for row in captures_df.collect()) == [
        "response"
    ] * 3 + ["revisit"]


def test_skewed_revisits_are_distributed_across_partitions(spark, tmp_path):
    rows = [
        (i, f"http://shop.example/{i}", "gone" if i < 400 else f"{i % 7}")
        for i in range(450)
    ]
    archive = write_archive(pages(spark, rows), str(tmp_path), NOON)
    records_df = archive.read(archive.site_captures("shop.example"), task_bytes=20_000)
    actual = records_df.withColumn("task", spark_partition_id()).collect()
    first_ids = {html: i for i, _, html in reversed(rows)}
    assert to_multiset(
        (r.page_id, r.url, r.payload.decode(), r.refers_to) for r in actual
    ) == to_multiset(
        (i, url, html, None if first_ids[html] == i else first_ids[html])
        for i, url, html in rows
    )
    assert max(Counter(r.task for r in actual if r.refers_to == 0).values()) <= 100


def test_empty_archive_returns_no_records(spark, tmp_path):
    archive = write_archive(pages(spark, []), str(tmp_path), NOON)
    assert archive.read(archive.captures(pages(spark, PAGES))).collect() == []


def test_index_search_matches_full_scan_and_reads_few_blocks(
    spark, tmp_path, monkeypatch
):
    rng, uri = random.Random(1), tmp_path.as_uri()
    lines = ["".join(rng.choices("abc", k=6)) for _ in range(600)] + ["bb hot"] * 300
    write_index(frame(spark, zip(lines), line="string"), len(lines), uri, 7, 200)
    prefixes = ["", "a", "bb", "bb hot", "cab", "zzz", "!", *lines[:50]]
    actual_df = CaptureIndex(spark, uri).search(
        frame(spark, zip(prefixes), prefix="string")
    )
    expected = [
        (p, line) for p in set(prefixes) for line in lines if line.startswith(p)
    ]
    assert to_multiset(actual_df.collect()) == to_multiset(expected)

    reads, decompress = [], gzip.decompress
    monkeypatch.setattr(gzip, "decompress", lambda b: reads.append(b) or decompress(b))
    parts = [file.stem for file in tmp_path.glob("*.idx")]
    hits = [
        hit
        for part in parts
        for hit in search_part(ArchiveFolder(uri), part, lines[:1])
    ]
    assert (
        len(hits) == lines.count(lines[0])
        and 1 < len(parts)
        and len(reads) <= len(parts) + 1
    )


def test_archived_pages_returns_metadata_for_every_sample_page(spark, corpus_dir):
    rows = read_table(spark, corpus_dir, "pages").collect()
    payloads = [(row.page_id, row.html.encode()) for row in rows]
    expected = [
        (i, len(payload), digest(payload), "response", None) for i, payload in payloads
    ]
    assert to_multiset(archived_pages(spark, corpus_dir).collect()) == to_multiset(
        expected
    )
