"""Tests for byte-exact web archive round trips and index lookups that read only matching blocks."""

import gzip
import hashlib
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reachtally.llm.capture_index import capture_key, url_key
from reachtally.llm.warc_records import CorruptRecordError, Record, serialize_record
from reachtally.llm.web_archive import WebArchive
from tests.llm.corpus import make_dataframe, random_text

LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *(
        (i, f"http://h{i % 7}.example/{i}", random_text(random.Random(i), 200))
        for i in range(200)
    ),
    *((i, f"https://www.hot.example/{SMALL}", LARGE) for i in range(200, 300)),
    *((i, "http://sub.h1.example/small", SMALL) for i in (300, 301)),
    (-1, None, None),
    (-2, "", ""),
    (
        303,
        "http://odd.example/a b\r\nX: {é}",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    (304, "http://odd.example/long", "long " * 1_000_000),
    *[(305, "http://odd.example/twice", "twice " * 200)] * 2,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    web_archive = WebArchive(spark, str(tmp_path_factory.mktemp("archive")))
    pages_df = make_dataframe(
        spark, [*PAGES, (None, "http://none.example/", "")], "pages"
    )
    web_archive.write(
        pages_df, datetime(2024, 8, 1, 12), file_bytes=20_000, block_lines=8
    )
    return web_archive


def test_round_trip_preserves_all_pages(archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        refers_to = 299 if 200 <= page_id < 299 else None
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (
                page_id,
                record_type,
                refers_to,
                payload,
                hashlib.sha1(payload).hexdigest(),
            )
        )
    pages = archive.read().collect()
    assert sorted((page[0], *page[2:]) for page in pages) == sorted(expected)
    urls = {page.page_id: page.url for page in pages}
    assert (urls[5], urls[-1]) == ("http://h5.example/5", "about:blank")
    assert urls[303] == "http://odd.example/a%20b%0D%0AX:%20{%C3%A9}"


def test_files_are_valid_warc_and_revisits_reference_original_response(archive):
    records = []
    for file in Path(archive.path, "warc").iterdir():
        with gzip.open(file) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                headers = dict(line.decode().rstrip().split(": ", 1) for line in lines)
                records.append((headers, stream.read(int(headers["Content-Length"]))))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    assert len(records) == len(PAGES)
    (response,) = (headers for headers, block in records if LARGE.encode() in block)
    assert response["WARC-Date"] == "2024-08-01T12:00:00Z"
    assert {
        (headers["WARC-Refers-To"], headers["WARC-Payload-Digest"])
        for headers, _ in records
        if headers["WARC-Type"] == "revisit"
    } == {(response["WARC-Record-ID"], response["WARC-Payload-Digest"])}


def test_lookups_by_capture_url_host_and_domain(spark, archive):
    prefixes = [
        capture_key(F.lit(f"HTTP://hot.example:80/{SMALL}#top")),
        capture_key(F.lit("http://sub.h1.example/small"), F.lit(301)),
        capture_key(F.lit("http://h2.example/2")),
        *map(
            F.lit,
            [
                "example,h3)",
                "example,h3)",
                "example,h1,",
                "example,h30)",
                "!",
                "z",
                None,
            ],
        ),
    ]
    pages = archive.fetch(
        spark.range(1).select(F.explode(F.array(*prefixes)))
    ).collect()
    expected = [*range(200, 300), 301, 2, *range(3, 200, 7), 300, 301]
    assert sorted(page.page_id for page in pages) == sorted(expected)


def test_lookup_reads_only_matching_index_block(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(
        make_dataframe(spark, PAGES[:200], "pages"), datetime(2024, 8, 1), block_lines=8
    )
    first_file, *_ = sorted(spark.read.parquet(f"{tmp_path}/index/files").collect())
    # Deliberately corrupt every index block except the first.
    for file in (tmp_path / "index" / "blocks").iterdir():
        content = file.read_bytes()
        start = content.index(content[:8], 1) if file.name == first_file.file else 0
        end = first_file.offset if start else len(content)
        file.write_bytes(content[:start] + bytes(end - start) + content[end:])
    pages_df = archive.fetch(
        spark.range(1).select(capture_key(F.lit("http://h0.example/105")))
    )
    assert [page.page_id for page in pages_df.collect()] == [105]


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://www.Example.com/a?z=1&b=2#top": "com,example)/a?b=2&z=1",
        "http://user@m.example.org:8080": "org,example,m:8080)/",
        "https://example.org:443/x y?": "org,example)/x%20y",
        "example.net/a@b": "net,example)/a@b",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key("url")).collect()) == expected_keys


def test_detects_corrupt_records():
    # These records are deliberately corrupted for the test.
    record = gzip.decompress(
        serialize_record(1, None, b"payload", "2024-08-01T00:00:00Z")
    )
    with pytest.raises(CorruptRecordError):
        Record.parse(gzip.compress(record[:-6]))
    corrupted = Record.parse(gzip.compress(record.replace(b"\npayload", b"\nPAYLOAD")))
    with pytest.raises(CorruptRecordError):
        corrupted.checked_digest(corrupted.payload)
