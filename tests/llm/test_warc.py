"""Tests for WARC processing. All archives are synthetic, and some are deliberately corrupted."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from patronscope.llm import revisits
from patronscope.llm.revisits import canonical_url, resolve_revisits
from patronscope.llm.warc import parse_records, read_warc, split_records, stream_warc
from tests.llm import made_up
from tests.support import rows, settings, table

REVISIT_PROFILE_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(
    warc_type: str, record_id: str, url: str, seconds: int, block: bytes, *fields: str
) -> bytes:
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: 2024-01-01T00:{seconds // 60:02}:{seconds % 60:02}Z",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
        *fields,
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_http_response(status: int, *headers: str, body: bytes = b"") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Made up", *headers, "", ""]).encode() + body


def make_response_record(
    record_id: str, url: str, seconds: int, *headers: str
) -> bytes:
    return make_warc_record(
        "response",
        record_id,
        url,
        seconds,
        make_http_response(200, *headers, body=record_id.encode()),
    )


def make_revisit_record(record_id: str, url: str, seconds: int, *headers: str) -> bytes:
    profile = f"{REVISIT_PROFILE_PREFIX}server-not-modified"
    return make_warc_record(
        "revisit", record_id, url, seconds, make_http_response(304, *headers), profile
    )


def parse_and_resolve_revisits(spark, *records: bytes | None):
    files_df = table(spark, "content binary", *((content,) for content in records))
    return resolve_revisits(made_up.with_conflicting_columns(parse_records(files_df)))


@pytest.mark.parametrize("reader", [read_warc, stream_warc])
def test_reads_payloads_from_plain_and_gzipped_files(spark, tmp_path, reader):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 200_000
    records = [
        make_warc_record(
            "response",
            "<a>",
            "<http://a.test/>",
            1,
            make_http_response(200, "A: 1", " 2", "b:", body=body),
        ),
        b"WARC/1.0\nwarc-type: Warcinfo\nWARC-Date: never\ncontent-length: 2\n\nhi\n\n",
    ]
    (tmp_path / "empty.warc").touch()
    (tmp_path / "a 100%.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = reader(spark, str(tmp_path)).withColumn(
        "second", F.second("warc_date")
    )
    columns = [
        "warc_type",
        "target_uri",
        "second",
        "http_status",
        "http_headers",
        "payload",
    ]
    assert rows(records_df, *columns) == [
        *[("response", "http://a.test/", 1, 200, [("A", "1 2"), ("b", "")], body)] * 2,
        *[("warcinfo", None, None, None, None, b"hi")] * 2,
    ]


def test_streaming_reads_files_exceeding_binary_file_max_length(spark, tmp_path):
    records = [make_response_record(f"r{n}", "http://a.test/", n) for n in range(100)]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        payloads = rows(stream_warc(spark, str(tmp_path)), "payload")
    assert payloads == sorted((f"r{n}".encode(),) for n in range(100))


def test_reports_corrupt_records_and_continues_parsing():
    valid = make_response_record("a", "http://a.test/", 1)
    corrupt = (
        b"junk\nmore\n" + valid + b"WARC/1.1\r\n\r\nno length\n" + valid + valid[:-9]
    )
    assert [parts[-1] for parts in split_records(corrupt)] == [
        b"data outside a record",
        None,
        b"no Content-Length",
        None,
        b"file ends inside a record",
    ]
    truncated = gzip.compress(valid) + gzip.compress(valid)[:30]
    assert [parts[-1] for parts in split_records(truncated)] == [
        None,
        b"damaged gzip data",
    ]


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://user@A.test:80?b=2&utm_source=x&a=1#top": "http://a.test/?a=1&b=2",
        "https://a.test:443/Path/?": "https://a.test/Path/",
        "https://a.test:80/": "https://a.test:80/",
        "dns:a.test": None,
        None: None,
    }
    urls_df = table(spark, "url string", *((url,) for url in expected))
    assert dict(rows(urls_df.select("url", canonical_url(F.col("url"))))) == expected


def test_http_validators_determine_revisit_outcome(spark):
    url = "http://a.test/"
    weak_url = "http://weak.test/"
    last_modified = "Last-Modified: Monday"
    resolved_df = parse_and_resolve_revisits(
        spark,
        make_response_record("old", url, 1, 'ETag: "0"'),
        make_response_record("new", url, 2, 'etag: "1"', last_modified),
        make_response_record("weak", weak_url, 2, 'ETag: W/"1"'),
        make_warc_record(
            "response", "error", url, 3, make_http_response(500, 'ETag: "1"')
        ),
        make_warc_record(
            "response",
            "cut",
            url,
            4,
            make_http_response(200, 'ETag: "1"'),
            "WARC-Truncated: length",
        ),
        make_warc_record(
            "revisit",
            "other profile",
            url,
            9,
            make_http_response(200),
            f"{REVISIT_PROFILE_PREFIX}identical-payload-digest",
        ),
        make_revisit_record(
            "strong", "HTTP://A.test#x", 9, 'ETag: "1"', "Last-Modified: Friday"
        ),
        make_revisit_record("weak for strong", url, 9, 'ETag: W/"1"'),
        make_revisit_record("weak for weak", weak_url, 9, 'ETag: W/"1"'),
        make_revisit_record("strong for weak", weak_url, 9, 'ETag: "1"'),
        make_revisit_record("tag of the older", url, 9, 'ETag: "0"', last_modified),
        make_revisit_record("date", url, 9, last_modified),
        make_revisit_record("no stored date", weak_url, 9, last_modified),
        make_revisit_record("nothing", url, 9),
        make_revisit_record("same instant", url, 1, 'ETag: "0"'),
        make_revisit_record("no url", "", 9, 'ETag: "1"'),
        make_revisit_record("no date", url, 99 * 60, 'ETag: "1"'),
        None,
        b"",
    )
    actual = rows(resolved_df, "record_id", "outcome", "payload")
    assert {
        record_id: (outcome, payload) for record_id, outcome, payload in actual
    } == {
        "strong": (revisits.RESOLVED, b"new"),
        "weak for strong": (revisits.RESOLVED, b"new"),
        "weak for weak": (revisits.RESOLVED, b"weak"),
        "strong for weak": (revisits.VALIDATOR_MISMATCH, None),
        "tag of the older": (revisits.VALIDATOR_MISMATCH, None),
        "date": (revisits.RESOLVED, b"new"),
        "no stored date": (revisits.VALIDATOR_MISMATCH, None),
        "nothing": (revisits.NO_VALIDATOR, None),
        "same instant": (revisits.NO_RESPONSE, None),
        "no url": (revisits.MISSING_URL_OR_DATE, None),
        "no date": (revisits.MISSING_URL_OR_DATE, None),
    }


def test_merges_permitted_headers_for_each_duplicate_revisit(spark):
    stored = [
        "Content-Length: 1",
        "Link: a",
        "Link: b",
        "X-Hop: old",
        "Server: s",
        "ETag: 1",
    ]
    updates = ["ETag: 1", "content-length: 0", "LINK: c", "Age: 2"]
    updates += ["Connection: close, X-Hop", "X-Hop: 1"]
    archive = make_response_record(
        "r", "http://a.test/", 1, *stored
    ) + make_revisit_record("v", "http://a.test/", 2, *updates)
    merged = [
        "Content-Length: 1",
        "X-Hop: old",
        "Server: s",
        "ETag: 1",
        "LINK: c",
        "Age: 2",
    ]
    expected = ("r", [tuple(header.split(": ")) for header in merged])
    assert (
        rows(
            parse_and_resolve_revisits(spark, archive, archive),
            "refers_to",
            "http_headers",
        )
        == [expected] * 2
    )


def test_skewed_url_resolves_across_range_partitions(spark, many_partitions):
    rng = random.Random(5)
    hosts = ["hot"] * 20 + list("abcxyz")

    def make_captures(prefix: str, n: int) -> list[tuple]:
        return [
            (f"{prefix}{i}", f"http://{rng.choice(hosts)}.test/", rng.randrange(200))
            for i in range(n)
        ]

    responses = make_captures("r", 12)
    revisit_captures = make_captures("v", 1500)
    resolved_df = parse_and_resolve_revisits(
        spark,
        *(make_response_record(*capture, "ETag: 1") for capture in responses),
        *(make_revisit_record(*capture, "ETag: 1") for capture in revisit_captures),
    )

    def get_latest_payload(target_url: str, cutoff: int) -> bytes | None:
        earlier = [
            (ts, record_id.encode())
            for record_id, url, ts in responses
            if url == target_url and ts < cutoff
        ]
        return max(earlier)[1] if earlier else None

    expected = {
        record_id: get_latest_payload(url, ts)
        for record_id, url, ts in revisit_captures
    }
    assert rows(resolved_df, "record_id", "payload") == sorted(expected.items())


def test_empty_archive_has_no_revisits(spark):
    assert parse_and_resolve_revisits(spark).isEmpty()
