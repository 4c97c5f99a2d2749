"""Read the records of WARC files (ISO 28500), plain or gzipped."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronscope.llm.workers import ship_library

_BATCH_BYTES = 8 * 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(rb"\d{1,10}")
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n")


class RawRecord(NamedTuple):
    """The undecoded fields of a WARC record, or a parse error."""

    warc_type: bytes | None = None
    record_id: bytes | None = None
    target_uri: bytes | None = None
    warc_date: bytes | None = None
    profile: bytes | None = None
    truncated: bytes | None = None
    http_status: bytes | None = None
    http_head: bytes | None = None
    payload: bytes | None = None
    error: bytes | None = None


# The WARC headers that populate the leading fields of RawRecord, in the same order.
_WARC_HEADER_FIELDS = (
    b"warc-type",
    b"warc-record-id",
    b"warc-target-uri",
    b"warc-date",
    b"warc-profile",
    b"warc-truncated",
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Run ``parse_records`` on all files at ``path``. Each is loaded whole and must be under 2 GB."""
    return parse_records(spark.read.format("binaryFile").load(path))


def stream_warc(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_warc``, but stream records in batches to support files of any size.

    Spark lists the files and distributes them across tasks. Workers open them through PyArrow, so
    the files must be on HDFS, S3, GCS or a shared mount, and workers need their own credentials.
    """
    return _parse_files(
        spark.read.format("binaryFile").load(path).select("path"),
        _read_records_from_uri,
    )


def parse_records(files: DataFrame, content_column: str = "content") -> DataFrame:
    """Parse a binary column of WARC files into one row per record, skipping null or empty content.

    Returns ``warc_type``, ``record_id``, ``target_uri``, ``warc_date``, ``profile``, ``truncated``,
    ``http_status``, ``http_headers`` (name and value, in order), ``payload`` as archived, and
    ``error``. Missing or unparseable fields are null. Each corrupt section of a file produces a row
    with only ``error`` set, and parsing resumes at the next record where possible.
    """
    return _parse_files(files.select(content_column), split_records)


def _parse_files(files: DataFrame, records_of: Callable) -> DataFrame:
    ship_library(files.sparkSession)

    def decode_utf8(column: str) -> Column:
        return F.make_valid_utf8(F.col(column).cast("string"))

    unfolded_headers = F.regexp_replace(decode_utf8("http_head"), r"\r?\n[ \t]+", " ")
    header_lines = F.regexp_extract_all(
        unfolded_headers, F.lit(r"\n([^:\r\n]+:[^\r\n]*)")
    )
    schema = ", ".join(f"{name} binary" for name in RawRecord._fields)
    return files.mapInArrow(partial(_split_files, records_of), schema).select(
        F.lower(decode_utf8("warc_type")).alias("warc_type"),
        decode_utf8("record_id").alias("record_id"),
        F.btrim(decode_utf8("target_uri"), F.lit("<>")).alias("target_uri"),
        F.try_to_timestamp(decode_utf8("warc_date")).alias("warc_date"),
        decode_utf8("profile").alias("profile"),
        decode_utf8("truncated").alias("truncated"),
        decode_utf8("http_status").cast("int").alias("http_status"),
        F.transform(header_lines, _parse_header_line).alias("http_headers"),
        "payload",
        decode_utf8("error").alias("error"),
    )


def _parse_header_line(line: Column) -> Column:
    value = F.substr(line, F.instr(line, ":") + 1)
    return F.struct(
        F.trim(F.substring_index(line, ":", 1)).alias("name"),
        F.btrim(value, F.lit(" \t")).alias("value"),
    )


def _split_files(
    records_of: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(dict.fromkeys(RawRecord._fields, pa.binary()))
    buffer = []
    buffered_bytes = 0
    for batch in batches:
        for file in batch.column(0).drop_null():
            for record in records_of(file.as_py()):
                buffer.append(record)
                buffered_bytes += sum(map(len, filter(None, record)))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema)


def split_records(content: bytes) -> Iterator[RawRecord]:
    """Iterate over the records of one file, decompressing it incrementally if gzipped."""
    return _read_decompressed_records(io.BufferedReader(io.BytesIO(content)))


def _read_records_from_uri(uri: str) -> Iterator[RawRecord]:
    # PyArrow supports s3:// but not s3a:// or s3n://, and expects percent-encoded paths.
    file_system, path = FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@")
    )
    with file_system.open_input_stream(path, compression=None) as stream:
        yield from _read_decompressed_records(io.BufferedReader(stream, _BATCH_BYTES))


def _read_decompressed_records(stream: io.BufferedReader) -> Iterator[RawRecord]:
    try:
        yield from _iter_records(
            gzip.open(stream) if stream.peek().startswith(_GZIP_MAGIC) else stream
        )
    except (gzip.BadGzipFile, EOFError, zlib.error):
        yield RawRecord(error=b"damaged gzip data")


def _iter_records(stream: BinaryIO) -> Iterator[RawRecord]:
    in_corrupt_section = False
    for line in stream:
        if line.startswith(b"WARC/"):
            record = _read_record(stream)
            in_corrupt_section = record.error is not None
            yield record
        elif line.strip() and not in_corrupt_section:
            in_corrupt_section = True
            yield RawRecord(error=b"data outside a record")


def _read_record(stream: BinaryIO) -> RawRecord:
    headers = _read_headers(stream)
    if not (
        length_match := _CONTENT_LENGTH_PATTERN.fullmatch(
            headers.get(b"content-length", b"")
        )
    ):
        return RawRecord(error=b"no Content-Length")
    block = stream.read(int(length_match[0]))
    if len(block) < int(length_match[0]):
        return RawRecord(error=b"file ends inside a record")
    fields = map(headers.get, _WARC_HEADER_FIELDS)
    if not headers.get(b"content-type", b"").lower().startswith(b"application/http"):
        return RawRecord(*fields, payload=block)
    status_match, (http_head, *body) = _HTTP_STATUS_PATTERN.match(
        block
    ), _BLANK_LINE_PATTERN.split(block, 1)
    return RawRecord(
        *fields, status_match and status_match[1], http_head, b"".join(body)
    )


def _read_headers(stream: BinaryIO) -> dict[bytes, bytes]:
    """Read header fields, keyed by lower-case name. An indented line continues the previous field."""
    fields, name = {}, b""
    while line := stream.readline().rstrip():
        if line[:1].isspace():
            value = fields.get(name, b"") + b" " + line.strip()
        else:
            name, _, value = line.partition(b":")
            name = name.lower()
        fields[name] = value.strip()
    return fields
