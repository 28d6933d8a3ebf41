"""Read and write WARC 1.1 response and revisit records on the executors.

Each record is a row with the ``HEADERS`` columns, the HTTP status line and headers as ``http_head``, and
a ``payload``. I/O uses Spark's built-in reader and writer, so it works on any storage Spark supports,
and a failed task leaves no partial archive behind.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundatlas.session import register_pickle_by_value
from fundatlas.sources.decoding import decode_files
from fundatlas.workspace import change_part_suffix

register_pickle_by_value(__name__)

# Maps column names to WARC headers. The page id is an extension field that other readers ignore.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "captured_at": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_captured_at": "WARC-Refers-To-Date",
}
# Standard WARC profile URI for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS_PER_ARCHIVE = 20_000

_DIGEST_PREFIX = "sha1:"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _escape_header_value(value: Any) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: f"%{ord(match[0]):02X}", str(value))


def serialize_record(
    header_values: dict[str, Any], http_head: bytes, payload: bytes
) -> bytes:
    """Serialize one WARC record, recomputing its content length and block digest."""
    block = http_head + payload
    fields = {
        HEADERS[name]: _escape_header_value(value)
        for name, value in header_values.items()
        if value is not None
    }
    fields["WARC-Payload-Digest"] = _DIGEST_PREFIX + header_values["payload_digest"]
    if header_values["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Block-Digest"] = _DIGEST_PREFIX + _sha1_base32(block)
    fields["Content-Type"] = "application/http;msgtype=response"
    fields["Content-Length"] = len(block)
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def _compress_record(
    http_head: bytes, payload: bytes | None, *values: Any
) -> Iterator[dict[str, bytes]]:
    """Yield a record as a gzip member without its final NUL byte, which the writer adds as the line separator."""
    record = serialize_record(dict(zip(HEADERS, values)), http_head, payload or b"")
    member = zlib.compress(record, 1, _GZIP_WBITS)
    # The last byte is the high byte of the uncompressed size. At 16 MiB or more, append an empty member to end in NUL.
    if member[-1]:
        member += zlib.compress(b"", 1, _GZIP_WBITS)
    yield {"member": member[:-1]}


def write_archives(records: DataFrame, output_dir: str) -> None:
    """Write records to ``output_dir``, which must not exist, as ``.warc.gz`` files with one gzip member per record.

    Spaces and control characters in header values are percent-encoded to prevent header injection via URLs.
    """
    record_cols = ["http_head", "payload", *HEADERS]
    members = decode_files(
        records.select(*record_cols), record_cols, _compress_record, "member binary"
    )
    writer = members.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", RECORDS_PER_ARCHIVE
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    change_part_suffix(records.sparkSession, output_dir, ".txt", ".warc.gz")


def _iter_raw_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            fields[name.decode(errors="replace").lower()] = value.strip().decode(
                errors="replace"
            )
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def parse_records(content: bytes) -> Iterator[dict[str, Any]]:
    """Parse responses and revisits from a plain or gzipped archive, recomputing each response's payload digest."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for fields, block in _iter_raw_records(stream):
        record = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
        blank_line = _BLANK_LINE.search(block) if block.startswith(b"HTTP/") else None
        header_end = blank_line.end() if blank_line else 0
        record.update(
            page_id=record["page_id"] and int(record["page_id"]),
            http_head=block[:header_end],
        )
        if record["record_type"] == "response":
            payload = block[header_end:]
            yield {
                **record,
                "payload": payload,
                "payload_bytes": len(payload),
                "payload_digest": _sha1_base32(payload),
            }
        elif record["record_type"] == "revisit":
            yield {
                **record,
                "payload_digest": (record["payload_digest"] or "")
                .rpartition(":")[2]
                .upper()
                or None,
            }


def read_archives(
    spark: SparkSession, input_dir: str, *, payloads: bool = True
) -> DataFrame:
    """Read responses and revisits from all ``.warc`` and ``.warc.gz`` files in ``input_dir``.

    ``archive`` holds the source file path. ``payload_bytes`` and ``payload`` are null for revisits. With
    ``payloads=False``, sizes and digests are still computed, but the payloads are dropped within the task.
    A corrupt archive raises an error instead of silently losing records.
    """
    fields = [f"{name} {'long' if name == 'page_id' else 'string'}" for name in HEADERS]
    fields += [
        "payload_bytes long",
        *(["http_head binary", "payload binary"] if payloads else []),
    ]
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return decode_files(
        files.selectExpr("path AS archive", "content"),
        ["content"],
        parse_records,
        ", ".join(fields),
    )
