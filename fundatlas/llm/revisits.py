"""Deduplicate web archive payloads and resolve the resulting revisit records.

``deduplicate_captures`` converts captures into response records and revisit records that reference them, ready
for ``warc.write_archives``. ``resolve_revisits`` joins the revisits returned by ``warc.read_archives`` to their
responses. Its output can be used as captures again, so chaining the two merges archives.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    md5,
    min_by,
    nullif,
    regexp_replace,
    sha1,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from fundatlas.functions.names import column
from fundatlas.functions.values import evaluate_once
from fundatlas.operators.skew import lookup, repartition_if_small
from fundatlas.workspace import materialize

UNKNOWN_URL = "about:blank"

# The base32hex alphabet that Spark's conv emits, and the standard RFC 4648 Base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 digest of a binary column as uppercase Base32."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(concat(*groups), _BASE32HEX_DIGITS, _BASE32_DIGITS)

    return evaluate_once(sha1(payload), hex_to_base32)


def pages_to_captures(
    pages: DataFrame,
    *,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert pages to captures timestamped with ``captured_at``, which defaults to the current time.

    Returns ``page_id``, ``url``, ``captured_at``, ``http_head``, ``payload`` and ``payload_digest``.
    The payload is the full page in UTF-8, or empty if the HTML is null. A null or empty URL becomes
    ``about:blank``. Other columns are ignored.
    """
    payload = coalesce(column(html).cast("string"), lit("")).cast("binary")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return repartition_if_small(pages).select(
        column(page_id).cast("long").alias("page_id"),
        coalesce(nullif(column(url).cast("string"), lit("")), lit(UNKNOWN_URL)).alias(
            "url"
        ),
        lit(
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ).alias("captured_at"),
        format_string(header_template, length(payload))
        .cast("binary")
        .alias("http_head"),
        payload.alias("payload"),
        payload_digest(payload).alias("payload_digest"),
    )


def _capture_sort_key() -> Column:
    """Return a key that sorts captures by page id (nulls last), then by timestamp and URL."""
    return struct(
        col("page_id").isNull().alias("lacks_id"), "page_id", "captured_at", "url"
    )


def _record_id(capture: Column) -> Column:
    """Build a name-based UUID, so that a revisit can reference its response and ids are stable across task retries."""
    digest = md5(concat(to_json(capture), col("payload_digest")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def deduplicate_captures(
    captures: DataFrame, *, min_payload_bytes: int = 0
) -> DataFrame:
    """Return one record with new headers per capture: a ``response``, or a ``revisit`` with no payload.

    Among captures with identical payloads of at least ``min_payload_bytes``, the one with the smallest page id
    becomes the response and the rest become revisits. Smaller payloads are always responses. Null ids sort last,
    ties are broken by timestamp and URL, and captures that tie on all of these get the same record type. Only
    headers are shuffled by digest, after map-side aggregation, so a payload may have any number of duplicates.
    A capture whose payload is missing from the available archives remains a revisit. Empty input returns no rows.
    """
    keyed = captures.select(
        "http_head", "payload", "payload_digest", _capture_sort_key().alias("capture")
    )
    originals = (
        keyed.filter(length("payload") >= min_payload_bytes)
        .groupBy("payload_digest")
        .agg(F.min("capture").alias("original"), count("*").alias("n_captures"))
        .filter("n_captures > 1")
    )
    is_revisit = (
        coalesce(col("capture") != col("original"), lit(False))
        | col("payload").isNull()
    )
    return lookup(
        keyed, materialize(originals, "originals"), "payload_digest", nulls_match=False
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(col("capture")).alias("record_id"),
        "capture.captured_at",
        "capture.url",
        "capture.page_id",
        "payload_digest",
        when(is_revisit, _record_id(col("original"))).alias("original_record_id"),
        when(is_revisit, col("original.url")).alias("original_url"),
        when(is_revisit, col("original.captured_at")).alias("original_captured_at"),
        "http_head",
        when(~is_revisit, col("payload")).alias("payload"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Populate each revisit's ``payload_bytes``, and ``payload`` if it was read, from the matching response.

    Adds ``refers_to``, the response's page id, which is null for responses. Revisits are joined on payload
    digest across archives; if several responses match, the first by page id is used. Unmatched revisits
    are kept with null values.
    """
    records = materialize(records.drop("refers_to"), "archive-records")
    fields = [name for name in ("payload_bytes", "payload") if name in records.columns]
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'")
    originals = (
        lookup(
            responses,
            revisits.select("payload_digest").distinct(),
            "payload_digest",
            "semi",
            nulls_match=False,
        )
        .groupBy("payload_digest")
        .agg(
            min_by(
                struct(col("page_id").alias("refers_to"), *fields), _capture_sort_key()
            ).alias("original")
        )
        .select("payload_digest", "original.*")
    )
    resolved = lookup(
        revisits.drop(*fields), materialize(originals, "originals"), "payload_digest"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
