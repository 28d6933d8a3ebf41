"""Round-trip tests for WARC archives. All pages, URLs and corrupt records are synthetic test data."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from fundatlas.llm.queries import archived_pages
from fundatlas.llm.revisits import (
    deduplicate_captures,
    pages_to_captures,
    resolve_revisits,
)
from fundatlas.llm.warc import (
    REVISIT_PROFILE,
    parse_records,
    read_archives,
    write_archives,
)
from tests.llm.corpus import with_colliding_columns
from tests.support.results import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.tables import make_df

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2020, 1, 2, 12, tzinfo=UTC)

RAW_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://old.example/\r\nWARC-Date: 2019-01-01T00:00:00Z\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nsame\r\n\r\n"
)


def members(archive_dir) -> list[bytes]:
    """Return the decompressed content of every gzip member, without using the reader under test."""
    contents = []
    for remaining in map(Path.read_bytes, Path(archive_dir).glob("*.warc.gz")):
        while remaining:
            decompressor = zlib.decompressobj(31)
            contents.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return contents


def test_sample_pages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(archived_pages, archived_pages(spark, sample_dir), sample_dir)


def test_edge_case_pages_round_trip(spark, data_dir, output_dir, nothing_is_small):
    warc_like_html = "HTTP/1.1 200 OK\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é😀"
    pages = [
        (9, "http://a.example/", warc_like_html),
        (3, "http://b.example/\r\nWARC-Type: revisit", warc_like_html),
    ]
    pages += [
        (5, None, None),
        (4, "", ""),
        (6, "u", "twice"),
        (6, "u", "twice"),
        (7, "u", "x" * (17 << 20)),
    ]
    with_colliding_columns(make_df(spark, PAGES_SCHEMA, *pages)).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    assert_matches_sql(
        archived_pages, archived_pages(spark, data_dir, output_dir), data_dir
    )
    restored_df = resolve_revisits(read_archives(spark, output_dir)).select(
        "page_id", "payload"
    )
    assert sorted(collect_rows(restored_df)) == sorted(
        (page_id, (html or "").encode()) for page_id, _, html in pages
    )


def test_writes_each_record_as_gzip_member_with_valid_headers(spark, output_dir):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        (2, "http://b.example/", "same"),
        (1, "http://a.example/", "same"),
    )
    write_archives(
        deduplicate_captures(pages_to_captures(pages, captured_at=NOON)), output_dir
    )
    records = {}
    for record in members(output_dir):
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        fields = dict(
            line.split(": ", 1)
            for line in header.decode().removeprefix("WARC/1.1\r\n").split("\r\n")
        )
        assert (
            int(fields["Content-Length"]) == len(block)
            and fields["WARC-Date"] == "2020-01-02T12:00:00Z"
        )
        assert (
            fields["WARC-Block-Digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
        )
        records[fields["WARC-Type"]] = fields, block
    (response, response_block), (revisit, revisit_block) = (
        records["response"],
        records["revisit"],
    )
    assert (
        response_block == revisit_block + b"same"
        and revisit["WARC-Profile"] == REVISIT_PROFILE
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.example/"


def test_payloads_below_min_size_are_not_deduplicated(spark):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        (1, "a", "é"),
        (2, "b", "é"),
        (None, "c", "éa"),
        (4, "d", "éa"),
    )
    records = deduplicate_captures(
        pages_to_captures(pages), min_payload_bytes=3
    ).select("page_id", "record_type")
    assert_same_rows(
        records, [(1, "response"), (2, "response"), (None, "revisit"), (4, "response")]
    )


def test_merges_third_party_archives(spark, tmp_path, output_dir):
    (tmp_path / "crawls").mkdir()
    (tmp_path / "crawls" / "first.warc").write_bytes(RAW_WARC)
    (tmp_path / "crawls" / "second.warc.gz").write_bytes(
        gzip.compress(RAW_WARC.replace(b"2019", b"2021"))
    )
    write_archives(
        deduplicate_captures(
            resolve_revisits(read_archives(spark, str(tmp_path / "crawls")))
        ),
        output_dir,
    )
    assert_same_rows(
        read_archives(spark, output_dir).selectExpr(
            "record_type", "left(captured_at, 4)", "payload"
        ),
        [("response", "2019", b"same"), ("revisit", "2021", None)],
    )


def test_preserves_orphaned_revisit(spark, tmp_path, output_dir):
    records = deduplicate_captures(
        pages_to_captures(
            make_df(spark, PAGES_SCHEMA, (1, "a", "same"), (2, "b", "same"))
        )
    )
    write_archives(records.filter("page_id = 2"), output_dir)
    orphan_df = resolve_revisits(read_archives(spark, output_dir))
    assert collect_rows(orphan_df.select("page_id", "payload_bytes", "refers_to")) == [
        (2, None, None)
    ]
    columns = ["record_type", "payload_digest", "payload"]
    assert collect_rows(
        deduplicate_captures(orphan_df).select(*columns)
    ) == collect_rows(records.filter("page_id = 2").select(*columns))


@pytest.mark.parametrize(
    "damaged", [RAW_WARC[:-8], RAW_WARC[:90], b"junk", gzip.compress(RAW_WARC)[:-9]]
)
def test_raises_on_corrupt_archive(damaged):
    with pytest.raises((ValueError, EOFError)):
        list(parse_records(damaged))


def test_handles_empty_input(spark, data_dir):
    make_df(spark, PAGES_SCHEMA).write.parquet(f"{data_dir}/pages.parquet")
    assert archived_pages(spark, data_dir).count() == 0
