"""Test deduplicated WARC archives with round trips and raw byte checks. All pages are synthetic."""

import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from marketlake.llm import warc
from tests.llm.corpus import sorted_tuples, with_extra_columns

BODY = "<p>é</p>" * 20
FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 5


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def read_gzip_members(directory):
    for file in sorted(directory.glob("*.warc.gz")):
        content = file.read_bytes()
        while content:
            decompressor = zlib.decompressobj(31)
            yield decompressor.decompress(content)
            assert decompressor.eof
            content = decompressor.unused_data


def test_pages_round_trip_and_large_payloads_are_deduplicated(spark, tmp_path):
    originals = {3: BODY, 10: "x" * 100, 30: FAKE_WARC_HEADERS, 40: "y" * 17_000_000}
    duplicates = {12: 3, 100: 3, None: 3, 11: 10, 31: 30}
    small_pages = [(20, "x" * 99), (21, "x" * 99), (22, None), (23, ""), (24, None)]
    bodies = [
        *originals.items(),
        *small_pages,
        *(
            (page_id, originals[original_id])
            for page_id, original_id in duplicates.items()
        ),
    ]
    rows = [
        (
            page_id,
            f"https://example.org/{page_id}\r\nWARC-Type: x" if page_id else None,
            html,
        )
        for page_id, html in bodies
    ]
    records_df = warc.page_records(
        with_extra_columns(make_pages_df(spark, [*rows, rows[0]]), "payload", "date")
    )
    warc.write_archives(warc.deduplicate(records_df), str(tmp_path / "out"))

    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "out"))
    )
    result = resolved_df.selectExpr(
        "int(page_id)", "record_type", "int(original_page_id)", "md5(payload)"
    )
    assert sorted_tuples(result.collect()) == sorted_tuples(
        (
            page_id,
            "revisit" if page_id in duplicates else "response",
            duplicates.get(page_id),
            hashlib.md5((html or "").encode()).hexdigest(),
        )
        for page_id, html in bodies
    )

    headers = []
    # Skip the empty gzip member that follows each record of 16 MiB or more.
    for record in filter(None, read_gzip_members(tmp_path / "out")):
        raw_header, _, remainder = record.partition(b"\r\n\r\n")
        version, *lines = raw_header.decode().split("\r\n")
        headers.append(header := dict(line.split(": ", 1) for line in lines))
        assert (version, len(header), remainder[-4:]) == (
            "WARC/1.1",
            len(lines),
            b"\r\n\r\n",
        )
        assert int(header["Content-Length"]) == len(remainder) - 4
        assert (
            header["WARC-Block-Digest"]
            == "sha256:" + hashlib.sha256(remainder[:-4]).hexdigest()
        )
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert len(headers_by_id) == len(headers) == len(bodies)
    for revisit in (header for header in headers if header["WARC-Type"] == "revisit"):
        original = headers_by_id[revisit["WARC-Refers-To"]]
        assert revisit["WARC-Payload-Digest"] == original["WARC-Payload-Digest"]
        assert revisit["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"]
        assert int(revisit["Content-Length"]) < 100


def test_merging_crawls_points_old_revisits_at_the_new_original(spark):
    previous_crawl_df = warc.deduplicate(
        warc.page_records(make_pages_df(spark, [(5, "a", BODY), (6, "b", BODY)]))
    )
    merged_df = warc.deduplicate(
        previous_crawl_df.union(
            warc.page_records(make_pages_df(spark, [(1, "c", BODY)]))
        )
    )
    resolved_df = warc.resolve_revisits(with_extra_columns(merged_df, "row", "content"))
    assert sorted_tuples(
        resolved_df.select("page_id", "original_page_id", "payload").collect()
    ) == [
        (page_id, original_id, BODY.encode())
        for page_id, original_id in [("1", None), ("5", "1"), ("6", "1")]
    ]
    orphans_df = warc.resolve_revisits(
        previous_crawl_df.filter("record_type = 'revisit'")
    )
    assert sorted_tuples(orphans_df.select("page_id", "payload").collect()) == [
        ("6", None)
    ]


def test_reads_third_party_archives_and_reports_corrupt_file_name(spark, tmp_path):
    def make_record(record_type, block):
        return b"WARC/1.0\r\nwarc-type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
            record_type,
            len(block),
            block,
        )

    content = make_record(b"warcinfo", b"a: b") + make_record(
        b"response", b"HTTP/1.0 200\r\n\r\n\xff\x00"
    )
    (tmp_path / "plain.warc").write_bytes(content)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(content))
    assert [
        row.payload for row in warc.read_archives(spark, str(tmp_path)).collect()
    ] == [b"\xff\x00"] * 2

    # Deliberately truncate the archive.
    (tmp_path / "cut.warc").write_bytes(content[:-9])
    with pytest.raises(PythonException, match="cut.warc is no valid archive"):
        warc.read_archives(spark, str(tmp_path)).collect()
