"""Tests for reading and writing WARC files. All pages, URLs and corrupt archives are synthetic."""

import gzip
import hashlib
import tracemalloc

import pyarrow as pa
import pytest

from cartlake.llm import warc
from cartlake.llm.warc_records import ArchiveRange, format_record
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import values

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_warc_record(target_uri, block, compress):
    record = format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": target_uri}, block, compress=False
    )
    # Compression level 0 stores bytes verbatim, so an embedded archive stays visible in the file.
    return gzip.compress(record, compresslevel=0) if compress else record


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("compress", [False, True])
def test_response_and_revisit_records_round_trip(spark, tmp_path, compress):
    large_html = "é" * 500
    small_html = "x" * 999
    embedded_warc = make_warc_record("inner", b"quoted", False).decode()
    rows = [
        (page_id, "https://example.test/a b\r\nWARC-Type: forged", html)
        for page_id, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(page_id, None, large_html) for page_id in (None, 20, 21, 21, 22, 22)]
    rows += [
        (30, "https://example.test/" + "long/" * 2000, small_html),
        (31, "", small_html),
        (32, "quoting", embedded_warc),
    ]
    archive_dir = str(tmp_path / "the archives")
    write_summary_df = warc.write_pages(
        documents(spark, rows, PAGES_SCHEMA), archive_dir, compress=compress
    )
    assert sum(count for (count,) in values(write_summary_df, "records")) == len(rows)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 22)
            if html == large_html and page_id != 22
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    actual = values(
        warc.extract_archived_pages(
            warc.read_records(spark, archive_dir, range_bytes=2**18)
        ).drop("url")
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    archive_bytes = b"".join(
        file.read_bytes() for file in (tmp_path / "the archives").iterdir()
    )
    assert (gzip.decompress(archive_bytes) if compress else archive_bytes).count(
        large_html.encode()
    ) == 2


@pytest.mark.parametrize("range_bytes", [97, 2**20])
def test_read_records_skips_embedded_records_and_reports_corruption(
    spark, tmp_path, range_bytes
):
    expected = []
    for filename, compress, truncated_bytes in (
        ("a.warc", False, 0),
        ("b.warc.gz", True, 0),
        ("c", False, 3),
        ("d", True, 3),
    ):
        embedded_warc = b"".join(
            make_warc_record(f"inner {i}", b"WARC/1.1\r\n", compress) for i in range(5)
        )
        # The archive embedded in the third block lacks its last four bytes, so in an uncompressed file
        # its chain of record offsets merges into the outer archive's chain.
        blocks = [
            b"",
            embedded_warc,
            embedded_warc[:-4],
            b"WARC/1.0\r\nContent-Length: 999999999999\r\n\r\n",
            b"last",
        ]
        content = b""
        for block in blocks:
            expected.append((filename, len(content), "resource", block))
            content += make_warc_record("outer", block, compress)
        if truncated_bytes:
            expected[-1] = (*expected[-1][:2], warc.DAMAGED, b"")
        (tmp_path / filename).write_bytes(content[: len(content) - truncated_bytes])
    (tmp_path / "e").write_bytes(b"no")
    records_df = warc.read_records(spark, str(tmp_path), range_bytes)
    actual_df = records_df.selectExpr(
        "substring_index(file, '/', -1)", "offset", "record_type", "payload"
    )
    assert values(actual_df) == [*expected, ("e", 0, warc.DAMAGED, b"")]


def test_embedded_gzip_is_rejected_without_full_decompression():
    download_bytes = 2**27
    archive = make_warc_record(
        "download", gzip.compress(bytes(download_bytes), compresslevel=1), compress=True
    )
    tracemalloc.start()
    try:
        candidates = list(
            ArchiveRange(pa.BufferReader(archive), 0, len(archive)).candidates()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert candidates == [(0, len(archive))]
    assert peak_bytes < download_bytes / 8
