"""Test WARC round trips, third-party records and corrupt file handling."""

import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from seriesmill.llm.warc import read_archives, resolve_revisits, write_archives
from seriesmill.llm.warc_format import (
    CorruptRange,
    CorruptArchiveError,
    Record,
    build_gzip_record,
    format_digest,
    read_records,
    salvage_records,
)
from tests.llm.corpus import (
    simulate_cluster,
    collect_multiset,
    generate_text,
    with_clashes,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def round_trip(spark, rows, output_dir, **options):
    files_df = write_archives(
        with_clashes(spark.createDataFrame(rows, PAGES_SCHEMA)),
        str(output_dir),
        **options,
    )
    return resolve_revisits(read_archives(files_df))


def test_round_trip_preserves_pages_and_deduplicates_large_payloads(spark, tmp_path):
    large_html = "é" * 500
    small_html = "e" * 999
    repeated_html = "t" * 2_000
    # Synthetic page content that mimics the boundary between two records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b"
    expected = [
        *[(page_id, large_html, "revisit", 5_000) for page_id in [None, *range(1_500)]],
        (5_000, large_html, "response", None),
        *[(page_id, small_html, "response", None) for page_id in (-1, -2)],
        *[(6_000, repeated_html, "response", None)] * 2,
        *[(5_999, repeated_html, "revisit", 6_000)] * 2,
        (7_000, None, "response", None),
        (7_001, "", "response", None),
        (7_002, fake_boundary, "response", None),
        (None, generate_text(1, 500_000), "response", None),
    ]
    rows = [(page_id, None, html) for page_id, html, _, _ in expected]
    with simulate_cluster(spark):
        records = round_trip(spark, rows, tmp_path, file_bytes=20_000).collect()
    actual = [
        (row.page_id, row.payload.decode(), row.record_type, row.refers_to)
        for row in records
    ]
    assert Counter(actual) == Counter(
        (id_, html or "", *rest) for id_, html, *rest in expected
    )
    assert all(row.payload_bytes == len(row.payload) for row in records)
    assert all(
        row.payload_digest == hashlib.sha1(row.payload).hexdigest() for row in records
    )
    stored = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert stored.count(large_html.encode()) == 1


def test_url_escaping_prevents_header_injection(spark, tmp_path):
    records_df = round_trip(
        spark, [(1, "http://a.example/ü x\r\nWARC-Type: revisit", "p")], tmp_path
    )
    url = "http://a.example/ü%20x%0D%0AWARC-Type:%20revisit"
    assert collect_multiset(records_df, "url", "record_type") == {(url, "response"): 1}


def test_empty_input_writes_no_files(spark, tmp_path):
    assert round_trip(spark, [], tmp_path).isEmpty() and not any(tmp_path.iterdir())


def test_reads_third_party_records_with_correct_offsets():
    block = random.Random(0).randbytes(100_000)
    header = (
        "WARC/1.0\r\nwarc-type: resource\r\nX-Note: two\r\n  lines\r\n"
        f"WARC-Block-Digest: SHA-256:{hashlib.sha256(block).hexdigest()}\r\n"
        "content-length:100000\r\n\r\n"
    )
    first = build_gzip_record({"WARC-Type": "warcinfo"}, b"")
    stream = io.BytesIO(first + gzip.compress(header.encode() + block + b"\r\n\r\n"))
    records = read_records(stream)
    assert next(records).payload == b"" and stream.tell() < 50_000
    [(offset, fields, payload)] = records
    assert (offset, fields["x-note"], payload) == (len(first), "two lines", block)


@pytest.mark.parametrize("line_end", [b"\r\n", b"\n"])
def test_http_headers_end_at_first_blank_line(line_end):
    payload = b"one\r\n\r\ntwo\n\nthree"
    digest = format_digest(hashlib.sha1(payload).digest())
    fields = {"Content-Type": "application/http", "WARC-Payload-Digest": digest}
    block = line_end.join([b"HTTP/1.0 200 OK", b"Server: old", b"", payload])
    [record] = read_records(io.BytesIO(build_gzip_record(fields, block)))
    assert record.payload == payload


# A valid record that the tests below deliberately corrupt.
VALID_RECORD = gzip.decompress(build_gzip_record({"WARC-Type": "resource"}, b"payload"))


@pytest.mark.parametrize(
    ("archive", "complaint"),
    [
        (gzip.compress(VALID_RECORD)[:-3], "ends inside"),
        (gzip.compress(VALID_RECORD) + b"junk", "record at byte [1-9]"),
        (gzip.compress(VALID_RECORD * 2), "does not end where"),
        (
            gzip.compress(VALID_RECORD.replace(b"Length: 7", b"Length: 8")),
            "does not end where",
        ),
        (
            gzip.compress(VALID_RECORD.replace(b"Length: 7", b"Length: x")),
            "no Content-Length",
        ),
        (
            gzip.compress(VALID_RECORD.replace(b"payload", b"paylord")),
            "warc-block-digest",
        ),
        (
            build_gzip_record({"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"x"),
            "payload-digest",
        ),
        (gzip.compress(b"<html>"), "WARC version"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_archive_raises_error(archive, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        list(read_records(io.BytesIO(archive)))


def test_salvage_recovers_records_around_corrupt_record():
    payloads = [b"first", b"second " * 9, random.Random(0).randbytes(40_000)]
    first, second, third = (
        build_gzip_record({"WARC-Type": "resource"}, payload) for payload in payloads
    )
    for offset in range(10, len(second)):
        # Corrupt or truncate the middle record, skipping the gzip header, which has no checksum.
        flipped = (
            second[:offset] + bytes([second[offset] ^ 0xFF]) + second[offset + 1 :]
        )
        for corrupt in (flipped, second[:offset]):
            before, corrupt_range, after = salvage_records(
                io.BytesIO(first + corrupt + third)
            )
            assert (before.payload, after.payload) == (payloads[0], payloads[2])
            assert (corrupt_range.offset, corrupt_range.end) == (
                len(first),
                len(first + corrupt),
            )


@pytest.mark.parametrize("junk_bytes", range(16_380, 16_388))
def test_salvage_resyncs_across_read_buffer_boundary(junk_bytes):
    junk = bytes(junk_bytes)
    entries = list(
        salvage_records(io.BytesIO(junk + gzip.compress(VALID_RECORD) + junk))
    )
    assert [type(entry) for entry in entries] == [CorruptRange, Record, CorruptRange]
    assert (
        entries[0].end
        == entries[1].offset
        == entries[2].end - entries[2].offset
        == junk_bytes
    )


def test_corrupt_file_fails_job_unless_salvage_is_enabled(spark, tmp_path):
    valid = gzip.compress(VALID_RECORD)
    corrupt = gzip.compress(VALID_RECORD.replace(b"payload", b"paylord"))
    (tmp_path / "a.warc.gz").write_bytes(valid + corrupt + valid[:-3] + valid)
    files_df = spark.createDataFrame([(str(tmp_path / "a.warc.gz"),)], "path string")
    lost_bytes = len(corrupt + valid) - 3
    assert collect_multiset(
        resolve_revisits(read_archives(files_df, salvage=True)), "payload", "damage"
    ) == {
        (b"payload", None): 2,
        (None, f"{lost_bytes} bytes lost: it does not match its warc-block-digest"): 1,
    }
    with pytest.raises(
        PythonException, match=f"a.warc.gz, record at byte {len(valid)}"
    ):
        read_archives(files_df).collect()
