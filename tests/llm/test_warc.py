"""Tests for lossless WARC round trips and corruption recovery. All pages and corruption are synthetic."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankgauge.llm import queries, warc
from rankgauge.llm.warc_format import (
    Gap,
    Record,
    encode_record,
    gzip_member,
    recover_records,
)
from rankgauge.workspace import create_dataframe
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support.compare import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
# Each payload embeds a WARC version line and gzip magic bytes that look like record boundaries.
PAYLOADS = [
    generate_text(n, 20).encode() + b"\r\n\r\nWARC/1.0\r\n\x1f\x8b\x08"
    for n in range(5)
]
RECORDS = [
    encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{n}>"}, payload
    )
    for n, payload in enumerate(PAYLOADS)
]
GZIP_MEMBERS = list(map(gzip_member, RECORDS))


def _read(data, max_record_bytes=10_000):
    entries = list(recover_records(io.BytesIO(data), max_record_bytes))
    byte_ranges = list(dict.fromkeys(entry[:2] for entry in entries))
    assert [0, *map(sum, byte_ranges)] == [
        *(offset for offset, _ in byte_ranges),
        len(data),
    ]
    return [
        entry.reason if isinstance(entry, Gap) else entry.payload for entry in entries
    ]


def _expected_index(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    pages_with_id = sorted(page for page in payloads if page[0] is not None)
    max_id_by_payload = {payload: page_id for page_id, payload in pages_with_id}
    for page_id, payload in payloads:
        is_revisit = (
            page_id is not None
            and len(payload) >= 1000
            and max_id_by_payload[payload] != page_id
        )
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"\0" * 40_000, "bad_version"),
        (RECORDS[1].replace(b"WARC-Type:", b"WARC-Type"), "bad_header"),
        (RECORDS[1].replace(b"Content-Length: ", b"Content-Length: -"), "bad_header"),
        (RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 9"), "truncated"),
        (RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 999"), "oversized"),
        (RECORDS[1][:-30], "bad_length"),
        (RECORDS[1].replace(PAYLOADS[1][:9], b"overwrite"), "bad_digest"),
        (GZIP_MEMBERS[1][:-8] + bytes(8), "bad_gzip"),
        (gzip_member(b"not a record"), "bad_version"),
        (gzip_member(bytes(20_000)), "oversized"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_recovery_skips_only_corrupt_bytes(damaged, reason):
    data = GZIP_MEMBERS[0] + damaged + RECORDS[2] + GZIP_MEMBERS[3]
    assert _read(data) == [PAYLOADS[0], reason, *PAYLOADS[2:4]]


@settings(max_examples=400, deadline=None)
@given(
    st.sampled_from([RECORDS, GZIP_MEMBERS]),
    st.integers(0, 400),
    st.integers(0, 400),
    st.binary(),
)
def test_corrupt_record_does_not_affect_other_records(records, start, length, junk):
    data = b"".join(
        [
            *records[:2],
            records[2][:start],
            junk,
            records[2][start + length :],
            *records[3:],
        ]
    )
    recovered = [payload for payload in _read(data) if isinstance(payload, bytes)]
    assert recovered in (PAYLOADS, PAYLOADS[:2] + PAYLOADS[3:])


def test_reads_format_variants_from_other_writers():
    digest = hashlib.sha256(b"hi").hexdigest().encode()
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a>\r\nNote: folded\r\n\tline\r\n"
    record += (
        b"WARC-Payload-Digest: sha256:"
        + digest
        + b"\r\nContent-Length:2\r\n\r\nhi\r\n\r\n"
    )
    (parsed,) = recover_records(io.BytesIO(record), 100)
    assert isinstance(parsed, Record) and parsed.headers["note"] == "folded line"
    assert _read(gzip.compress(b"".join(RECORDS))) == PAYLOADS
    assert _read(b"") == []


@pytest.mark.parametrize("max_loaded_bytes", [0, 10**6], ids=["streamed", "loaded"])
def test_gaps_are_quarantined_with_their_byte_ranges(spark, tmp_path, max_loaded_bytes):
    (archive_dir := tmp_path / "crawl 1").mkdir()
    (archive_dir / "a%.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + b"junk" + GZIP_MEMBERS[1] + GZIP_MEMBERS[2][:50]
    )
    (archive_dir / "b.warc").write_bytes(RECORDS[3])
    (archive_dir / "empty.warc").touch()
    entries = warc.scan_archives(
        spark, str(archive_dir), max_loaded_bytes=max_loaded_bytes
    )
    records, _ = warc.quarantine_gaps(entries, str(tmp_path / "gaps"))
    assert {bytes(row.payload) for row in records.collect()} == {
        *PAYLOADS[:2],
        PAYLOADS[3],
    }
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gaps")).drop("archive"),
        [
            (len(GZIP_MEMBERS[0]), 4, "bad_version"),
            (len(GZIP_MEMBERS[0] + GZIP_MEMBERS[1]) + 4, 50, "truncated"),
        ],
    )


def test_edge_case_pages_round_trip_exactly(spark, tmp_path, as_if_huge):
    rows = [(n, "https://example.org/hot", "é" * 500) for n in range(40)]
    rows += [(n, "https://example.org/small", "x" * 999) for n in (40, 41)]
    rows += [(42, None, None), (43, "", ""), (None, "u", "é" * 500), rows[39], rows[0]]
    rows += [(44, "http://example.org/ü\r\nWARC-Type: x", "\0\r\n\r\nWARC/1.1\r\n😀")]
    rows += [(45, "u", "beyond the reach of three bytes " * 600_000)]
    pages = with_clashing_columns(
        create_dataframe(spark, rows, PAGES_SCHEMA), "original"
    )
    warc.write_archives(pages, archive_dir := str(tmp_path / "out"))

    index = warc.index_pages(spark, archive_dir, str(tmp_path / "gaps"))
    assert_same_rows(index.drop("url"), _expected_index(rows))
    assert spark.read.parquet(str(tmp_path / "gaps")).isEmpty()
    decompressed = b"".join(
        gzip.decompress(part.read_bytes()) for part in Path(archive_dir).glob("part-*")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(rows)


def test_empty_input_produces_empty_index(spark, tmp_path):
    warc.write_archives(
        create_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "out")
    )
    assert (
        warc.index_pages(spark, str(tmp_path / "out"), str(tmp_path / "gaps")).collect()
        == []
    )


def test_sample_index_matches_reference(spark, sample, on_sample):
    expected = _expected_index(queries.read_table(spark, sample, "pages").collect())
    assert_same_rows(on_sample["archived_pages"].drop("url"), expected)


def test_invalid_utf8_url_is_percent_encoded(spark, tmp_path):
    pages = spark.sql(
        "SELECT 1L AS page_id, 'caf' || string(X'E9') AS url, 'text' AS html"
    )
    warc.write_archives(pages, str(tmp_path / "records"))
    index = warc.index_pages(spark, str(tmp_path / "records"), str(tmp_path / "gaps"))
    assert_same_rows(index.select("page_id", "url"), [(1, "caf%E9")])
