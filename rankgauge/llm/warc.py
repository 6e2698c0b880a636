"""Write pages to WARC archives, and read archives with recovery from corruption.

The reader validates every gzip member and record. When validation fails, it skips to the next
valid member or version line, so a corrupt record does not affect the rest of the archive. Each
skipped byte range is reported as a gap for quarantine.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankgauge.llm import warc_format
from rankgauge.operators.skew import join_materialized
from rankgauge.workspace import materialize, tidy

PAGE_ID_HEADER = "Page-ID"

_ENTRIES_SCHEMA = (
    "archive string, offset long, length long, headers map<string, string>, payload binary, "
    "reason string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
# Target size of a pack (a batch of records passed between Python and Spark), and packs per file.
_PACK_BYTES, _PACKS_PER_FILE = 2_000_000, 12


class RecoveryResult(NamedTuple):
    """Recovered records and gaps, both located by ``archive``, byte ``offset`` and ``length``.

    ``records`` adds the ``headers``, keyed by lowercase name, and the ``payload``, which for
    an HTTP message is its body. ``gaps`` adds the ``reason``: ``bad_gzip``, ``bad_version``,
    ``bad_header``, ``bad_length``, ``bad_digest``, ``truncated`` or ``oversized``.
    """

    records: DataFrame
    gaps: DataFrame


@tidy
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> None:
    """Write a new folder of archives, with one gzipped record per ``page_id``, ``url``, ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. Smaller payloads are always responses.
    The id is stored in a ``Page-ID`` header. Spark names the files ``part-*.txt``, but each is in
    ``.warc.gz`` format.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and bytes that
    are invalid in a header are percent-encoded. A page with a null id is written as a response
    without ``Page-ID``. Duplicate rows are kept, extra columns are ignored, and empty input
    produces no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    content_hash = F.when(
        F.length(payload) >= min_revisit_bytes, F.unhex(F.sha2(payload, 256))
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("long"), "url", payload, content_hash
    ).toDF("page_id", "url", "payload", "content")
    originals = materialize(
        hashed_pages.dropna(subset=["page_id", "content"])
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    is_revisit = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    records = join_materialized(hashed_pages, originals, ["content"], "left").select(
        "page_id",
        F.col("url").cast("binary"),
        F.when(is_revisit, F.col("original")).alias("original"),
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.length("payload").alias("size"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    packs = records.mapInArrow(partial(_pack_records, timestamp), "pack binary")
    # The text writer is Spark's only sink for raw bytes. It appends a separator to every row, so
    # each pack omits the trailing zero byte of its last gzip member and the separator restores it.
    packs.select(F.col("pack").cast("string")).write.options(
        lineSep="\0", compression="none", maxRecordsPerFile=_PACKS_PER_FILE
    ).text(folder)


def scan_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 256_000_000,
    max_loaded_bytes: int = 64_000_000,
) -> DataFrame:
    """Read the records and gaps of all archives under ``path``, with ``RecoveryResult``'s columns.

    Archives may be uncompressed or gzipped per record, regardless of file name. Spark loads files
    of up to ``max_loaded_bytes``; larger ones are streamed through PyArrow's file systems, so a
    task holds at most that many bytes or one record. Empty files produce no records or gaps.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_small = F.col("length") <= max_loaded_bytes
    sources = files.where(is_small).select("path", "content")
    sources = sources.union(files.where(~is_small).select("path", F.lit(None)))
    schema = StructType.fromDDL(_ENTRIES_SCHEMA)
    return sources.mapInArrow(
        partial(_scan, to_arrow_schema(schema), max_record_bytes), schema
    )


def quarantine_gaps(entries: DataFrame, quarantine: str) -> RecoveryResult:
    """Materialize a scan and write its gaps to a new Parquet table at ``quarantine``.

    ``entries`` is the output of ``scan_archives``. The caller may replace ``headers`` and
    ``payload`` with columns derived from them.
    """
    materialized = materialize(entries)
    is_gap = F.col("reason").isNotNull()
    gaps = materialized.where(is_gap).select("archive", "offset", "length", "reason")
    gaps.write.parquet(quarantine)
    quarantined = entries.sparkSession.read.schema(gaps.schema).parquet(quarantine)
    return RecoveryResult(materialized.where(~is_gap).drop("reason"), quarantined)


@tidy
def index_pages(spark: SparkSession, path: str, quarantine: str) -> DataFrame:
    """Return one row per recoverable response or revisit, and write gaps to ``quarantine``.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1),
    ``record_type``, ``refers_to`` and ``url``. A revisit takes its size, digest and ``refers_to``
    page id from the original response; all three are null if that response was not recovered.
    """
    headers = F.col("headers")
    entries = scan_archives(spark, path).withColumns(
        {
            "page_id": headers[PAGE_ID_HEADER.lower()].try_cast("long"),
            "payload_bytes": F.length("payload").cast("long"),
            "payload_digest": F.sha1("payload"),
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "record_id": headers["warc-record-id"],
            "original_id": headers["warc-refers-to"],
        }
    )
    records = quarantine_gaps(entries.drop("headers", "payload"), quarantine).records
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").select(
        "page_id", "record_type", "url", F.col("original_id").alias("record_id")
    )
    originals = materialize(
        responses.join(
            revisits.select("record_id").distinct(), "record_id", "left_semi"
        )
        .select(
            "record_id",
            "payload_bytes",
            "payload_digest",
            F.col("page_id").alias("refers_to"),
        )
        .dropDuplicates(["record_id"])
    )
    resolved = join_materialized(revisits, originals, ["record_id"], "left")
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id(page_id: int | None, sha1: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{sha1.hex()}').urn}>"


def _encode_page(page: dict, date: str) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["sha1"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": warc_format.format_digest(page["sha1"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original"], page["sha1"])
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = page["page_id"]
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = f"{http_prefix}{page['size']}\r\n\r\n".encode() + (page["payload"] or b"")
    return warc_format.encode_record(headers, block)


def _pack_records(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(pack: bytearray) -> pa.RecordBatch:
        # A gzip member ends with the most significant byte of its size. If that is nonzero, append
        # an empty member so that the byte stripped here is always 0.
        padded = pack + warc_format.gzip_member(b"") if pack[-1] else pack
        return pa.record_batch({"pack": [bytes(padded[:-1])]})

    pack = bytearray()
    for page in (page for batch in batches for page in batch.to_pylist()):
        pack += warc_format.gzip_member(_encode_page(page, date))
        if len(pack) >= _PACK_BYTES:
            yield to_record_batch(pack)
            pack = bytearray()
    if pack:
        yield to_record_batch(pack)


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, file_path = FileSystem.from_uri(
        quote(path, "/:@").replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(fs.open_input_file(file_path), _PACK_BYTES)


def _scan(
    layout: pa.Schema, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        with _open_archive(archive_path := path.as_py(), content.as_py()) as archive:
            for entry in warc_format.recover_records(archive, max_record_bytes):
                rows.append({"archive": archive_path, **entry._asdict()})
                buffered_bytes += entry.length + len(rows[-1].get("payload", b""))
                if buffered_bytes >= _PACK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, layout)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, layout)
