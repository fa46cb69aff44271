"""Write pages to WARC archives with payload deduplication, and read the payloads back."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradetape.llm.batches import CHUNK_SIZE
from tradetape.llm.columns import broadcast_or_salted_join, clean_text_column
from tradetape.llm.task_files import create_file, open_file
from tradetape.llm.warc_records import WarcRecord, payload_digest, read_records
from tradetape.workspace import write_step

# Roll over to a new archive at the conventional WARC file size.
TARGET_ARCHIVE_BYTES = 1_000_000_000
ARCHIVE_LIST_SCHEMA = "file string, records long, bytes long"

# The header that stores the page id, and the target URI for pages without a URL.
PAGE_ID_FIELD = "WARC-Page-ID"
UNKNOWN_URL = "about:blank"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7F]")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    crawled_at: datetime,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return a manifest of new files.

    Among pages with identical payloads, the one with the largest id becomes a response record and
    the rest become revisit records. Null ids sort lowest, and rows tied for the largest id are all
    responses. Null html is an empty payload; spaces and control characters in a URL are
    percent-encoded.

    The manifest, also saved under ``_archives`` in ``output_dir``, is the source of truth for which
    files are valid, since failed tasks may leave orphan files.

    :param crawled_at: default UTC fetch time for pages without a timestamp.
    :param time_column: name of the timestamp column holding each page's fetch time.
    :param min_revisit_bytes: payloads smaller than this are never deduplicated.
    """
    spark = pages.sparkSession
    captures = _prepare_captures(pages, crawled_at, time_column)
    dedup_candidates = captures.where(F.length("payload") >= min_revisit_bytes).drop(
        "payload"
    )
    originals = write_step(
        dedup_candidates.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url", "date")).alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n"),
        bytes=F.sum(F.octet_length("original.url") + 128),
    )
    joined = broadcast_or_salted_join(captures, originals, "content", "left")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _build_record(**row).compressed()
            for batch in batches
            for row in batch.to_pylist()
        )
        for first_member in members:
            location = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            num_records = 0
            size = 0
            with create_file(location) as stream:
                for member in chain([first_member], members):
                    num_records, size = num_records + 1, size + stream.write(member)
                    if size >= archive_bytes:
                        break
            yield pa.record_batch(
                {"file": [location], "records": [num_records], "bytes": [size]}
            )

    manifest_path = f"{output_dir}/_archives/{uuid.uuid4().hex}"
    joined.mapInArrow(write_partition, ARCHIVE_LIST_SCHEMA).write.parquet(manifest_path)
    return spark.read.schema(ARCHIVE_LIST_SCHEMA).parquet(manifest_path)


def _prepare_captures(
    pages: DataFrame, crawled_at: datetime, time_column: str | None
) -> DataFrame:
    capture_time = F.lit(crawled_at.isoformat()).cast("timestamp_ntz")
    if time_column:
        epoch_micros = F.unix_micros(time_column)
        fetched_at = F.timestamp_add(
            "MICROSECOND", epoch_micros, F.lit("1970").cast("timestamp_ntz")
        )
        capture_time = F.coalesce(fetched_at, capture_time)
    payload = clean_text_column("html").cast("binary")
    return pages.select(
        F.col("page_id").cast("long"),
        clean_text_column("url").alias("url"),
        capture_time.alias("date"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )


def _record_identifiers(
    content: bytes, page_id: int | None, url: str, date: datetime
) -> tuple[str, ...]:
    """Return a deterministic id, target URI and date, so a revisit can reference its response."""
    target_uri = (
        _UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), url) or UNKNOWN_URL
    )
    timestamp = f"{date.isoformat(timespec='microseconds')}Z"
    digest = hashlib.sha1(
        content + f"{page_id} {target_uri} {timestamp}".encode()
    ).digest()
    return f"<{uuid.UUID(bytes=digest[:16], version=5).urn}>", target_uri, timestamp


def _build_record(
    content: bytes, payload: bytes, original: dict | None, **page
) -> WarcRecord:
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    headers = {"WARC-Type": "revisit" if is_revisit else "response"}
    headers |= zip(
        ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
        _record_identifiers(content, **page),
    )
    if page["page_id"] is not None:
        headers[PAGE_ID_FIELD] = str(page["page_id"])
    headers["WARC-Payload-Digest"] = f"sha1:{payload_digest(payload)}"
    headers["Content-Type"] = "application/http; msgtype=response"
    if not is_revisit:
        return WarcRecord(headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    fields = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
    headers |= zip(fields, _record_identifiers(content, **original))
    return WarcRecord(
        headers | {"WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE},
        _HTTP_HEADER_TEMPLATE % len(payload),
    )


def read_payloads(captures: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``timestamp`` and ``payload`` for resolved index captures.

    Only the requested records are read. A revisit with no known response has a null payload.
    """
    schema = "page_id long, url string, timestamp string, payload binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fetch_payloads(rows: Iterator[dict]) -> Iterator[dict]:
        for location, file_rows in groupby(rows, lambda row: row["payload_file"]):
            if location is None:
                yield from file_rows
                continue
            with open_file(location) as stream:
                for row in file_rows:
                    stream.seek(row["payload_offset"])
                    yield row | {"payload": next(read_records(stream))[2].payload}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for row in fetch_payloads(
            row for batch in batches for row in batch.to_pylist()
        ):
            buffer.append(row)
            size += len(row.get("payload", b"")) + len(row["url"])
            if size >= CHUNK_SIZE:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    sort_cols = ["payload_file", "payload_offset"]
    ordered = captures.select(
        "page_id", "url", "timestamp", *sort_cols
    ).sortWithinPartitions(sort_cols)
    return ordered.mapInArrow(read_partition, schema)
