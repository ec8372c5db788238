"""Write web pages to WARC 1.1 archives with a capture index that supports fetching any page by range reads.

Each record is a separate gzip member. Duplicate payloads are stored once, in a ``response`` record, and the
other pages get a ``revisit`` record that references it::

    <location>/records/*.warc.gz
    <location>/index/...

Each task attempt writes its own files, and the index references only files from successful attempts. A lost
executor may therefore leave an orphaned file, but never an incorrect or duplicate capture.
"""

import base64
import gzip
import hashlib
import string
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import lru_cache
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    from_json,
    inline,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    substring_index,
    to_json,
    unhex,
)

from martwright.llm.capture_index import (
    LINES_PER_BLOCK,
    MANIFEST,
    search_index,
    write_index,
)
from martwright.llm.frames import broadcast_if_small, text_or_empty
from martwright.llm.task_files import TaskFolder
from martwright.llm.urls import surt_key
from martwright.llm.words import SLICE_BYTES, iter_text_slices
from martwright.operators.joins import lookup
from martwright.session import get_shuffle_partitions
from martwright.sources.files import Folder
from martwright.sources.scratch import materialize, scratch_scope

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"
FILE_BYTES = 1 << 30
COMPRESSION_LEVEL = 4

RECORD_LOCATION_TYPE = "struct<filename: string, offset: long, length: long>"
CAPTURE_FIELDS = f"url string, digest string, filename string, offset long, length long, original {RECORD_LOCATION_TYPE}"
RECORD_FIELDS = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
RECORDS_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


@scratch_scope()
def write_archive(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write and index one record per row of ``pages`` (page_id, url, html). Raises if the archive already exists.

    The payload is the UTF-8 encoded html, or empty for null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the largest id becomes the response; null ids sort lowest.
    Duplicate rows each get a record of the same type. A null or empty URL is recorded as ``about:blank``,
    while the index preserves every URL unchanged. Output rolls over to a new file after ``file_bytes``.
    """
    folder = Folder(pages.sparkSession, location)
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    if folder.exists(f"index/{MANIFEST}"):
        raise FileExistsError(f"{location} already holds an archive.")
    df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        text_or_empty("html").alias("text"),
    )
    # Deduplicate payloads by SHA-256 because SHA-1 is vulnerable to collision attacks.
    df = df.withColumn("content", unhex(sha2("text", 256)))
    duplicate_payloads = (
        df.filter(octet_length("text") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    annotated = df.join(
        broadcast_if_small(materialize(duplicate_payloads)), "content", "left"
    )
    annotated = annotated.selectExpr(
        "page_id", "text", "url", "content", "nullif(response_id, page_id) AS refers_to"
    )
    records_path = folder / "records"
    schema = "url string, content binary, refers_to long, digest string, filename string, offset long, length long"
    written = materialize(
        annotated.mapInArrow(
            lambda batches: _write_files(
                batches, records_path, capture_time, file_bytes
            ),
            schema,
        )
    )
    write_index(
        materialize(_build_index_lines(written, capture_time)),
        folder / "index",
        lines_per_block,
    )


def find_captures(urls: DataFrame, location: str) -> DataFrame:
    """Return the index entries for each distinct ``url``, ignoring the scheme, a leading ``www.`` and the fragment."""
    keys = urls.select(surt_key(col("url").cast("string")).alias("low")).distinct()
    return _lookup_captures(keys.withColumn("high", concat("low", lit(" "))), location)


def find_site_captures(sites: DataFrame, location: str) -> DataFrame:
    """Return the index entries for each distinct ``host`` and its subdomains, which are adjacent in the index."""
    host_prefix = substring_index(surt_key(concat(lit("://"), "host")), ")", 1)
    # The prefix is followed by ")" for the host and "," for its subdomains; "*" and "-" are the exclusive upper bounds.
    ranges_expr = (
        "stack(2, stem || ')', stem || '*', stem || ',', stem || '-') AS (low, high)"
    )
    return _lookup_captures(
        sites.filter("host != ''")
        .select(host_prefix.alias("stem"))
        .distinct()
        .selectExpr(ranges_expr),
        location,
    )


def read_records(captures: DataFrame, location: str) -> DataFrame:
    """Fetch the record for each index entry, resolving revisits to their full ``payload``.

    Also returns ``page_id``, ``url``, ``record_type``, the page that a revisit ``refers_to``, and the Base32
    SHA-1 ``payload_digest``. Raises if a payload does not match the digest in its record header.
    """
    records_path = Folder(captures.sparkSession, location) / "records"
    partitioned = captures.repartition(
        get_shuffle_partitions(captures.sparkSession),
        "filename",
        shiftright("offset", 16),
    )
    ranges = partitioned.sortWithinPartitions("filename", "offset").select(
        "url", _record_location().alias("place"), "original"
    )
    return ranges.mapInArrow(
        lambda batches: _read_ranges(batches, records_path), RECORDS_SCHEMA
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header_text}\r\n".encode() + block + BLANK_LINE,
        COMPRESSION_LEVEL,
        mtime=0,
    )


def parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a compressed WARC record into its headers and content block."""
    header_bytes, _, body = gzip.decompress(gzip_member).partition(BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_location() -> Column:
    return struct("filename", "offset", "length")


def _build_index_lines(written: DataFrame, capture_time: datetime) -> DataFrame:
    """Build each record's index key and metadata. Revisits include their response's location to avoid a lookup."""
    responses = written.filter("refers_to IS NULL")
    originals = responses.groupBy("content").agg(
        F.min(_record_location()).alias("original")
    )
    revisits = lookup(written.filter("refers_to IS NOT NULL"), originals, "content")
    fields = to_json(
        struct("url", "digest", "filename", "offset", "length", "original")
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        surt_key(col("url")).alias("url_key"),
        concat(lit(f"{capture_time:%Y%m%d%H%M%S} "), fields).alias("rest"),
    )


def _lookup_captures(ranges: DataFrame, location: str) -> DataFrame:
    lines = search_index(ranges, Folder(ranges.sparkSession, location) / "index")
    fields = from_json(expr("substring(rest, instr(rest, ' ') + 1)"), CAPTURE_FIELDS)
    return lines.select("url_key", inline(array(fields)))


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id} {digest}').urn}>"


def _build_page_record(page: dict, warc_date: str) -> tuple[str, bytes]:
    payload = page["text"].encode()
    digest = payload_digest(payload)
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(page["refers_to"], digest) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return digest, format_record(
        headers, HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    location: str,
    capture_time: datetime,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(location)
    slices = iter_text_slices(batches)
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    for first_slice in slices:
        filename = f"{capture_time:%Y%m%d%H%M%S}-{uuid4().hex}.warc.gz"
        warcinfo_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid4().urn}>",
            "WARC-Date": warc_date,
        }
        warcinfo_headers |= {
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        with folder.create(filename) as stream:
            stream.write(
                format_record(
                    warcinfo_headers,
                    b"software: martwright\r\nformat: WARC File Format 1.1\r\n",
                )
            )
            for batch in chain([first_slice], slices):
                records = (
                    _build_page_record(page, warc_date) for page in batch.to_pylist()
                )
                record_metadata = [
                    (digest, filename, stream.tell(), stream.write(record))
                    for digest, record in records
                ]
                written = batch.select(["url", "content", "refers_to"])
                for column, values in zip(
                    ("digest", "filename", "offset", "length"), zip(*record_metadata)
                ):
                    written = written.append_column(column, pa.array(values))
                yield written
                if stream.tell() >= file_bytes:
                    break


def _read_ranges(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    folder = TaskFolder(location)
    records = []
    buffered_bytes = 0

    @lru_cache(4)
    def fetch_record(
        filename: str, offset: int, length: int
    ) -> tuple[dict[str, str], bytes]:
        headers, block = parse_record(folder.read(filename, offset, length))
        return headers, block.partition(BLANK_LINE)[2]

    for capture in chain.from_iterable(batch.to_pylist() for batch in batches):
        headers, _ = fetch_record(**capture["place"])
        response_headers, payload = fetch_record(
            **(capture["original"] or capture["place"])
        )
        digest = payload_digest(payload)
        if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
            raise ValueError(
                f"The payload of the record at {capture['place']} does not have the digest stated."
            )
        records.append(
            {
                "page_id": _parse_page_id(headers),
                "url": capture["url"],
                "record_type": headers["WARC-Type"],
                "refers_to": (
                    _parse_page_id(response_headers)
                    if headers["WARC-Type"] == REVISIT
                    else None
                ),
                "payload_digest": digest,
                "payload": payload,
            }
        )
        buffered_bytes += len(payload) + capture["place"]["length"]
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(records, RECORD_FIELDS)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_FIELDS)


def _parse_page_id(headers: Mapping[str, str]) -> int | None:
    return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
