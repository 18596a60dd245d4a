"""Read and write WARC archives, processing one file at a time per task.

Large payloads are deduplicated: one page is stored as a *response*, and its duplicates become
*revisit* records that refer to it. Files are streamed, so memory use is independent of file size.
"""

import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from seriesmill.cluster import repartition_across_cores, materialize, qualify_path
from seriesmill.llm.batches import slice_by_bytes
from seriesmill.llm.frames import join_lookup, row_struct
from seriesmill.llm.text import sanitize_utf8, encode_utf8
from seriesmill.llm.warc_format import (
    CorruptRange,
    CorruptArchiveError,
    Record,
    build_gzip_record,
    format_digest,
    parse_digest,
    read_records,
    salvage_records,
)
from seriesmill.sources.filesystems import connect, create_file
from seriesmill.sources.tasks import flat_map_rows

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
_SLICE_BYTES, _BUFFER_BYTES = 4 << 20, 1 << 20

_RECORD_SCHEMA = (
    "offset long, record_id string, record_type string, page_id long, url string, date string, "
    "refers_to_record string, payload_digest string, payload_bytes long, payload binary, "
    "damage string"
)


def _record_id(page_id: int | None, sha1: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{sha1.hex()}').urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    sha1 = bytes.fromhex(page["sha1"])
    is_revisit = page["is_revisit"]
    url = page["url"] and _INVALID_FIELD_CHARS.sub(
        lambda match: quote(match[0]), page["url"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], sha1),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Refers-To": _record_id(page["response_id"], sha1) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Payload-Digest": format_digest(sha1),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    return build_gzip_record(
        fields, http_header if is_revisit else http_header + payload
    )


def _with_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    payload = encode_utf8("html")
    url = sanitize_utf8("url").alias("url")
    # Deduplicate on SHA-256 because SHA-1, which the archives record, has known collisions.
    keyed = pages.select(
        unhex(sha2(payload, 256)).alias("content"),
        "page_id",
        url,
        payload.alias("payload"),
    )
    is_large = length("payload") >= min_revisit_bytes
    response_id = F.max(when(is_large, col("page_id"))).alias("response_id")
    payload_groups = keyed.groupBy("content").agg(
        response_id, count("*").alias("matches")
    )
    is_revisit = col("response_id").isNotNull() & ~equal_null("page_id", "response_id")
    joined = join_lookup(
        keyed, payload_groups.filter(col("matches") > 1), "content", "left"
    )
    return joined.withColumns(
        {"is_revisit": is_revisit, "sha1": F.sha1("payload")}
    ).drop("content")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1_000,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row (page_id, url, html) and return the ``path`` of each new file.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id becomes the response. Files roll over once they reach ``file_bytes``. Each task attempt uses
    unique file names and only successful attempts return their paths, so a lost executor can leave
    an orphaned file, but the returned files never have missing or duplicated records.

    Null html is written as an empty payload, a null id or url is omitted from its record, and
    spaces and control characters in urls are percent-encoded. Duplicate rows each get a record. All
    rows tied for the largest id become responses, and null ids sort lowest. Other columns are
    ignored, and empty input writes no files.
    """
    output_dir = qualify_path(pages.sparkSession, output_dir).rstrip("/")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(page, date)
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"], _SLICE_BYTES)
            for page in batch[row_slice].to_pylist()
        )
        for first_record in records:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            with create_file(path) as file:
                for record in itertools.chain([first_record], records):
                    file.write(record)
                    if file.tell() >= file_bytes:
                        break
            yield pa.record_batch({"path": [path]})

    return materialize(
        _with_revisits(pages, min_revisit_bytes).mapInArrow(write, "path string")
    )


def _record_to_row(record: Record | CorruptRange) -> tuple:
    fields = {}
    content = (None, None, None)
    error_message = None
    if isinstance(record, CorruptRange):
        error_message = f"{record.end - record.offset} bytes lost: {record.fault}"
    elif (fields := record.fields).get("warc-type") == "revisit":
        algorithm, digest = parse_digest(fields.get("warc-payload-digest", "sha1:"))
        content = (digest.hex() if digest and algorithm == "sha1" else None), None, None
    else:
        content = (
            hashlib.sha1(record.payload).hexdigest(),
            len(record.payload),
            record.payload,
        )
    page_id = fields.get("warc-page-id", "")
    return (
        record.offset,
        *map(fields.get, ["warc-record-id", "warc-type"]),
        int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        *map(fields.get, ["warc-target-uri", "warc-date", "warc-refers-to"]),
        *content,
        error_message,
    )


def read_archives(files: DataFrame, salvage: bool = False) -> DataFrame:
    """Read the archives at ``path`` into one row per record, with its fields and ``payload``.

    Framing and digests are verified, and corruption fails the job with the file path and offset.
    With ``salvage``, each corrupt byte range instead becomes a row with only ``offset`` and
    ``damage`` set, and reading resumes at the next valid record.

    ``payload_digest`` is a hex SHA-1. Revisits have a digest but no size or payload; see
    ``resolve_revisits``. Missing fields are null. Null paths and empty files produce no rows,
    paths are deduplicated, and other columns are ignored.
    """
    iter_records = salvage_records if salvage else read_records

    def read_archive(file: dict) -> Iterator[tuple]:
        file_system, location = connect(file["path"])
        with io.BufferedReader(
            file_system.open_input_file(location), _BUFFER_BYTES
        ) as stream:
            try:
                yield from map(_record_to_row, iter_records(stream))
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{file['path']}, {error}") from error

    paths = repartition_across_cores(files.select("path").dropna().distinct())
    return flat_map_rows(paths, _RECORD_SCHEMA, read_archive)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Copy each response's size and payload to its revisits, and add its page id as ``refers_to``.

    Drop ``payload`` first if it is not needed. A revisit is left unresolved if ``records`` has no
    response with the referenced record id and digest.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("row.record_type").eqNullSafe("revisit")
    record_id = when(is_revisit, col("row.refers_to_record")).otherwise(
        col("row.record_id")
    )
    join_key = struct(record_id.alias("record_id"), "row.payload_digest")
    keyed = materialize(records.select(row_struct())).withColumn("response", join_key)
    revisits = keyed.filter(is_revisit)
    others = keyed.filter(~is_revisit)

    revisit_counts = revisits.groupBy("response").agg(count("*").alias("matches"))
    payloads = others.select(
        "response", "row.page_id", *[f"row.{name}" for name in payload_cols]
    )
    responses = revisit_counts.join(
        payloads.dropDuplicates(["response"]), "response", "left"
    )
    resolved_row = col("row")
    for name in payload_cols:
        resolved_row = resolved_row.withField(name, col(name))
    resolved = join_lookup(revisits, responses, "response").select(
        resolved_row.withField("refers_to", col("page_id")).alias("row")
    )
    unchanged = others.select(col("row").withField("refers_to", lit(None).cast("long")))
    return resolved.union(unchanged).select("row.*")
