"""Derive metadata and plain-text records from the response records in WARC archives.

Each archive is converted record by record in the task that reads it, with no shuffle.
"""

import gzip
import io
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.workers import register_pickle_by_value
from cutover.llm.html_text import ParsedPage, parse_html
from cutover.llm.warc_records import (
    MAX_BYTES,
    Headers,
    Message,
    decode_text,
    decode_chunked,
    get_content_length,
    digest,
    matches_digest,
    read_records,
    read_response,
    decompress_body,
    write_record,
)
from cutover.sources.folders import scan_folder
from cutover.sources.listing import list_folder
from cutover.storage import files

register_pickle_by_value(__name__)

HTML_TYPES = ("text/html", "application/xhtml+xml")

_FETCH_BYTES = 8 * 2**20
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 4_096


class _DerivedRecord(NamedTuple):
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    date: str | None = None
    block_digest: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


class _ContentPart(NamedTuple):
    length: int | None
    digest: str | None
    verified: bool | None


def read_archives(
    spark: SparkSession, folder: str, pattern: str = "*.warc{,.gz}"
) -> DataFrame:
    """Return ``(path, content)`` for the archives under a folder. Content is read only if used."""
    empty_files = list_folder(spark, folder, pattern).filter(F.col("size") == 0)
    return scan_folder(spark, folder, pattern).union(
        empty_files.select("path", F.lit(b""))
    )


def build_derivatives(archives: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Return one row per record derived from ``(path, content)`` rows of plain or gzipped WARC.

    Every response produces a ``metadata`` record: JSON with all WARC and HTTP headers in their
    original order, the digests and their verification results, and the page's title and links.
    An HTML or plain-text response also produces a ``conversion`` record with its text in UTF-8,
    which the metadata record references in ``WARC-Concurrent-To``. Both reference the response's id
    and copy its URI, date and digests. Their own ids are derived deterministically from the
    response, so reruns are byte-identical. ``record`` is the full serialized record, and
    ``position`` is the zero-based index of the source record in its archive.

    Other record types are skipped. Corrupt data, or a null or empty archive, produces a row with
    only a ``problem``; the surrounding records are still converted. A digest mismatch, or a body
    that is truncated or cannot be decompressed, is reported in ``problem`` on that response's rows.
    So is a block or body larger than ``max_bytes``, the most a task holds in memory; the response
    still gets a metadata record. A response without an id gets one derived from its content. Pages
    are converted in full, and an empty page produces empty text. Duplicate rows produce duplicate
    records. Other columns are ignored, and empty input produces empty output.
    """
    return _build_derived_records(archives, "content", io.BytesIO, max_bytes)


def stream_derivatives(archives: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Like ``build_derivatives``, but stream each archive from its ``path`` to support any size.

    A task holds one record in memory at a time, whereas a ``content`` value is loaded in full and
    must be smaller than 2 GiB. Files are opened with Arrow, which supports local paths, HDFS, S3
    and GCS, and reads credentials from the executor environment. A null path is treated as an empty
    archive. An unreadable file fails its task, so Spark retries it and an outage is never
    misreported as corruption.
    """
    return _build_derived_records(archives, "path", _open_file, max_bytes)


def write_archives(derived_df: DataFrame, folder: str) -> None:
    """Write records to a new folder, as one ``.warc.gz`` file per task and ``record_type``.

    Each record is a separate gzip member, so readers can seek to it. Spark's text sink writes the
    bytes unchanged, so its commit protocol handles lost executors and any file system is supported.
    Rows with a null record are skipped, duplicates are kept, and empty input produces no files.
    """
    records = derived_df.filter(F.isnotnull("record")).select("record_type", "record")
    members = records.mapInArrow(_to_gzip_members, records.schema).selectExpr(
        "record_type", "string(record)"
    )
    members.write.partitionBy("record_type").text(folder, "none", lineSep="\0")
    for path in files.glob_paths(derived_df.sparkSession, folder, "*/part-*.txt"):
        files.move(
            derived_df.sparkSession, path, f"{path.removesuffix('.txt')}.warc.gz"
        )


def _build_derived_records(
    archives: DataFrame, source_col: str, opener: Callable, max_bytes: int
) -> DataFrame:
    string_fields = ", ".join(f"{name} string" for name in _DerivedRecord._fields[:-1])
    schema = f"path string, position bigint, {string_fields}, record binary"
    sources = archives.select(
        F.col("path").cast("string"), F.col(source_col).alias("source")
    )
    return sources.mapInArrow(
        partial(_convert, opener=opener, max_bytes=max_bytes), schema
    )


def _open_file(path: str | None) -> io.BufferedIOBase:
    if path is None:
        return io.BytesIO()
    # Spark paths are not percent-encoded, and use the connector schemes s3a and s3n for S3.
    uri = (
        path
        if path.startswith("/")
        else quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
    file_system, fs_path = FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(fs_path), _FETCH_BYTES)


def _to_gzip_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gzip each record, omitting the final zero byte that the sink restores as its line separator.

    That byte is the most significant byte of the record length in the gzip trailer. If it is
    nonzero, an empty member is appended so that the output still ends in zero.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, 6, mtime=0)
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    for batch in batches:
        members = pa.array(
            map(compress_record, batch["record"].to_pylist()), pa.binary()
        )
        yield batch.set_column(1, "record", members)


def _convert(
    batches: Iterable[pa.RecordBatch], opener: Callable, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for path, source in zip(batch["path"].to_pylist(), batch["source"]):
            for position, derived in _derive_archive_records(
                opener(source.as_py()), max_bytes
            ):
                rows.append((path, position, *derived))
                n_bytes += len(derived.record or b"")
                if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield _to_record_batch(rows)
                    rows, n_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["path", "position", *_DerivedRecord._fields]
    types = dict.fromkeys(names, pa.string()) | {
        "position": pa.int64(),
        "record": pa.binary(),
    }
    return pa.record_batch(list(map(pa.array, zip(*rows), types.values())), names=names)


def _derive_archive_records(
    archive: io.BufferedIOBase, max_bytes: int
) -> Iterator[tuple[int, _DerivedRecord]]:
    with archive:
        for position, record in enumerate(read_records(archive, max_bytes)):
            if isinstance(record, str):
                yield position, _DerivedRecord(problem=record)
            elif (fields := record.fields()).get("warc-type", "").lower() == "response":
                yield from (
                    (position, derived)
                    for derived in _derive_records(record, fields, max_bytes)
                )


def _derive_records(
    record: Message, fields: dict[str, str], max_bytes: int
) -> Iterator[_DerivedRecord]:
    response = read_response(record.body)
    block, payload, page, problems = _inspect_record(record, response, max_bytes)
    base_record = _DerivedRecord(
        refers_to=fields.get("warc-record-id")
        or _make_record_id(repr(record.headers), block.digest),
        target_uri=fields.get("warc-target-uri"),
        date=fields.get("warc-date"),
        source_block_digest=block.digest,
        source_payload_digest=payload.digest,
        problem="; ".join(problems) or None,
    )
    metadata = {
        "warc": {"version": record.first_line, "headers": record.headers},
        "http": response
        and {"status": response.first_line, "headers": response.headers},
        "block": block._asdict(),
        "payload": payload._asdict(),
        "page": page and {"title": page.title, "links": page.links},
    }
    extra_headers = []
    if page:
        text = page.text.encode(errors="replace")
        yield (
            conversion := _build_record(
                base_record, "conversion", "text/plain; charset=utf-8", text, []
            )
        )
        extra_headers.append(("WARC-Concurrent-To", conversion.record_id))
    yield _build_record(
        base_record,
        "metadata",
        "application/json",
        json.dumps(metadata).encode(),
        extra_headers,
    )


def _inspect_record(
    record: Message, response: Message | None, max_bytes: int
) -> tuple[_ContentPart, _ContentPart, ParsedPage | None, list[str]]:
    """Validate a record and return its block and payload details, parsed page and any problems."""
    fields = record.fields()
    block_digest = fields.get("warc-block-digest")
    payload_digest = fields.get("warc-payload-digest")
    if record.unread:
        length, actual_digest = record.unread
        block = _ContentPart(
            length, block_digest or actual_digest, block_digest == actual_digest or None
        )
        return (
            block,
            _ContentPart(None, payload_digest, None),
            None,
            ["record too large"],
        )

    content_headers, raw_body = (
        (response.fields(), response.body) if response else (fields, record.body)
    )
    if "chunked" in content_headers.get("transfer-encoding", "").lower():
        content, is_truncated = decode_chunked(raw_body)
    else:
        content = raw_body
        is_truncated = 0 < len(raw_body) < (get_content_length(content_headers) or 0)
    # Crawlers disagree on whether the chunk framing is part of the payload.
    verified = matches_digest(payload_digest, content) or matches_digest(
        payload_digest, raw_body
    )
    payload = _ContentPart(len(content), payload_digest or digest(content), verified)
    verified = matches_digest(block_digest, record.body)
    block = _ContentPart(
        len(record.body), block_digest or digest(record.body), verified
    )
    checks = {
        "wrong block digest": block.verified is False,
        "wrong payload digest": payload.verified is False,
        "body cut off": is_truncated or "warc-truncated" in fields,
    }
    problems = [problem for problem, failed in checks.items() if failed]
    try:
        return (
            block,
            payload,
            _parse_html_page(content, content_headers, max_bytes),
            problems,
        )
    except ValueError as error:
        return block, payload, None, [*problems, str(error)]


def _parse_html_page(
    payload: bytes, fields: dict[str, str], max_bytes: int
) -> ParsedPage | None:
    content_type = fields.get("content-type", "")
    content_encoding = fields.get("content-encoding", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain", ""):
        return None
    text = decode_text(
        decompress_body(payload, content_encoding.lower(), max_bytes), content_type
    )
    if media_type == "text/plain":
        return ParsedPage(text, None, [])
    return parse_html(text) if media_type or text.lstrip().startswith("<") else None


def _build_record(
    base_record: _DerivedRecord,
    record_type: str,
    content_type: str,
    block: bytes,
    extra_headers: Headers,
) -> _DerivedRecord:
    record_id = _make_record_id(base_record.refers_to, record_type)
    block_digest = digest(block)
    headers = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", base_record.date),
        ("WARC-Target-URI", base_record.target_uri),
        ("WARC-Refers-To", base_record.refers_to),
        *extra_headers,
        ("WARC-Source-Block-Digest", base_record.source_block_digest),
        ("WARC-Source-Payload-Digest", base_record.source_payload_digest),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", content_type),
    ]
    return base_record._replace(
        record_type=record_type,
        record_id=record_id,
        block_digest=block_digest,
        record=write_record(headers, block),
    )


def _make_record_id(*parts: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"
