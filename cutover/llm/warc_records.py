"""Read and write individual WARC (ISO 28500) records and parse the HTTP responses they contain."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

from cutover.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

RECORD_END = b"\r\n\r\n"
# Default size limit for a block or decompressed body; larger ones could exhaust worker memory.
MAX_BYTES = 256 * 2**20

Headers = Sequence[tuple[str, str]]

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_VERSION_PREFIX = b"WARC/"
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 2**16
# Large enough to cover a gzip member's header, Huffman tables and the start of its content.
_PROBE_BYTES = 2**12
# HTTP content encodings decompressed with Arrow, mapped to their Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}


class OversizedBlock(NamedTuple):
    """The length and ``digest`` of a block that was too large to keep in memory."""

    length: int
    digest: str


class Message(NamedTuple):
    """A WARC record or HTTP response, made up of a start line, ordered headers and a body.

    If ``unread`` is set, the block was oversized and ``body`` holds only a prefix of it.
    """

    first_line: str
    headers: Headers
    body: bytes
    unread: OversizedBlock | None = None

    def fields(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def read_records(
    archive: io.BufferedIOBase, max_bytes: int = MAX_BYTES
) -> Iterator[Message | str]:
    """Yield the records of a plain or gzipped archive, or error messages in place of corrupt data.

    Only one record is in memory at a time; blocks over ``max_bytes`` are hashed while streaming.
    Reading resumes at the first version line after a corrupt record's header, or at the next
    member after a corrupt gzip member. File system errors are propagated.
    """
    magic = archive.read(len(_GZIP_MAGIC.pattern))
    archive.seek(0)
    if not magic:
        yield "empty archive"
    while True:
        reader = _ArchiveReader(archive, is_gzipped=bool(_GZIP_MAGIC.match(magic)))
        with suppress(EOFError, zlib.error):
            yield from _iter_records(reader, max_bytes)
            return
        yield "broken gzip stream"
        if not _seek_member(archive, reader.member_start + 1):
            return


def write_record(headers: Headers, block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers with empty values."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers if value)
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def read_response(block: bytes) -> Message | None:
    """Parse a block as an HTTP response without decoding its body; return None if it is not one."""
    if not block.startswith(b"HTTP/"):
        return None
    head, *body = _BLANK_LINE.split(block, maxsplit=1)
    status_line, _, raw_headers = head.partition(b"\n")
    return Message(
        _decode_header(status_line).strip(), _parse_headers(raw_headers), b"".join(body)
    )


def decode_chunked(body: bytes) -> tuple[bytes, bool]:
    """Decode chunked transfer encoding, returning the body and whether it was truncated.

    An unchunked body is returned as is, since some crawlers strip the framing but keep the header.
    """
    chunks, offset = [], 0
    while (match := _CHUNK_SIZE.match(body, offset)) and (size := int(match[1], 16)):
        offset = min(match.end() + size, len(body))
        chunks.append(body[match.end() : offset])
    return (b"".join(chunks), not match) if chunks or match else (body, False)


def get_content_length(fields: dict[str, str]) -> int | None:
    """The ``Content-Length`` among ``Message.fields``, if it is a valid one."""
    length = fields.get("content-length", "")
    return int(length) if length.isdecimal() and len(length) < 20 else None


def decompress_body(body: bytes, encoding: str, max_bytes: int = MAX_BYTES) -> bytes:
    """Decompress an HTTP body; raise ``ValueError`` if it cannot be fully decompressed."""
    if encoding in ("", "identity") or not body:
        return body
    if encoding in _ARROW_CODECS:
        content = _decompress_with_arrow(body, _ARROW_CODECS[encoding], max_bytes)
    elif encoding in ("gzip", "x-gzip", "deflate"):
        content = _decompress_with_zlib(body, max_bytes)
    else:
        raise ValueError(f"unsupported content coding {encoding}")
    if content is None:
        raise ValueError(f"broken {encoding} body")
    if len(content) > max_bytes:
        raise ValueError("body too large when unpacked")
    return content


def decode_text(content: bytes, content_type: str) -> str:
    """Decode using the BOM, header charset or meta charset, in that order, defaulting to UTF-8."""
    if content.startswith((b"\xff\xfe", b"\xfe\xff")):
        return content.decode("utf-16", "replace")
    if not content.startswith(b"\xef\xbb\xbf"):
        for charset_source in (content_type.encode(), content[:1024]):
            if match := _CHARSET.search(charset_source):
                try:
                    return content.decode(match[1].decode(), "replace")
                except (LookupError, ValueError):
                    continue
    return content.decode("utf-8-sig", "replace")


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: a Base32 SHA-1 hash prefixed with ``sha1:``."""
    return _format_sha1_digest(hashlib.sha1(data).digest())


def matches_digest(expected: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a labelled Base32 or hex digest; None if the algorithm is unknown."""
    label, _, value = (expected or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.lower() == actual.hex() or (
        value.upper().rstrip("=") == base64.b32encode(actual).decode().rstrip("=")
    )


class _ArchiveReader:
    """Buffered reader for a plain or multi-member gzip file, starting at its current position.

    ``n_record_members`` counts the gzip members read so far that began with a version line.
    """

    def __init__(self, archive: io.BufferedIOBase, is_gzipped: bool):
        self.member_start = archive.tell()
        self.n_record_members = 0
        self._archive = archive
        self._is_gzipped = is_gzipped
        self._buffer = b""
        self._at = 0
        self._packed = b""
        self._member = None

    def read_some(self, limit: int, to_line_end: bool = False) -> bytes:
        """Read up to ``limit`` bytes without crossing a member boundary; empty only at EOF."""
        if self._at == len(self._buffer):
            chunk = (
                self._unpack() if self._is_gzipped else self._archive.read(_READ_BYTES)
            )
            self._buffer, self._at = chunk, 0
        start = self._at
        end = min(self._at + limit, len(self._buffer))
        self._at = (to_line_end and self._buffer.find(b"\n", start, end) + 1) or end
        return self._buffer[start : self._at]

    def read_line(self, limit: int) -> bytes:
        """Read up to ``limit`` bytes, stopping after the next newline."""
        line = bytearray()
        while len(line) < limit and not line.endswith(b"\n"):
            if not (chunk := self.read_some(limit - len(line), to_line_end=True)):
                break
            line += chunk
        return bytes(line)

    def mark(self) -> Callable[[], None]:
        """Return a callback that rewinds the reader to its current position."""
        position = self._archive.tell()
        state = {**vars(self), "_member": self._member and self._member.copy()}

        def rewind() -> None:
            self._archive.seek(position)
            vars(self).update(state)

        return rewind

    def _unpack(self) -> bytes:
        content, previous_start = b"", self.member_start
        while not content and (self._member or self._begin_member()):
            compressed = self._packed or self._archive.read(_READ_BYTES)
            content = self._member.decompress(compressed, _READ_BYTES)
            self._packed = self._member.unconsumed_tail
            if self._member.eof:
                self._packed, self._member = self._member.unused_data, None
            elif not (compressed or content):
                raise EOFError
        self.n_record_members += (
            self.member_start != previous_start and content.startswith(_VERSION_PREFIX)
        )
        return content

    def _begin_member(self) -> bool:
        """Skip any zero padding and start the next gzip member; return False at EOF."""
        while not (compressed := self._packed.lstrip(b"\0")):
            self._packed = self._archive.read(_READ_BYTES)
            if not self._packed:
                return False
        self.member_start = self._archive.tell() - len(compressed)
        self._packed, self._member = compressed, zlib.decompressobj(_GZIP_WBITS)
        return True


def _seek_member(archive: io.BufferedIOBase, offset: int) -> bool:
    """Seek to the first gzip member from ``offset`` that starts a record; return False if none."""
    archive.seek(offset)
    while window := archive.read(_READ_BYTES + _PROBE_BYTES):
        for match in _GZIP_MAGIC.finditer(window):
            probe = window[match.start() : match.start() + _PROBE_BYTES]
            with suppress(zlib.error):
                if (
                    zlib.decompressobj(_GZIP_WBITS).decompress(
                        probe, len(_VERSION_PREFIX)
                    )
                    == _VERSION_PREFIX
                ):
                    archive.seek(offset + match.start())
                    return True
        offset = archive.seek(offset + min(len(window), _READ_BYTES))
    return False


def _iter_records(reader: _ArchiveReader, max_bytes: int) -> Iterator[Message | str]:
    is_resyncing = False
    while line := reader.read_line(_READ_BYTES):
        if line.startswith(_VERSION_PREFIX):
            record = _read_record(line, reader, max_bytes)
            is_resyncing = isinstance(record, str)
            yield record
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield "bytes outside any record"


def _decompress_with_zlib(body: bytes, max_bytes: int) -> bytes | None:
    for window_bits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            stream = zlib.decompressobj(window_bits)
            content = stream.decompress(body, max_bytes + 1)
            return content if stream.eof or len(content) > max_bytes else None
    return None


def _decompress_with_arrow(body: bytes, codec: str, max_bytes: int) -> bytes | None:
    content = bytearray()
    with suppress(OSError), pa.CompressedInputStream(
        pa.BufferReader(body), codec
    ) as stream:
        while len(content) <= max_bytes and (chunk := stream.read(_READ_BYTES)):
            content += chunk
        return bytes(content)
    return None


def _read_record(
    version_line: bytes, reader: _ArchiveReader, max_bytes: int
) -> Message | str:
    lines = []
    while (line := reader.read_line(MAX_BYTES)).strip(b"\r\n"):
        lines.append(line)
    header = Message(
        _decode_header(version_line).strip(), _parse_headers(b"".join(lines)), b""
    )
    if (length := get_content_length(header.fields())) is None:
        return "record without a valid Content-Length"
    rewind, record = reader.mark(), "record cut off"
    with suppress(EOFError, zlib.error):
        record = _read_block(header, length, reader, max_bytes)
    if isinstance(record, str):
        rewind()
    return record


def _read_block(
    header: Message, length: int, reader: _ArchiveReader, max_bytes: int
) -> Message | str:
    """Read a block, checking that it is terminated and does not overrun into another record."""
    chunks = []
    sha1 = hashlib.sha1()
    remaining = length
    n_members = reader.n_record_members
    while remaining and reader.n_record_members == n_members:
        if not (chunk := reader.read_some(remaining)):
            return "record cut off"
        if length <= max_bytes or length - remaining < _READ_BYTES:
            chunks.append(chunk)
        if length > max_bytes:
            sha1.update(chunk)
        remaining -= len(chunk)
    if reader.n_record_members != n_members or not _is_terminated(reader):
        return "wrong Content-Length"
    oversized = (
        OversizedBlock(length, _format_sha1_digest(sha1.digest()))
        if length > max_bytes
        else None
    )
    return header._replace(body=b"".join(chunks), unread=oversized)


def _is_terminated(reader: _ArchiveReader) -> bool:
    """Check for a record terminator, allowing for writers that emit one newline, or none at EOF."""
    if reader.read_line(2) not in (b"\r\n", b"\n", b""):
        return False
    rewind = reader.mark()
    lookahead = reader.read_line(len(_VERSION_PREFIX))
    rewind()
    return lookahead in (b"\r\n", b"\n", b"", _VERSION_PREFIX)


def _format_sha1_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _parse_headers(raw_headers: bytes) -> Headers:
    fields = (
        line.partition(":")
        for line in _HEADER_FOLD.sub(" ", _decode_header(raw_headers)).split("\n")
    )
    return [(name.strip(), value.strip()) for name, colon, value in fields if colon]


def _decode_header(header: bytes) -> str:
    try:
        return header.decode()
    except UnicodeDecodeError:
        return header.decode("latin-1")
