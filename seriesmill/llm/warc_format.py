"""Read and write WARC records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CONTINUED_LINE = re.compile(r"\r\n[ \t]+")
# Archives store HTTP headers verbatim, and some servers end header lines with LF instead of CRLF.
_HTTP_HEADER_END = re.compile(rb"\n\r?\n|\Z")
_READ_BYTES, _INFLATE_BYTES = 16 << 10, 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated, malformed or fails digest verification."""


class Record(NamedTuple):
    """A verified record: byte offset, header fields keyed by lowercase name, and payload."""

    offset: int
    fields: dict[str, str]
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range ``[offset, end)`` with no valid record; ``fault`` is its first error."""

    offset: int
    end: int
    fault: str


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(digest: str) -> tuple[str, bytes]:
    """Parse a labelled base32 or hex digest into its algorithm name and raw bytes."""
    label, _, value = digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if len(value) == 2 * hashlib.new(algorithm).digest_size and not value.endswith("="):
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def build_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding block digest and length; skip None fields."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS)


class _GzipMemberReader:
    """Decompresses the gzip members of a stream sequentially, in bounded chunks."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unused = b""
        self._read = 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def offset(self) -> int:
        return self._read - len(self._unused)

    def has_input(self) -> bool:
        if not self._unused:
            self._unused = self._stream.read(_READ_BYTES)
            self._read += len(self._unused)
        return bool(self._unused)

    def next_member(self) -> Iterator[bytes]:
        self._inflater = inflater = zlib.decompressobj(_GZIP_WBITS)
        while not inflater.eof:
            if not self.has_input():
                raise ValueError("the file ends inside the record")
            chunk = inflater.decompress(self._unused, _INFLATE_BYTES)
            self._unused = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            yield chunk

    def skip_member(self, start: int) -> None:
        """Skip the member at ``start`` and advance to the next possible gzip header."""
        if self._inflater.eof:
            return
        self._stream.seek(start + 1)
        self._unused, self._read = b"", start + 1
        while chunk := self._stream.read(_READ_BYTES):
            self._unused = self._unused[1 - len(_GZIP_MAGIC) :] + chunk
            self._read += len(chunk)
            if (magic_index := self._unused.find(_GZIP_MAGIC)) >= 0:
                self._unused = self._unused[magic_index:]
                return
        self._unused = b""


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a member's header fields and block, failing early if it exceeds Content-Length."""
    content = bytearray()
    for chunk in chunks:
        content += chunk
        if not b"WARC/".startswith(content[:5]):
            raise ValueError("it does not start with a WARC version")
        if _BLANK_LINE in content:
            break
    header, _, content = content.partition(_BLANK_LINE)
    lines = _CONTINUED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("it has no Content-Length")
    length = int(fields["content-length"])
    for chunk in chunks:
        content += chunk
        if len(content) > length + len(_BLANK_LINE):
            break
    if content[length:] != _BLANK_LINE:
        raise ValueError("its gzip member does not end where Content-Length says")
    return fields, bytes(memoryview(content)[:length])


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    if name in fields:
        algorithm, expected = parse_digest(fields[name])
        if hashlib.new(algorithm, content).digest() != expected:
            raise ValueError(f"it does not match its {name}")


def _next_record(reader: _GzipMemberReader) -> Record:
    offset = reader.offset
    fields, block = _parse_member(reader.next_member())
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block[_HTTP_HEADER_END.search(block).end() :] if is_http else block
    _verify_digest(fields, "warc-block-digest", block)
    if fields.get("warc-type") == "revisit":
        # A revisit's digest refers to another record's payload, so only validate its format.
        parse_digest(fields.get("warc-payload-digest", "sha1:"))
    else:
        _verify_digest(fields, "warc-payload-digest", payload)
    return Record(offset, fields, payload)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream records in order, one at a time; raise ``CorruptArchiveError`` on corruption."""
    reader = _GzipMemberReader(stream)
    while reader.has_input():
        offset = reader.offset
        try:
            yield _next_record(reader)
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(f"record at byte {offset}: {error}") from error


def salvage_records(stream: BinaryIO) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt byte ranges of a seekable stream, in order."""
    reader = _GzipMemberReader(stream)
    corrupt_range = None
    while reader.has_input():
        offset = reader.offset
        try:
            record = _next_record(reader)
        except (ValueError, zlib.error) as error:
            reader.skip_member(offset)
            corrupt_range = (
                corrupt_range or CorruptRange(offset, offset, str(error))
            )._replace(end=reader.offset)
            continue
        if corrupt_range:
            yield corrupt_range
        corrupt_range = None
        yield record
    if corrupt_range:
        yield corrupt_range
