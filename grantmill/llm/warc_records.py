"""Serialize WARC records (ISO 28500) and recover the intact records from a corrupt archive."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RESYNC_MARKER = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_RESYNC_MARKER_BYTES = 11
_BLANK_LINE = b"\r\n\r\n"
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_FIRST_READ, _LARGEST_READ = 1 << 12, 1 << 20
# Bytes of a gzip member buffered behind the read position. Seeking back further restarts decompression.
_LOOK_BACK = 32 << 20
# A gzipped archive may have been gzipped again by mistake. Anything nested deeper than this is quarantined.
_MAX_NESTING = 3
# A field value may end like a version line. A header with more matches than this is a series of truncated headers.
_MAX_VERSION_LINES = 32
_DIGEST_LABELS = ("md5:", "sha1:", "sha256:", "sha512:")


class Record(NamedTuple):
    """An intact record: its byte range (or its gzip member's), header fields keyed by lowercase name, and block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers, if any. Content and transfer encodings are not decoded."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range with no intact record, and the reason validation failed at its start."""

    offset: int
    length: int
    reason: str


class _ParseResult(NamedTuple):
    """The entries parsed at an offset and, on failure, the reason and the bytes to skip before resyncing."""

    entries: Iterable[Record | Gap]
    failure: str | None = None
    searched: int = 1


class _InvalidRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


def digest_label(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, `sha1:<base32>`."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record with its block length and digest, omitting null fields and percent-encoding line breaks."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest_label(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    header = "\r\n".join(
        [
            "WARC/1.1",
            *[line.replace("\r", "%0D").replace("\n", "%0A") for line in lines],
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


class _GzipMemberReader:
    """File-like reader for the decompressible part of a gzip member. Only a sliding window is held in memory.

    `length` is the member's compressed size, and `failure` is the reason it is invalid, if any.
    """

    def __init__(self, archive: _Source, offset: int):
        self._archive = archive
        self._offset = offset
        self._bytewise_from = archive.size()
        self.length, self.failure = 0, None
        self._measure()
        if self._bytewise_from < archive.size():
            # A chunk that fails to decompress produces no output, so retry it byte by byte.
            self._measure()

    def size(self) -> int:
        return self._size

    def read_at(self, count: int, offset: int) -> bytes:
        if offset < self._start:
            self._rewind()
        while self._start + len(self._window) < min(offset + count, self._size):
            self._slide(next(self._pieces), offset)
        return bytes(self._window[offset - self._start : offset - self._start + count])

    def _measure(self) -> None:
        self._rewind()
        self._size = 0
        for piece in self._pieces:
            self._size += len(piece)
            self._slide(piece, self._size)

    def _rewind(self) -> None:
        self._pieces, self._window, self._start = self._inflate(), bytearray(), 0

    def _slide(self, piece: bytes, read_offset: int) -> None:
        self._window += piece
        if (
            excess := min(read_offset - _LOOK_BACK - self._start, len(self._window))
        ) > 0:
            del self._window[:excess]
            self._start += excess

    def _inflate(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        end = self._offset
        while not decompressor.eof:
            if not (
                chunk := self._archive.read_at(
                    _FIRST_READ if end < self._bytewise_from else 1, end
                )
            ):
                self.failure = "truncated member"
                return
            try:
                yield decompressor.decompress(chunk)
            except zlib.error:
                self.failure, self._bytewise_from = "corrupt member", min(
                    end, self._bytewise_from
                )
                return
            end += len(chunk)
        self.length = end - len(decompressor.unused_data) - self._offset


_Source = pa.NativeFile | _GzipMemberReader


def recover_records(archive: _Source, depth: int = 0) -> Iterator[Record | Gap]:
    """Yield the intact records of a plain or gzipped archive and the gaps between them, in order.

    After a validation failure, reading resumes at the next gzip member or version line that passes all checks. Only
    one record and a fixed-size window are held in memory, even if the whole archive is a single member.

    A corrupt member is reported as a gap. Its records are still recovered if they match their block digest and are
    followed by another record; they are yielded before the gap, with its offset and a length of 0. `depth` is the
    number of gzip members enclosing `archive`.
    """
    offset = 0
    size = archive.size()
    gap = None
    recovered = set()
    while offset < size:
        is_member = archive.read_at(len(_GZIP_MAGIC), offset) == _GZIP_MAGIC
        result = (
            _try_read_gzip_member(archive, offset, depth + 1)
            if is_member
            else _try_read_plain_record(archive, offset, recovered)
        )
        entries, failure, skip_bytes = result
        for entry in entries:
            if gap:
                yield gap._replace(length=offset - gap.offset)
                gap, recovered = None, set()
            if failure:
                recovered.add(_record_fingerprint(entry))
            yield entry
        if failure:
            gap = gap or Gap(offset, 0, failure)
            offset = _find_resync_offset(archive, offset + skip_bytes)
        else:
            offset += entry.length
    if gap:
        yield gap._replace(length=size - gap.offset)


def _find_resync_offset(archive: _Source, offset: int) -> int:
    while chunk := archive.read_at(
        _FIRST_READ + _MAX_RESYNC_MARKER_BYTES, min(offset, archive.size())
    ):
        if match := _RESYNC_MARKER.search(chunk):
            return offset + match.start()
        offset += _FIRST_READ
    return archive.size()


def _try_read_gzip_member(archive: _Source, offset: int, depth: int) -> _ParseResult:
    """Return a gzip member's entries, each tagged with the member's offset, and the failure reason, if any."""
    if depth > _MAX_NESTING:
        return _ParseResult([], "nested too deeply")
    member = _GzipMemberReader(archive, offset)
    if member.failure:
        trusted = (
            entry
            for entry in recover_records(member, depth)
            if _is_trusted(member, entry)
        )
        return _ParseResult(
            (record._replace(offset=offset, length=0) for record in trusted),
            member.failure,
        )
    entries = (
        entry._replace(offset=offset, length=member.length)
        for entry in recover_records(member, depth)
    )
    # Gaps are never consecutive, so a member with any record has one among its first two entries.
    first_entries = list(islice(entries, 2))
    if not any(isinstance(entry, Record) for entry in first_entries):
        return _ParseResult(
            [],
            first_entries[0].reason if first_entries else "empty member",
            member.length,
        )
    return _ParseResult(chain(first_entries, entries))


def _is_trusted(corrupt_member: _GzipMemberReader, entry: Record | Gap) -> bool:
    """Check that a record can be trusted without the gzip checksum: it has a digest and a version line follows it."""
    if isinstance(entry, Gap) or not entry.fields.get(
        "warc-block-digest", ""
    ).lower().startswith(_DIGEST_LABELS):
        return False
    return bool(
        _VERSION_LINE.match(
            corrupt_member.read_at(
                _MAX_RESYNC_MARKER_BYTES, entry.offset + entry.length
            )
        )
    )


def _try_read_plain_record(
    archive: _Source, offset: int, recovered: set[int]
) -> _ParseResult:
    """Return the record at an offset, or the failure reason.

    Already recovered records are rejected, since resyncing finds them again if gzip stored them uncompressed.
    """
    try:
        record = _read_record_at(archive, offset)
    except _InvalidRecordError as error:
        return _ParseResult([], str(error))
    return (
        _ParseResult([], "already rescued")
        if recovered and _record_fingerprint(record) in recovered
        else _ParseResult([record])
    )


def _record_fingerprint(record: Record) -> int:
    return hash(tuple(record.fields.items()))


def _read_record_at(archive: _Source, offset: int) -> Record:
    buffer = archive.read_at(_FIRST_READ, offset)
    if not (version := _VERSION_LINE.match(buffer)):
        raise _InvalidRecordError("no version line")
    while _BLANK_LINE not in buffer:
        exceeds_limit = (
            len(buffer) > 16 * _LARGEST_READ
            or len(_VERSION_LINE.findall(buffer)) > _MAX_VERSION_LINES
        )
        if exceeds_limit or offset + len(buffer) == archive.size():
            raise _InvalidRecordError("unfinished header")
        buffer = archive.read_at(4 * len(buffer), offset)
    header = buffer[: buffer.index(_BLANK_LINE)]
    # A second version line means this header was truncated and another record follows.
    if (
        _VERSION_LINE.search(header, version.end())
        and header.lower().count(b"\r\nwarc-type:") != 1
    ):
        raise _InvalidRecordError("unfinished header")
    fields = {}
    for line in _HEADER_CONTINUATION.sub(
        " ", header[version.end() :].decode(errors="replace")
    ).split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise _InvalidRecordError("malformed header")
        fields[name.lower()] = value.strip(" \t")
    if not _MANDATORY_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _InvalidRecordError("missing field")
    block_start = offset + len(header) + len(_BLANK_LINE)
    block_length = int(fields["content-length"])
    end = block_start + block_length + len(_BLANK_LINE)
    if (
        end > archive.size()
        or archive.read_at(len(_BLANK_LINE), block_start + block_length) != _BLANK_LINE
    ):
        raise _InvalidRecordError("wrong length")
    block = archive.read_at(block_length, block_start)
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _InvalidRecordError("wrong digest")
    return Record(offset, end - offset, fields, block)


def _matches_digest(content: bytes, label: str) -> bool:
    """Verify content against a base16 or base32 digest. A missing digest or unknown algorithm always passes."""
    if not label.lower().startswith(_DIGEST_LABELS):
        return True
    algorithm, _, expected = label.lower().partition(":")
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
