"""Encode WARC 1.1 records as gzip members, and read the records that start in a byte range."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"

_GZIP_WBITS = 31
_READ_BYTES = 1 << 13
_SCAN_BYTES = 1 << 16
# Maximum size of a DEFLATE stored block, which holds payload bytes verbatim.
_STORED_BLOCK_BYTES = 65_535
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_UNSAFE_FIELD_PATTERN = re.compile(r"[\x00-\x1f\x7f]|^ | $")


class CorruptArchiveError(ValueError):
    """Raised when an archive contains bytes that are not a valid record."""


class WarcRecord(NamedTuple):
    """A record's gzip member offsets, header fields by lowercase name, and content block."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def encode_record(fields: Mapping[str, str | None], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, omitting null fields and percent-encoding control characters."""
    lines = [
        f"{name}: {_UNSAFE_FIELD_PATTERN.sub(lambda match: quote(match[0]), value)}"
        for name, value in fields.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        b"".join([header, BLANK_LINE, block, BLANK_LINE]), level, mtime=0
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields that follow the first line of a WARC or HTTP header."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


class WarcReader:
    """Reader for a seekable file of ``size`` bytes with one record per gzip member."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._size = file, size

    def records(self, start: int, stop: int) -> Iterator[WarcRecord]:
        """Yield every record that starts in the range, reading past ``stop`` if needed.

        Across ranges that cover the file, either every record is yielded exactly once or a range
        raises ``CorruptArchiveError``: each range validates that the next record will be accepted.
        """
        offset = self._first_member(start, stop) if start else 0
        if offset is None:
            return
        while offset < min(stop, self._size):
            end, record = self._member(offset)
            if record:
                yield record
            offset = end
        self._follow_members(offset)

    def _first_member(self, start: int, stop: int) -> int | None:
        for window_start in range(start, stop, _SCAN_BYTES):
            self._file.seek(window_start)
            window = self._file.read(
                min(_SCAN_BYTES, stop - window_start) + len(GZIP_MAGIC) - 1
            )
            for candidate in re.finditer(re.escape(GZIP_MAGIC), window):
                try:
                    self._follow_members(window_start + candidate.start())
                except CorruptArchiveError:
                    continue
                return window_start + candidate.start()
        return None

    def _follow_members(self, offset: int) -> None:
        """Raise unless valid members extend from ``offset`` past one stored block, or to EOF.

        A payload that is itself an archive can appear verbatim in the compressed stream, but only
        for one stored block at a time. Its members are valid, but their chain breaks in that span.
        """
        lookahead_end = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            offset, _ = self._member(offset)

    def _member(self, offset: int) -> tuple[int, WarcRecord | None]:
        """Return the member's end offset and its record, which is None for empty padding."""
        self._file.seek(offset)
        decompressor, content, end = (
            zlib.decompressobj(_GZIP_WBITS),
            bytearray(),
            offset,
        )
        while not decompressor.eof:
            compressed = self._file.read(_READ_BYTES)
            if not compressed:
                raise CorruptArchiveError(f"the member at byte {offset} is cut off")
            try:
                content += decompressor.decompress(compressed)
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"no valid gzip member at byte {offset}"
                ) from error
            if not any(
                version.startswith(content[: len(version)]) for version in _VERSIONS
            ):
                raise CorruptArchiveError(
                    f"the member at byte {offset} is no WARC record"
                )
            end += len(compressed) - len(decompressor.unused_data)
        if not content:
            return end, None
        header, _, rest = bytes(content).partition(BLANK_LINE)
        fields = parse_fields(header)
        block = rest.removesuffix(BLANK_LINE)
        if len(block) == len(rest) or fields.get("content-length") != str(len(block)):
            raise CorruptArchiveError(
                f"the record at byte {offset} does not have its stated length"
            )
        return end, WarcRecord(offset, end, fields, block)
