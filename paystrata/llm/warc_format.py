"""Serialize and parse Zstandard WARC files (ISO 28500 and the IIPC Zstandard compression format).

A file may begin with a skippable frame containing the compression dictionary. Each record is a
separate Zstandard frame, so records decode independently and a corrupt one can be skipped.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for Zstandard data frames, skippable frames and the skippable dictionary frame.
_DATA_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1

_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELD = re.compile(rb"([!#-'*+\-.0-9A-Z^-z|~]+):(.*)", re.DOTALL)
_FOLD = re.compile(rb"\r\n[ \t]+")
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when data does not conform to the Zstandard WARC format."""


class Record(NamedTuple):
    """A parsed WARC record, or the ``error`` encountered at ``offset`` in the file."""

    offset: int
    headers: dict[str, str] | None = None  # keyed by lowercase field name
    payload: bytes | None = None  # content block, excluding any HTTP header
    error: str | None = None


def serialize_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize headers and a content block as an uncompressed WARC record."""
    fields = [f"{name}: {value}" for name, value in headers.items()]
    header_text = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the frame that stores the compression dictionary at the start of a file."""
    compressed = zstandard.compress(dictionary.as_bytes())
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def skippable_frame_header(n_bytes: int) -> bytes:
    """Build a frame header that tells readers to skip the next ``n_bytes`` bytes."""
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGICS[0], n_bytes)


def read_records(source: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Decode a file frame by frame.

    A corrupt record yields an error record and reading continues. If frame boundaries can no
    longer be determined, a final error record is yielded and reading stops.
    """
    stream = _Stream(source)
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while (magic := stream.next_magic()) is not None:
            if magic == _DICTIONARY_FRAME_MAGIC:
                if offset:
                    raise CorruptArchiveError(
                        "a dictionary frame that is not the first"
                    )
                decompressor = _load_dictionary_decompressor(stream, max_record_bytes)
            elif magic in _SKIPPABLE_FRAME_MAGICS:
                stream.skip(stream.number(4))
            elif magic == _DATA_FRAME_MAGIC:
                frame = list(_frame_parts(stream, max_record_bytes))
                try:
                    yield Record(
                        offset,
                        *_parse_record(
                            _decompress_frame(frame, decompressor, max_record_bytes)
                        ),
                    )
                except CorruptArchiveError as error:
                    yield Record(offset, error=str(error))
            else:
                raise CorruptArchiveError("not a Zstandard frame")
            offset = stream.offset
    except CorruptArchiveError as error:
        yield Record(offset, error=str(error))


class _Stream:
    def __init__(self, source: BinaryIO):
        self._source = source
        self.offset = 0

    def next_magic(self) -> int | None:
        first_byte = self._source.read(1)
        self.offset += len(first_byte)
        return first_byte[0] + (self.number(3) << 8) if first_byte else None

    def take(self, n_bytes: int) -> bytes:
        data = self._source.read(n_bytes)
        if len(data) < n_bytes:
            raise CorruptArchiveError("the file ends inside a frame")
        self.offset += n_bytes
        return data

    def number(self, n_bytes: int) -> int:
        return int.from_bytes(self.take(n_bytes), "little")

    def skip(self, n_bytes: int) -> None:
        while n_bytes:
            n_bytes -= len(self.take(min(n_bytes, zstandard.BLOCKSIZE_MAX)))


def _load_dictionary_decompressor(
    stream: _Stream, max_bytes: int
) -> zstandard.ZstdDecompressor:
    size = stream.number(4)
    if size > max_bytes:
        raise CorruptArchiveError(f"a dictionary of over {max_bytes} bytes")
    content = stream.take(size)
    if content.startswith(zstandard.FRAME_HEADER):
        chunks = [content[start : start + 256] for start in range(0, size, 256)]
        content = _decompress_frame(chunks, zstandard.ZstdDecompressor(), max_bytes)
    try:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_FULLDICT
        )
        return zstandard.ZstdDecompressor(dictionary)
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(f"unusable dictionary: {error}") from error


def _frame_parts(stream: _Stream, max_bytes: int) -> Iterator[bytes]:
    """Yield a frame's header, blocks and checksum after its magic number is read (RFC 8878)."""
    start, flags = stream.offset, stream.number(1)
    is_single_segment = flags >> 5 & 1
    n_bytes = (
        1
        - is_single_segment
        + (0, 1, 2, 4)[flags & 3]
        + (is_single_segment, 2, 4, 8)[flags >> 6]
    )
    yield zstandard.FRAME_HEADER + bytes([flags]) + stream.take(n_bytes)
    is_last = False
    while not is_last:
        if stream.offset - start > max_bytes + zstandard.BLOCKSIZE_MAX:
            raise CorruptArchiveError(f"a record of over {max_bytes} bytes")
        header = stream.number(3)
        is_last = header & 1
        block_type = header >> 1 & 3
        size = header >> 3
        yield header.to_bytes(3, "little") + stream.take(
            1 if block_type == _RUN_LENGTH_BLOCK else size
        )
    if flags & 4:
        yield stream.take(4)


def _decompress_frame(
    parts: list[bytes], decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    """Decompress a frame incrementally, so the output cannot grow far beyond ``max_bytes``."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    try:
        for part in parts:
            content += decoder.decompress(part)
            if len(content) > max_bytes:
                raise CorruptArchiveError(f"a record of over {max_bytes} bytes")
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(str(error)) from error
    if not decoder.eof:
        raise CorruptArchiveError("an unfinished frame")
    return bytes(content)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    raw_header, separator, body = record.partition(_BLANK_LINE)
    version, *lines = _FOLD.sub(b" ", raw_header).split(b"\r\n")
    if version not in _VERSIONS or not separator:
        raise CorruptArchiveError("no WARC header")
    headers = {}
    for line in lines:
        if not (field := _FIELD.fullmatch(line)):
            raise CorruptArchiveError("a header line that is no field")
        name = field[1].decode().lower()
        value = field[2].strip(b" \t").decode(errors="replace")
        if name in headers and name in _MANDATORY_FIELDS:
            raise CorruptArchiveError(f"repeated field {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in _MANDATORY_FIELDS:
        if not headers.get(name):
            raise CorruptArchiveError(f"missing field {name}")

    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or headers["content-length"].lstrip("0") != str(
        len(block) or ""
    ):
        raise CorruptArchiveError("the frame does not end where Content-Length says")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and "warc-segment-number" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _verify_digest(headers: dict[str, str], field: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected == digest.hex():
            return
        if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
            "="
        ):
            raise CorruptArchiveError(f"the content does not match {field}")
