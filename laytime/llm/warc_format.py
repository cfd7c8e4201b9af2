"""WARC 1.1 record serialization and the Zstandard framing of ``.warc.zst`` files.

A file begins with a skippable frame that holds its compression dictionary. Each record follows in its own frame,
so it can be read by offset using only that dictionary.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Skippable frames use these sixteen magic numbers, one of which identifies the dictionary frame.
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_FRAME_HEAD, _FRAME_HEAD_BYTES = "<II", 8
_BLANK_LINE = b"\r\n\r\n"
_MIN_SAMPLES, _MIN_DICTIONARY_BYTES = 16, 1024
_BLOCK_HEAD_BYTES = 3
_RUN_BLOCK = 1
_CHECKSUM_BYTES = 4


class Message(NamedTuple):
    """A WARC record or an HTTP message. Header names are lowercased when parsed."""

    first_line: str
    headers: Mapping[str, object]
    body: bytes

    @staticmethod
    def parse(content: bytes) -> "Message":
        header_bytes, _, body = content.partition(_BLANK_LINE)
        first_line, *lines = header_bytes.decode(errors="replace").split("\r\n")
        fields = (line.partition(":") for line in lines)
        return Message(
            first_line,
            {name.lower(): value.strip(" \t") for name, _, value in fields},
            body,
        )

    def to_bytes(self) -> bytes:
        lines = [
            f"{name}: {value}"
            for name, value in self.headers.items()
            if value is not None
        ]
        return "\r\n".join([self.first_line, *lines]).encode() + _BLANK_LINE + self.body


def digest(content: bytes) -> str:
    """Return the SHA-1 digest as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, omitting headers whose value is ``None``."""
    return (
        Message("WARC/1.1", {**headers, "Content-Length": len(block)}, block).to_bytes()
        + _BLANK_LINE
    )


def parse_record(content: bytes) -> Message:
    """Parse the output of ``serialize_record``. Raises ``ValueError`` unless it is exactly one complete record."""
    record = Message.parse(content)
    length = int(record.headers.get("content-length", -1))
    if not record.first_line.startswith("WARC/") or record.body[length:] != _BLANK_LINE:
        raise ValueError("A frame does not hold one whole WARC record.")
    return record._replace(body=record.body[:length])


def train_dictionary(
    records: Sequence[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary of up to 5% of the size of ``records``, subject to a minimum size.

    Samples are repeated if there are too few for the trainer.
    """
    dict_size = max(_MIN_DICTIONARY_BYTES, min(max_bytes, sum(map(len, records)) // 20))
    samples = [
        record[start : start + max_bytes]
        for record in records
        for start in range(0, len(record), max_bytes)
    ]
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )


def skippable_frame(content: bytes, magic: int = _SKIPPABLE_MAGICS[0]) -> bytes:
    """Wrap ``content`` in a frame that Zstandard decoders skip."""
    return struct.pack(_FRAME_HEAD, magic, len(content)) + content


def iter_record_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack(
            _FRAME_HEAD, _read_bytes(archive, offset, _FRAME_HEAD_BYTES)
        )
        if magic not in _SKIPPABLE_MAGICS:
            length = _frame_length(archive[offset:])
            yield offset, length, decompressor.decompressobj().decompress(
                _read_bytes(archive, offset, length)
            )
            offset += length
            continue
        content = bytes(_read_bytes(archive, offset + _FRAME_HEAD_BYTES, size))
        if magic == DICTIONARY_MAGIC:
            if content.startswith(zstandard.FRAME_HEADER):
                content = (
                    zstandard.ZstdDecompressor().decompressobj().decompress(content)
                )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        offset += _FRAME_HEAD_BYTES + size


def _frame_length(frame: memoryview) -> int:
    """Compute a frame's compressed length by scanning its block headers."""
    length = zstandard.frame_header_size(frame)
    is_last_block = False
    while not is_last_block:
        block_header = int.from_bytes(
            _read_bytes(frame, length, _BLOCK_HEAD_BYTES), "little"
        )
        is_last_block = block_header & 1
        length += _BLOCK_HEAD_BYTES + (
            1 if block_header >> 1 & 3 == _RUN_BLOCK else block_header >> 3
        )
    return length + _CHECKSUM_BYTES * zstandard.get_frame_parameters(frame).has_checksum


def _read_bytes(archive: memoryview, offset: int, length: int) -> memoryview:
    if offset + length > len(archive):
        raise ValueError("The archive is cut off.")
    return archive[offset : offset + length]
