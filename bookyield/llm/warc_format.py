"""WARC 1.1 records in Zstandard frames (IIPC, "Zstandard Compression for WARC Files 1.0").

A file may begin with a skippable frame containing a dictionary. Each record is then compressed into a separate
frame using that dictionary, which allows random access by offset while keeping a good compression ratio.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")

# Dictionary training fails with too few samples or too little data for the requested dictionary size.
_MIN_SAMPLES = 16
_MIN_DICTIONARY_BYTES = 1024


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header_block(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the headers of a WARC record or HTTP message, omitting null fields."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def read_fields(source: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line into a dict keyed by lowercase name."""
    fields, name = {}, ""
    while line := source.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return fields


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields (excluding Content-Length) and content block."""

    fields: Mapping[str, object]
    block: bytes

    def __bytes__(self) -> bytes:
        return (
            header_block("WARC/1.1", {**self.fields, "Content-Length": len(self.block)})
            + self.block
            + b"\r\n\r\n"
        )


def train_dictionary(records: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a Zstandard dictionary of at most `max_bytes` on `records`, which must not be empty."""
    max_bytes = min(max_bytes, max(sum(map(len, records)) // 10, _MIN_DICTIONARY_BYTES))
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=min(max_bytes, 512), d=8, split_point=1.0, level=level
    ).as_bytes()


class ArchiveWriter:
    """Writes the dictionary frame and then one frame per record."""

    def __init__(self, sink: BinaryIO, dictionary: bytes, level: int) -> None:
        self._sink = sink
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self._compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True
        )
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary
        )
        self.size = sink.write(
            _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )

    def write(self, record: Record) -> tuple[int, int]:
        """Append a record and return the offset and length of its frame."""
        length = self._sink.write(self._compressor.compress(bytes(record)))
        self.size += length
        return self.size - length, length


def _parse_records(source: BinaryIO) -> Iterator[Record]:
    while version := source.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A record begins with {version[:40]!r}.")
        fields = read_fields(source)
        length = int(fields.pop("content-length", 0))
        block = source.read(length)
        if source.read(4) != b"\r\n\r\n":
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut short.")
        yield Record(fields, block)


class _FrameStream(io.RawIOBase):
    """Decompresses consecutive frames. Unlike zstandard's stream reader, it raises if the last frame is truncated."""

    _READ_BYTES = 1 << 14

    def __init__(
        self, source: BinaryIO, decompressor: zstandard.ZstdDecompressor
    ) -> None:
        self._pieces = self._decompress(source, decompressor)
        self._piece = memoryview(b"")

    def _decompress(
        self, source: BinaryIO, decompressor: zstandard.ZstdDecompressor
    ) -> Iterator[bytes]:
        data = b""
        while data := data or source.read(self._READ_BYTES):
            frame = decompressor.decompressobj()
            while data:
                if chunk := frame.decompress(data):
                    yield chunk
                data = b"" if frame.eof else source.read(self._READ_BYTES)
            if not frame.eof:
                raise ValueError("The archive is cut short.")
            data = frame.unused_data

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._piece or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._piece = chunk[:size], chunk[size:]
        return size


class ArchiveReader:
    """Reads an archive with or without a dictionary frame. Header field names are lowercased."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._start = 0
        dictionary = None
        magic, size = _SKIPPABLE_HEADER.unpack(
            source.read(_SKIPPABLE_HEADER.size).ljust(_SKIPPABLE_HEADER.size)
        )
        if magic == _DICTIONARY_MAGIC:
            dict_data = source.read(size)
            self._start = _SKIPPABLE_HEADER.size + size
            if dict_data.startswith(zstandard.FRAME_HEADER):
                dict_data = (
                    zstandard.ZstdDecompressor().decompressobj().decompress(dict_data)
                )
            dictionary = zstandard.ZstdCompressionDict(dict_data)
        self._decompressor = zstandard.ZstdDecompressor(dictionary)

    def __iter__(self) -> Iterator[Record]:
        self._source.seek(self._start)
        return _parse_records(
            io.BufferedReader(_FrameStream(self._source, self._decompressor))
        )

    def record_at(self, offset: int, length: int) -> Record:
        """Read the record in the frame at `offset` without reading any other frames."""
        self._source.seek(offset)
        return next(
            _parse_records(
                io.BufferedReader(
                    _FrameStream(
                        io.BytesIO(self._source.read(length)), self._decompressor
                    )
                )
            )
        )
