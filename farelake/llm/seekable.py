"""The Zstandard seekable format: independent frames followed by a seek table of their sizes and checksums.

The seek table is a skippable frame, so ``zstd -d`` outputs the concatenated contents of all frames. An additional
skippable frame before it stores arbitrary writer metadata (the ``note``).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from farelake.llm.batches import lengths_to_offsets

# Magic numbers and struct layouts defined by the format specification.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class CorruptFileError(ValueError):
    """Raised when a file's contents do not match its seek table."""


class FrameWriter:
    """Appends frames to a stream. The file is readable once ``finish`` has been called."""

    def __init__(self, stream: BinaryIO, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, note: bytes) -> None:
        self._write(
            _pack_skippable_frame(_NOTE_MAGIC, note + xxhash.xxh64_digest(note)), b""
        )
        footer = struct.pack(
            _FOOTER, len(self._table) // _ENTRY_BYTES, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(_TABLE_MAGIC, bytes(self._table) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class FrameReader:
    """Loads the seek table and the ``note`` metadata up front, then reads frames on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, 2) - _FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._bytes(footer_start, footer_start + _FOOTER_BYTES)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        table = np.frombuffer(
            self._bytes(footer_start - num_frames * _ENTRY_BYTES, footer_start), "<u4"
        ).reshape(-1, 3)
        self._bounds = lengths_to_offsets(table[:, 0])
        self._checksums = table[:, 2]
        self.content_sizes = table[:-1, 1].astype(np.int64)
        note_with_checksum = self._bytes(
            self._bounds[-2] + _HEADER_BYTES, self._bounds[-1]
        )
        self.note = note_with_checksum[:-8]
        if xxhash.xxh64_digest(self.note) != note_with_checksum[-8:]:
            raise CorruptFileError("the note does not match its checksum")

    def read(self, start_frame: int, end_frame: int) -> Iterator[bytes]:
        """Fetch frames ``[start_frame, end_frame)`` in one read and yield their checksum-verified contents."""
        offsets = self._bounds[start_frame : end_frame + 1] - self._bounds[start_frame]
        compressed = memoryview(
            self._bytes(self._bounds[start_frame], self._bounds[end_frame])
        )
        for frame, start, stop in zip(
            range(start_frame, end_frame), offsets, offsets[1:]
        ):
            try:
                content = self._decompressor.decompressobj().decompress(
                    compressed[start:stop]
                )
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {frame} cannot be decompressed"
                ) from error
            if _checksum(content) != self._checksums[frame]:
                raise CorruptFileError(f"frame {frame} does not match its checksum")
            yield content

    def _bytes(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is shorter than its seek table")
        self._stream.seek(int(start))
        return self._stream.read(int(end - start))


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
