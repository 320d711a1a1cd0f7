"""Read and write the seekable Zstandard format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so any Zstandard tool can read the file
as an ordinary stream.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Format constants and struct layouts for the seek table header, per-frame entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class CorruptBundleError(OSError):
    """Raised when a bundle's contents do not match its seek table, index or digests."""


class FrameWriter:
    """Appends frames to a file. :meth:`finish` adds the seek table."""

    def __init__(self, file: BinaryIO, level: int):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Write one compressed frame and return its index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(
            struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> bytes:
        """Write the seek table and return it."""
        footer = struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        seek_table = b"".join(self._entries) + footer
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return seek_table


class FrameReader:
    """Provides random access to a file's frames through its seek table."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER_BYTES
        num_frames, flags, magic = struct.unpack(
            _FOOTER, self._read(footer_offset, _FOOTER_BYTES)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise CorruptBundleError("The file does not end in a seek table")
        seek_table = self._read(
            footer_offset - num_frames * _ENTRY_BYTES, num_frames * _ENTRY_BYTES
        )
        self._entries = np.frombuffer(seek_table, "<u4").reshape(-1, 3)
        self._ends = self._entries[:, 0].cumsum(dtype=np.int64)

    def frame(self, index: int) -> bytes:
        """Decompress one frame and validate its size and checksum against the seek table."""
        compressed_size, decompressed_size, checksum = self._entries[index].tolist()
        try:
            content = zstandard.decompress(
                self._read(int(self._ends[index]) - compressed_size, compressed_size)
            )
        except zstandard.ZstdError as error:
            raise CorruptBundleError(f"Frame {index} cannot be decompressed") from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise CorruptBundleError(f"Frame {index} does not match the seek table")
        return content

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptBundleError("The file is shorter than its seek table")
        self._file.seek(offset)
        return self._file.read(length)


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
