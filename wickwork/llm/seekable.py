"""Token file reader and writer: one frame per document, in the Zstandard seekable format.

    document frame, ...   token ids, as little-endian unsigned integers of 2 or 4 bytes
    directory frame       token id width, count of leading null doc ids, and the remaining doc ids
    seek table            each frame's compressed size, uncompressed size and checksum; a footer

The last two are skippable frames, so `zstd -d` decompresses a file to a flat array of token ids.
"""

import struct
from typing import BinaryIO

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and the checksum flag, as defined by the seekable format.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_DIRECTORY_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = "<II"
_DIRECTORY_HEADER = "<II"
_SEEK_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptTokenFile(OSError):
    """Raised when a token file is truncated or a frame fails checksum validation."""


class TokenWriter:
    """Streaming token file writer. Documents with a null id must be added first."""

    def __init__(self, sink: BinaryIO, id_width: int) -> None:
        self._sink, self._id_width = sink, id_width
        self._compressor = zstandard.ZstdCompressor()
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_width}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the directory and seek table. The file is unreadable until this is called."""
        null_id_count = self.doc_ids.count(None)
        directory = struct.pack(_DIRECTORY_HEADER, self._id_width, null_id_count)
        directory += np.array(self.doc_ids[null_id_count:], "<i8").tobytes()
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(directory)
        self._write_frame(_pack_skippable_frame(_DIRECTORY_MAGIC, compressed), b"")
        footer = struct.pack(
            _FOOTER, len(self.doc_ids) + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._sink.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            _SEEK_ENTRY, len(frame), len(uncompressed), _checksum(uncompressed)
        )


class TokenReader:
    """Random-access token file reader. Frame `n` holds `doc_ids[n]` at token offset `starts[n]`."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, uncompressed_sizes, self._checksums = (
            self._read_seek_table().T
        )
        self._offsets = np.r_[0, np.cumsum(compressed_sizes)].tolist()

        last_frame = self._stored(len(compressed_sizes) - 1)
        directory = self._decompress(last_frame[struct.calcsize(_SKIPPABLE_HEADER) :])
        self._id_width, null_id_count = struct.unpack_from(_DIRECTORY_HEADER, directory)
        non_null_ids = np.frombuffer(
            directory, "<i8", offset=struct.calcsize(_DIRECTORY_HEADER)
        )
        self.doc_ids: list[int | None] = [None] * null_id_count + non_null_ids.tolist()
        self.starts = (
            np.cumsum(uncompressed_sizes) - uncompressed_sizes
        ) // self._id_width

    def read(self, frame_index: int) -> np.ndarray:
        """Read one document's token ids without reading any other frame."""
        uncompressed = self._decompress(self._stored(frame_index))
        if _checksum(uncompressed) != self._checksums[frame_index]:
            raise CorruptTokenFile(f"frame {frame_index} does not match its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_width}")

    def _read_seek_table(self) -> np.ndarray:
        footer_offset = self._source.seek(0, 2) - struct.calcsize(_FOOTER)
        footer = self._read_range(
            footer_offset, footer_offset + struct.calcsize(_FOOTER)
        )
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptTokenFile("the file does not end in a seek table")
        entries = self._read_range(
            footer_offset - num_frames * struct.calcsize(_SEEK_ENTRY), footer_offset
        )
        return np.frombuffer(entries, "<u4").reshape(num_frames, 3).astype(np.int64)

    def _stored(self, frame_index: int) -> bytes:
        return self._read_range(
            self._offsets[frame_index], self._offsets[frame_index + 1]
        )

    def _read_range(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptTokenFile("the file is too short for its seek table")
        self._source.seek(start)
        return self._source.read(end - start)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(str(error)) from error


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxh64_intdigest(data) & 0xFFFFFFFF
