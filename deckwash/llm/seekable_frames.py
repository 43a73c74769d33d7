"""The token file format: one Zstandard frame per document, and a trailing seek table.

    frame 0 ... frame n-1    each document's token ids, as little-endian unsigned integers
    document index           a skippable frame: token id width, then each doc id and validity flag
    seek table               a skippable frame: compressed size, raw size and checksum per frame

This is the Zstandard seekable format, so any Zstandard tool can decompress a file to raw token ids.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from deckwash.llm.arrays import lengths_to_offsets

# Seekable format magic numbers and record layouts. The index uses an unused skippable magic number.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = "<II"
FOOTER = "<IBI"
SEEK_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?")])
INDEX_HEADER = "<BI"


class FrameWriter:
    """Appends documents to a stream. Only the seek table and the index are held in memory."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3) -> None:
        self._stream = stream
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frames: list[tuple[int, int, int]] = []
        self._documents: list[tuple[int, bool]] = []

    def append(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as a separate frame."""
        content = token_ids.astype(self._id_type).tobytes()
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))
        self._documents.append((doc_id or 0, doc_id is not None))

    def finish(self) -> None:
        """Write the index and the seek table."""
        entries = np.array(self._documents, INDEX_ENTRY).tobytes()
        header = struct.pack(INDEX_HEADER, self._id_type.itemsize, _checksum(entries))
        index = _build_skippable_frame(INDEX_MAGIC, header + entries)
        frames = np.array([*self._frames, (len(index), 0, _checksum(b""))], SEEK_ENTRY)
        footer = struct.pack(FOOTER, len(frames), HAS_CHECKSUMS, FOOTER_MAGIC)
        self._stream.write(
            index + _build_skippable_frame(SEEK_TABLE_MAGIC, frames.tobytes() + footer)
        )


class FrameReader:
    """Loads the seek table and index, then reads frames on demand. Corruption raises ValueError."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.size() - struct.calcsize(FOOTER)
        n_frames, flags, magic = struct.unpack(
            FOOTER, self._read(footer_offset, file.size())
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC) or not n_frames:
            raise ValueError("The token file does not end with a seek table.")
        seek_table = self._read(
            footer_offset - n_frames * SEEK_ENTRY.itemsize, footer_offset
        )
        self._frames = np.frombuffer(seek_table, SEEK_ENTRY)
        self._offsets = lengths_to_offsets(self._frames["stored"]).tolist()
        index = self._read(
            self._offsets[-2] + struct.calcsize(SKIPPABLE_HEADER), self._offsets[-1]
        )
        id_bytes, checksum = struct.unpack_from(INDEX_HEADER, index)
        entries = index[struct.calcsize(INDEX_HEADER) :]
        if id_bytes not in (2, 4) or checksum != _checksum(entries):
            raise ValueError("The document index of the token file is damaged.")
        documents = np.frombuffer(entries, INDEX_ENTRY)
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.token_offsets = lengths_to_offsets(self._frames["size"][:-1] // id_bytes)

    def document(self, position: int) -> np.ndarray:
        """Read the token ids of the document at the given position in the file."""
        frame = self._read(self._offsets[position], self._offsets[position + 1])
        try:
            content = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise ValueError(
                f"Frame {position} of the token file is damaged."
            ) from error
        if _checksum(content) != self._frames["checksum"][position]:
            raise ValueError(f"Frame {position} of the token file fails its checksum.")
        return np.frombuffer(content, self._id_type)

    def _read(self, start: int, end: int) -> bytes:
        content = self._file.read_at(end - start, start) if 0 <= start <= end else b""
        if len(content) != end - start:
            raise ValueError("The token file is cut short.")
        return content


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
