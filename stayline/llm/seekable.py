"""Read and write record bundles in the Zstandard seekable format.

A bundle is a sequence of independent frames, each containing whole records, followed by two
skippable frames: a map from record ids to locations, and the seek table of frame sizes. Any
Zstandard tool can decompress a full bundle, while a seekable reader can decompress a single frame.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable
from itertools import accumulate
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard

# Magic numbers and layouts of the seekable format. The record map uses an unassigned skippable magic.
_RECORD_MAP_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_SKIPPABLE_HEADER = "<II"
_SEEK_ENTRY = "<II"
_FOOTER = "<IBI"


class RecordLocation(NamedTuple):
    """A record's frame index, and its offset and length within the decompressed frame."""

    record_id: str
    frame: int
    offset: int
    length: int


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def write_bundle(
    stream: BinaryIO, records: Iterable[tuple[str, bytes]], frame_bytes: int
) -> list[RecordLocation]:
    """Write (id, bytes) records, flushing a frame whenever the buffer reaches ``frame_bytes``."""
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    locations, seek_entries, buffer = [], [], bytearray()

    def write_frame(frame: bytes) -> None:
        stream.write(frame)
        seek_entries.append(struct.pack(_SEEK_ENTRY, len(frame), len(buffer)))
        buffer.clear()

    for record_id, record in records:
        locations.append(
            RecordLocation(record_id, len(seek_entries), len(buffer), len(record))
        )
        buffer += record
        if len(buffer) >= frame_bytes:
            write_frame(compress(buffer))
    if buffer:
        write_frame(compress(buffer))
    write_frame(
        _pack_skippable_frame(
            _RECORD_MAP_MAGIC, compress(json.dumps(locations).encode())
        )
    )
    footer = struct.pack(_FOOTER, len(seek_entries), 0, _SEEKABLE_MAGIC)
    stream.write(
        _pack_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(seek_entries) + footer)
    )
    return locations


class BundleReader:
    """Random-access reader for bundle frames. Raises ``ValueError`` if the seek table is missing."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_bytes = struct.calcsize(_FOOTER)
        table_end = max(0, file.size() - footer_bytes)
        footer = file.read_at(footer_bytes, table_end).ljust(footer_bytes)
        n_entries, _, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(
                "The bundle does not end in a seek table; it may be cut short"
            )
        table_bytes = n_entries * struct.calcsize(_SEEK_ENTRY)
        table = file.read_at(table_bytes, table_end - table_bytes)
        seek_entries = struct.iter_unpack(_SEEK_ENTRY, table)
        self._file = file
        self._bounds = list(
            accumulate(
                (compressed_size for compressed_size, _ in seek_entries), initial=0
            )
        )
        self.n_frames = n_entries - 1

    def _packed(self, frame_index: int) -> bytes:
        start, end = self._bounds[frame_index : frame_index + 2]
        return self._file.read_at(end - start, start)

    def frame(self, frame_index: int) -> bytes:
        """Decompress a frame, verify its checksum and return its concatenated records."""
        return zstandard.decompress(self._packed(frame_index))

    def locations(self) -> list[RecordLocation]:
        """Return the location of each record, in write order."""
        content = self._packed(self.n_frames)[struct.calcsize(_SKIPPABLE_HEADER) :]
        return [
            RecordLocation(*entry)
            for entry in json.loads(zstandard.decompress(content))
        ]
