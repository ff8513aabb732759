"""Split OSM PBF files at block boundaries and decode each split into Arrow columns."""

from __future__ import annotations

import lzma
import zlib
from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

SUPPORTED_FEATURES = {b"OsmSchema-V0.6", b"DenseNodes"}
MEMBER_TYPES = ("node", "way", "relation")
MAX_HEADER_BYTES = 64 << 10

# Field numbers of the format's protocol buffer messages.
HEADER_TYPE, HEADER_DATA_SIZE = 1, 3
BLOB_RAW, BLOB_ZLIB, BLOB_LZMA = 1, 3, 4
REQUIRED_FEATURES = 4
BLOCK_STRINGS = 1
BLOCK_GROUPS = 2
GRANULARITY = 17
LAT_OFFSET = 19
LON_OFFSET = 20
PLAIN_NODES = 1
DENSE_NODES = 2
WAYS = 3
RELATIONS = 4
ID, KEYS, VALUES, INFO, DENSE_INFO = 1, 2, 3, 4, 5
LAT, LON, DENSE_TAGS = 8, 9, 10
WAY_REFS = 8
MEMBER_ROLES, MEMBER_IDS, MEMBER_KINDS = 8, 9, 10
STRING, VERSION = 1, 1

GROUP_TYPES = {
    PLAIN_NODES: "node",
    DENSE_NODES: "node",
    WAYS: "way",
    RELATIONS: "relation",
}


def split_offsets(file: BinaryIO, size: int, split_bytes: int) -> list[int]:
    """Return the start offsets of splits of about ``split_bytes``. Only block headers are read."""
    starts = [0]
    for block_start, _, _ in _iter_blocks(file, 0, size):
        if block_start - starts[-1] >= split_bytes:
            starts.append(block_start)
    return starts


def read_split(
    file: BinaryIO,
    size: int,
    start: int,
    end: int,
    types: Collection[str] = MEMBER_TYPES,
) -> Iterator[pa.RecordBatch]:
    """Yield the elements between two offsets. Raises ``ValueError`` if a block is corrupt."""
    try:
        for block_start, block_type, n_bytes in _iter_blocks(
            file, start, min(end, size)
        ):
            if block_type == b"OSMHeader":
                features = set(
                    _decompress_blob(file.read(n_bytes)).all(REQUIRED_FEATURES)
                )
                if unsupported := features - SUPPORTED_FEATURES:
                    raise ValueError(f"unsupported features {sorted(unsupported)}")
            elif block_start == 0:
                raise ValueError("no header block")
            elif block_type == b"OSMData":
                yield from _Block(_decompress_blob(file.read(n_bytes))).elements(types)
    except (zlib.error, lzma.LZMAError, IndexError, TypeError) as error:
        raise ValueError(f"corrupt block: {error}") from error


def _iter_blocks(
    file: BinaryIO, start: int, end: int
) -> Iterator[tuple[int, bytes, int]]:
    """Yield each block's offset, type and size, with the file positioned at the block's payload."""
    while start < end:
        file.seek(start)
        header_bytes = int.from_bytes(file.read(4), "big")
        if header_bytes > min(MAX_HEADER_BYTES, end - start - 4):
            raise ValueError("cut off or corrupt block header")
        header = _Message(file.read(header_bytes))
        n_bytes = header.number(HEADER_DATA_SIZE, -1)
        if not 0 <= n_bytes <= end - start - 4 - header_bytes:
            raise ValueError("cut off inside a block")
        yield start, header.last(HEADER_TYPE), n_bytes
        start += 4 + header_bytes + n_bytes


def _decompress_blob(content: bytes) -> _Message:
    blob = _Message(content)
    codecs = {BLOB_RAW: bytes, BLOB_ZLIB: zlib.decompress, BLOB_LZMA: lzma.decompress}
    for field, decompress in codecs.items():
        if blob.all(field):
            return _Message(decompress(blob.last(field)))
    raise ValueError("unsupported compression")


class _Message:
    """A parsed protocol buffer message whose field values are stored as raw bytes."""

    _FIXED_WIDTHS = {1: 8, 5: 4}

    def __init__(self, data: bytes):
        self._fields: dict[int, list[bytes]] = defaultdict(list)
        pos = 0
        while pos < len(data):
            tag, pos = _read_varint(data, pos)
            if tag & 7 == 0:
                end = _read_varint(data, pos)[1]
            elif tag & 7 == 2:
                n_bytes, pos = _read_varint(data, pos)
                end = pos + n_bytes
            else:
                end = pos + self._FIXED_WIDTHS.get(tag & 7, len(data))
            if end > len(data):
                raise ValueError("corrupt message")
            self._fields[tag >> 3].append(data[pos:end])
            pos = end

    def all(self, field: int) -> list[bytes]:
        return self._fields[field]

    def last(self, field: int) -> bytes:
        return self.all(field)[-1] if self.all(field) else b""

    def number(self, field: int, default: int = 0) -> int:
        if not self.last(field):
            return default
        value, _ = _read_varint(self.last(field), 0)
        return value - (1 << 64) if value >> 63 else value


def _read_varint(data: bytes, start: int) -> tuple[int, int]:
    value = 0
    for n_bytes, byte in enumerate(data[start : start + 10]):
        value |= (byte & 0x7F) << 7 * n_bytes
        if byte < 0x80:
            return value, start + n_bytes + 1
    raise ValueError("corrupt number")


class _MessageBatch:
    """A vectorized parser for messages of one type. Each pass reads one field of every message."""

    def __init__(self, messages: list[bytes]):
        self._content = b"".join(messages)
        self._count = len(messages)
        self._data = np.frombuffer(self._content + bytes(1), np.uint8)
        offsets = np.cumsum([0, *map(len, messages)])
        msg_ids = np.arange(len(messages))
        pos = offsets[:-1]
        field_chunks = [np.empty((4, 0), np.int64)]
        while (has_more := pos < offsets[msg_ids + 1]).any():
            msg_ids = msg_ids[has_more]
            tags, pos = _read_varints(self._data, pos[has_more])
            values, next_pos = _read_varints(self._data, pos)
            is_length_delimited = tags & 7 == 2
            starts = np.where(is_length_delimited, next_pos, pos)
            pos = np.choose(
                tags & 7,
                [next_pos, pos + 8, next_pos + values, -1, -1, pos + 4, -1, -1],
            )
            if ((pos < starts) | (pos > offsets[msg_ids + 1])).any():
                raise ValueError("corrupt message")
            field_chunks.append([tags >> 3, msg_ids, starts, pos])
        fields = np.hstack(field_chunks)
        self._fields = fields[:, np.argsort(fields[1], kind="stable")]

    def nested(self, field: int) -> _MessageBatch:
        """Return each message's submessage in a field, or an empty message where it is absent."""
        submessages = [b""] * self._count
        for msg_id, start, end in self._fields[1:, self._fields[0] == field].T.tolist():
            submessages[msg_id] = self._content[start:end]
        return _MessageBatch(submessages)

    def numbers(self, field: int) -> tuple[np.ndarray, np.ndarray]:
        """Decode a repeated varint field into per-message offsets and a flat array of values."""
        msg_ids, starts, ends = self._fields[1:, self._fields[0] == field]
        if (self._data[ends - 1] >= 0x80).any():
            raise ValueError("corrupt number")
        sizes = ends - starts
        packed = self._data[
            np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())
        ]
        varint_starts = np.append(0, np.flatnonzero(packed < 0x80) + 1)[:-1]
        offsets = np.searchsorted(
            np.repeat(msg_ids, sizes)[varint_starts], np.arange(self._count + 1)
        )
        return offsets, _read_varints(packed, varint_starts)[0]

    def number(self, field: int) -> np.ndarray:
        """Return each message's last value of a varint field, or 0 where it is absent."""
        offsets, values = self.numbers(field)
        return np.append(0, values)[offsets[1:]] * (np.diff(offsets) > 0)

    def running_sums(self, field: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``numbers``, but accumulate zigzag-encoded deltas, resetting at each message."""
        offsets, deltas = self.numbers(field)
        sums = np.cumsum((deltas.view(np.uint64) >> 1).view(np.int64) ^ -(deltas & 1))
        return offsets, sums - np.repeat(
            np.append(0, sums)[offsets[:-1]], np.diff(offsets)
        )


def _read_varints(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varint at each start offset and return the values and their end offsets."""
    values = (data[starts] & 0x7F).astype(np.int64)
    ends = starts + 1
    pending = np.flatnonzero(data[starts] >= 0x80)
    for shift in range(7, 77, 7):
        if not len(pending):
            return values, ends
        next_bytes = data[ends[pending]]
        values[pending] |= (next_bytes & 0x7F).astype(np.int64) << shift
        ends[pending] += 1
        pending = pending[next_bytes >= 0x80]
    raise ValueError("corrupt number")


class _Block:
    """A data block, whose elements share a string table and a coordinate grid."""

    def __init__(self, block: _Message):
        self._block = block
        strings = _Message(block.last(BLOCK_STRINGS)).all(STRING)
        self._texts = pa.array(strings, pa.binary()).cast(pa.string())

    def elements(self, types: Collection[str]) -> Iterator[pa.RecordBatch]:
        # A group holds a single element type, so its first field is enough to filter on.
        skipped_fields = {
            field for field, name in GROUP_TYPES.items() if name not in types
        }
        groups = filter(None, self._block.all(BLOCK_GROUPS))
        groups = [
            _Message(group) for group in groups if group[0] >> 3 not in skipped_fields
        ]
        decoders = (self._plain_nodes, self._dense_nodes, self._ways, self._relations)
        for (field, element_type), decode in zip(
            GROUP_TYPES.items(), decoders, strict=True
        ):
            messages = [message for group in groups for message in group.all(field)]
            if messages and element_type in types:
                batch = pa.record_batch(decode(_MessageBatch(messages)))
                yield batch.append_column(
                    "element_type", pa.repeat(element_type, len(batch))
                )

    def _dense_nodes(self, dense: _MessageBatch) -> dict:
        n_nodes = np.diff(dense.numbers(ID)[0])
        versions, n_tags = np.zeros((2, n_nodes.sum()), np.int64)
        offsets, known_versions = dense.nested(DENSE_INFO).numbers(VERSION)
        versions[np.repeat(np.diff(offsets) > 0, n_nodes)] = known_versions

        # Keys and values alternate, and a zero in a key position terminates a node's tags.
        offsets, keys_vals = dense.numbers(DENSE_TAGS)
        zeros = np.flatnonzero(keys_vals == 0)
        delimiters = zeros[np.diff(zeros, prepend=-1) % 2 == 1]
        n_tags[np.repeat(np.diff(offsets) > 0, n_nodes)] = (
            np.diff(delimiters, prepend=-1) // 2
        )
        tags = self._tags(
            np.append(0, n_tags.cumsum()),
            *np.delete(keys_vals, delimiters).reshape(-1, 2).T,
        )
        return {**self._positions(dense), "version": versions, "tags": tags}

    def _plain_nodes(self, nodes: _MessageBatch) -> dict:
        return self._common(nodes) | self._positions(nodes)

    def _ways(self, ways: _MessageBatch) -> dict:
        return self._common(ways) | {
            "refs": pa.ListArray.from_arrays(*ways.running_sums(WAY_REFS))
        }

    def _relations(self, relations: _MessageBatch) -> dict:
        offsets, refs = relations.running_sums(MEMBER_IDS)
        member_types = pa.array(MEMBER_TYPES).take(relations.numbers(MEMBER_KINDS)[1])
        roles = self._texts.take(relations.numbers(MEMBER_ROLES)[1])
        members = pa.StructArray.from_arrays(
            [member_types, refs, roles], ["type", "ref", "role"]
        )
        return self._common(relations) | {
            "members": pa.ListArray.from_arrays(offsets, members)
        }

    def _common(self, elements: _MessageBatch) -> dict:
        return {
            "id": elements.number(ID),
            "version": elements.nested(INFO).number(VERSION),
            "tags": self._tags(*elements.numbers(KEYS), elements.numbers(VALUES)[1]),
        }

    def _positions(self, nodes: _MessageBatch) -> dict:
        granularity = self._block.number(GRANULARITY, 100)
        return {"id": nodes.running_sums(ID)[1]} | {
            name: (
                self._block.number(offset) + granularity * nodes.running_sums(axis)[1]
            )
            / 10**9
            for name, axis, offset in (
                ("lon", LON, LON_OFFSET),
                ("lat", LAT, LAT_OFFSET),
            )
        }

    def _tags(
        self, offsets: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> pa.MapArray:
        if not offsets[-1] == len(keys) == len(values):
            raise ValueError("corrupt tags")
        return pa.MapArray.from_arrays(
            offsets, self._texts.take(keys), self._texts.take(values)
        )
