"""Split OSM XML files at element boundaries and decode each split into element rows.

Files are split at text that looks like an element's start tag, but a match may be inside a comment
or nested in another element. A split therefore ends only at a boundary confirmed by its own parser
and reads past false matches. Each split is prefixed with the file's prolog and root tag, so that
entities and encodings are interpreted consistently.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from contextlib import suppress
from typing import BinaryIO
from xml.parsers import expat

import pyarrow as pa

_ELEMENT_START = re.compile(rb"<(?:node|way|relation)\s")
_START_TAG = re.compile(rb"""<(?:[^"'>]++|"[^"]*+"|'[^']*+')*+>""")
_CHUNK_BYTES = 1 << 16
_ROWS_PER_BATCH = 10_000


class _OffsetReached(Exception):
    """Raised to stop the parser at the end of its split."""


def split_offsets(file: BinaryIO, size: int, split_bytes: int) -> list[int]:
    """Return the start offsets of splits of about ``split_bytes``."""
    return (
        [0, *_find_split_offsets(file, size, split_bytes, len(_read_header(file)))]
        if size > split_bytes
        else [0]
    )


def read_split(
    file: BinaryIO,
    size: int,
    start: int,
    end: int,
    split_bytes: int,
    schema: pa.Schema,
    types: Collection[str] = ("node", "way", "relation"),
) -> Iterator[pa.RecordBatch]:
    """Yield the elements of a split. Raises ``ValueError`` if the XML is malformed.

    If ``end`` is not an element boundary, a final row reports the offset actually ``reached``.
    """
    header = _read_header(file) if start else b""
    parser, next_offsets = expat.ParserCreate(), _find_split_offsets(
        file, size, split_bytes, end
    )
    rows, element, depth, actual_end = [], None, 0, end

    def handle_start_tag(tag: str, attributes: dict) -> None:
        nonlocal element, depth, actual_end
        depth += 1
        if depth == 1 and tag != "osm":
            raise ValueError("not an OSM document")
        if depth == 2:
            offset = start + parser.CurrentByteIndex - len(header)
            while actual_end < offset:
                actual_end = next(next_offsets, size)
            if actual_end == offset:
                raise _OffsetReached
            element = _element(tag, attributes) if tag in types else None
        elif depth == 3 and element:
            _add_child(element, tag, attributes)

    def handle_end_tag(_: str) -> None:
        nonlocal depth
        depth -= 1
        if depth == 1 and element:
            rows.append(element)

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_tag,
        handle_end_tag,
    )
    try:
        with suppress(_OffsetReached):
            parser.Parse(header)
            for offset in range(start, size, _CHUNK_BYTES):
                file.seek(offset)
                parser.Parse(file.read(_CHUNK_BYTES))
                if len(rows) >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows.clear()
            parser.Parse(b"", True)
    except expat.ExpatError as error:
        raise ValueError(f"not well-formed: {expat.ErrorString(error.code)}") from error
    except LookupError as error:
        raise ValueError(f"not well-formed: {error}") from error
    yield pa.RecordBatch.from_pylist(
        rows + [{"reached": actual_end}] * (actual_end > end), schema
    )


def _read_header(file: BinaryIO) -> bytes:
    """Read the XML prolog and the root element's start tag."""
    parser = expat.ParserCreate()
    buffer = bytearray()
    tag_offsets = []
    parser.StartElementHandler = lambda *_: tag_offsets.append(parser.CurrentByteIndex)
    file.seek(0)
    try:
        while not tag_offsets:
            buffer += (chunk := file.read(_CHUNK_BYTES))
            parser.Parse(chunk, not chunk)
    except (expat.ExpatError, LookupError) as error:
        raise ValueError(f"not well-formed: {error}") from error
    # Neither pattern matches UTF-16, so such files are read as a single split.
    root_match = _START_TAG.match(buffer, tag_offsets[0])
    return bytes(buffer[: root_match.end() if root_match else None])


def _find_split_offsets(
    file: BinaryIO, size: int, split_bytes: int, prev_offset: int
) -> Iterator[int]:
    """Yield the first candidate start tag offset after each later multiple of ``split_bytes``."""
    for offset in range(prev_offset - prev_offset % split_bytes, size, split_bytes):
        if offset > prev_offset:
            file.seek(offset)
            if tag_match := _ELEMENT_START.search(file.read(_CHUNK_BYTES)):
                prev_offset = offset + tag_match.start()
                yield prev_offset


def _element(tag: str, attributes: dict) -> dict:
    if tag == "node":
        # Deleted nodes have no coordinates.
        fields = {
            axis: float(attributes[axis])
            for axis in ("lon", "lat")
            if axis in attributes
        }
    else:
        fields = {"refs" if tag == "way" else "members": []}
    version = int(attributes.get("version", 0))
    return {
        "element_type": tag,
        "id": int(attributes["id"]),
        "version": version,
        "tags": {},
        **fields,
    }


def _add_child(element: dict, tag: str, attributes: dict) -> None:
    if tag == "tag":
        element["tags"][attributes["k"]] = attributes["v"]
    elif tag == "nd" and "refs" in element:
        element["refs"].append(int(attributes["ref"]))
    elif tag == "member" and "members" in element:
        role = attributes.get("role", "")
        element["members"].append((attributes["type"], int(attributes["ref"]), role))
