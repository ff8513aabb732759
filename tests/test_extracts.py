"""Tests for reading OSM extracts. All files are synthetic, and several are deliberately corrupt."""

import io
import zlib
from itertools import pairwise

import pyarrow as pa
import pytest

from cartomill import settings
from cartomill.sources import osm_pbf, osm_xml
from cartomill.sources.extracts import read_extracts

STRING_TABLE = ["", "name", " Müller & 007 ", "note", "outer", ""]
TAGS = {"name": " Müller & 007 ", "note": ""}

# Expected elements of every valid file: (type, id, version, lon, lat, refs, members, tags).
ELEMENTS = [
    ("node", 5, 1, -0.5, 51.25, None, None, {}),
    ("node", 6, 7, 15.0, 51.0, None, None, TAGS),
    ("node", 2**40, 2, 15.000001, -3.0, None, None, TAGS),
    ("relation", 5, 4, None, None, None, [("way", 5, "outer"), ("node", 2, "")], {}),
    ("relation", 6, 1, None, None, None, [], {}),
    ("way", 5, 3, None, None, [2**40, 5, 5], None, TAGS),
]

XML_TAGS = '<tag k="name" v=" Müller &amp; 007 "/><tag k="note" v=""/>'
XML = f"""<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6"><bounds minlat="0"/>
 <node id="5" version="1" lon="-0.5" lat="51.25"/>
 <node id="6" version="7" lon="15" lat="51">{XML_TAGS}</node>
 <node id="{2**40}" version="2" lon="15.000001" lat="-3">{XML_TAGS}</node>
 <way id="5" version="3"><nd ref="{2**40}"/><nd ref="5"/><nd ref="5"/>{XML_TAGS}</way>
 <relation id="5" version="4">
  <member type="way" ref="5" role="outer"/><member type="node" ref="2" role=""/>
 </relation>
 <relation id="6" version="1"/>
</osm>
""".encode()


def encode_varints(*values):
    encoded = bytearray()
    for value in values:
        value %= 1 << 64
        while value > 127:
            value, low_bits = divmod(value, 128)
            encoded.append(low_bits + 128)
        encoded.append(value)
    return bytes(encoded)


def encode_zigzag(value):
    return 2 * abs(value) - (value < 0)


def encode_deltas(*values):
    return encode_varints(*(encode_zigzag(b - a) for a, b in pairwise([0, *values])))


def encode_message(*fields):
    return b"".join(
        (
            encode_varints(8 * field_number, value)
            if isinstance(value, int)
            else encode_varints(8 * field_number + 2, len(value)) + value
        )
        for field_number, value in fields
    )


def encode_block(block_type, payload, packed=True):
    fields = (
        [(2, len(payload)), (3, zlib.compress(payload))] if packed else [(1, payload)]
    )
    blob = encode_message(*fields)
    header = encode_message((1, block_type), (3, len(blob)))
    return len(header).to_bytes(4, "big") + header + blob


def encode_data_block(*elements, packed=True):
    """Encode an OSMData block with microdegree granularity and offsets of lon 15, lat -3."""
    string_table = encode_message(*((1, text.encode()) for text in STRING_TABLE))
    grid_fields = ((17, 1000), (19, -3 * 10**9), (20, 15 * 10**9))
    return encode_block(
        b"OSMData",
        encode_message((1, string_table), (2, encode_message(*elements)), *grid_fields),
        packed,
    )


def version(number):
    return 4, encode_message((1, number))


PBF_TAGS = ((2, encode_varints(1, 3)), (3, encode_varints(2, 5)))
DENSE_NODES = encode_message(
    (1, encode_deltas(2**40, 5)),
    (5, encode_message((1, encode_varints(2, 1)))),
    (8, encode_deltas(0, 54_250_000)),
    (9, encode_deltas(1, -15_500_000)),
    (10, encode_varints(1, 2, 3, 5, 0, 0)),
)
MEMBERS = (
    (8, encode_varints(4, 0)),
    (9, encode_deltas(5, 2)),
    (10, encode_varints(1, 0)),
)
BLOCKS = [
    encode_block(
        b"OSMHeader", encode_message((4, b"OsmSchema-V0.6"), (4, b"DenseNodes"))
    ),
    encode_data_block((2, DENSE_NODES)),
    encode_data_block(
        (
            1,
            encode_message(
                (1, encode_zigzag(6)),
                *PBF_TAGS,
                version(7),
                (8, encode_zigzag(54_000_000)),
                (9, 0),
            ),
        )
    ),
    encode_data_block(
        (
            3,
            encode_message(
                (1, 5), *PBF_TAGS, version(3), (8, encode_deltas(2**40, 5, 5))
            ),
        ),
        packed=False,
    ),
    encode_data_block(
        (4, encode_message((1, 5), version(4), *MEMBERS)),
        (4, encode_message((1, 6), version(1))),
    ),
]
PBF = b"".join(BLOCKS)

VALID_FILES = {
    "a 1%.osm.pbf": PBF,
    "b.osm": XML,
    "c.osm": XML.replace(b" <way", b"<!--" + b" <node id='9'/>" * 30 + b"--><way"),
    "_north.xml": XML,
    ".misnamed.xml": PBF,
    "declared.osm": XML.replace(
        b"<osm ",
        b'<!DOCTYPE osm [<!ENTITY side "outer">]><osm xmlns:x="urn:x" note=">" ',
    ).replace(b'role="outer"', b'role="&side;" x:checked="no"'),
    "latin.osm": XML.decode().replace("UTF-8", "ISO-8859-1").encode("latin-1"),
    "wide.osm": XML.decode().replace("UTF-8", "UTF-16").encode("utf-16"),
    "nested.osm": XML.replace(
        b" <way",
        b"<note>%b<![CDATA[%b]]></note><way"
        % (
            b'<node id="8" lon="1" lat="1"/>' * 9,
            b'<node id="9" lon="1" lat="1"/><!-- ' * 9,
        ),
    ),
}
CORRUPT_FILES = {
    "empty.osm.pbf": b"",
    "empty.osm": b"",
    "cut.osm.pbf": PBF[:-3],
    "headless.osm.pbf": b"".join(BLOCKS[1:]),
    "garbled.osm.pbf": PBF[:-9] + bytes(9),
    "history.osm.pbf": encode_block(
        b"OSMHeader", encode_message((4, b"HistoricalInformation"))
    ),
    "cut.osm": XML[:-8],
    "unclosed.osm": XML.replace(b"</way>", b""),
    "nameless.osm": XML.replace(b'<way id="5"', b"<way"),
    "other.osm": b"<html></html>",
}


@pytest.mark.parametrize("split_bytes", [60, 1 << 20])
def test_reads_all_elements_from_valid_files_and_none_from_corrupt_files(
    spark, tmp_path, configure, split_bytes
):
    configure({settings.EXTRACT_SPLIT_BYTES: split_bytes})
    (tmp_path / "more").mkdir()
    for name, content in (VALID_FILES | CORRUPT_FILES).items():
        (tmp_path / ("more" if name.startswith("c") else "") / name).write_bytes(
            content
        )
    elements, corrupt_files = (
        df.collect() for df in read_extracts(spark, str(tmp_path))
    )

    assert sorted(
        row.path.rsplit("/", 1)[1] for row in corrupt_files if row.reason
    ) == sorted(CORRUPT_FILES)
    assert len(elements) == len(VALID_FILES) * len(ELEMENTS)
    for path in {row.path for row in elements}:
        assert sorted(row[1:] for row in elements if row.path == path) == ELEMENTS


@pytest.mark.parametrize("name", ["c.osm", "declared.osm", "nested.osm"])
def test_valid_xml_splits_yield_each_element_once_for_any_split_size(name):
    file = io.BytesIO(VALID_FILES[name])
    size = len(VALID_FILES[name])
    schema = pa.schema(
        {"element_type": pa.string(), "id": pa.int64(), "reached": pa.int64()}
    )
    for split_bytes in range(1, size):
        element_keys, parsed_offset = [], 0
        for start, end in pairwise(
            [*osm_xml.split_offsets(file, size, split_bytes), size]
        ):
            if start >= parsed_offset:
                (batch,) = osm_xml.read_split(
                    file, size, start, end, split_bytes, schema
                )
                element_keys += [
                    (row["element_type"], row["id"])
                    for row in batch.to_pylist()
                    if row["id"]
                ]
                parsed_offset = max(
                    batch["reached"].drop_null().to_pylist(), default=end
                )
        assert sorted(element_keys) == [element[:2] for element in ELEMENTS]


def test_node_without_coordinates_does_not_invalidate_file():
    content = XML.replace(b" <way", b'<node id="7" version="2" visible="false"/><way')
    schema = pa.schema({"id": pa.int64(), "lon": pa.float64()})
    (batch,) = osm_xml.read_split(
        io.BytesIO(content), len(content), 0, len(content), 999, schema
    )
    assert (
        len(batch) == len(ELEMENTS) + 1 and {"id": 7, "lon": None} in batch.to_pylist()
    )


def test_empty_directory_returns_empty_dataframes(spark, tmp_path):
    assert [df.count() for df in read_extracts(spark, str(tmp_path))] == [0, 0]


def test_detects_truncation_at_any_offset_inside_pbf_block():
    boundaries = osm_pbf.split_offsets(io.BytesIO(PBF), len(PBF), 1)
    assert len(boundaries) == len(BLOCKS)
    for size in set(range(len(PBF))) - set(boundaries):
        with pytest.raises(ValueError, match="cut off"):
            list(osm_pbf.read_split(io.BytesIO(PBF[:size]), size, 0, size))
