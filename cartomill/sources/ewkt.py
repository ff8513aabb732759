"""Parse, validate and write EWKT: ``SRID=n;`` followed by two-dimensional well-known text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from cartomill.execution import evaluate_once
from cartomill.functions import geometry as geo
from cartomill.operators.validation import require_geometry
from cartomill.sources.tables import MAP_SRID

AREA_TYPES = ("POLYGON", "MULTIPOLYGON")


def _list_of(item: str, min_items: int = 1) -> str:
    return rf"\s*+\({item}(?:,{item}){{{min_items - 1},}}+\)\s*+"


def _or_empty(body: str) -> str:
    return rf"(?:{body}|\s*+\bEMPTY\s*+)"


# JTS's reader would also accept Z coordinates, trailing text and three-point rings. Possessive
# quantifiers keep matching linear and avoid stack overflows on very long strings.
_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:E[+-]?+\d++)?+"
_PAIR = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_POINT = _or_empty(rf"\s*+\({_PAIR}\)\s*+")
_LINE = _or_empty(_list_of(_PAIR, 2))
_POLYGON = _or_empty(_list_of(_list_of(_PAIR, 4)))
_BODIES = {
    "POINT": _POINT,
    "LINESTRING": _LINE,
    "POLYGON": _POLYGON,
    "MULTIPOINT": _or_empty(f"{_list_of(_PAIR)}|{_list_of(_POINT)}"),
    "MULTILINESTRING": _or_empty(_list_of(_LINE)),
    "MULTIPOLYGON": _or_empty(_list_of(_POLYGON)),
}
_PREFIX = r"(?i)\A\s*+SRID=(\d{1,9});"
_WELL_FORMED = (
    rf"{_PREFIX}\s*+(?:{'|'.join(name + body for name, body in _BODIES.items())})\z"
)


def load_ewkt(df: DataFrame, column: str = "ewkt") -> DataFrame:
    """Parse EWKT, adding ``status``, ``srid`` and ``geom``. Malformed input never fails the job.

    ``status`` is ``missing`` (null or blank), ``no_srid``, ``bad_text`` or ``ok``. ``srid`` and
    ``geom`` are null unless it is ``ok``. Geometry validity is not checked.
    """
    text = col("_text")
    geom = when(text.rlike(_WELL_FORMED), geo.from_text(substring_index(text, ";", -1)))
    status = (
        when(isnotnull("geom"), "ok")
        .when(text.rlike(_PREFIX), "bad_text")
        .when(text.rlike(r"\S"), "no_srid")
        .otherwise("missing")
    )
    srid = when(isnotnull("geom"), regexp_extract(text, _PREFIX, 1).cast("int"))
    return (
        df.withColumn(
            "_text", regexp_replace(column, r"[\p{IsWhite_Space}&&[^ ]]", " ")
        )
        .withColumn("geom", evaluate_once(geom))
        .withColumns({"status": status, "srid": srid})
        .drop("_text")
    )


def check_ewkt(
    df: DataFrame, types: Sequence[str] = AREA_TYPES, srid: int = MAP_SRID
) -> DataFrame:
    """Parse EWKT and validate it against the given geometry types and SRID.

    The added ``verdict`` is the first that applies: ``unreadable``, ``wrong_srid``, ``wrong_type``,
    ``empty``, ``invalid`` or ``ok``. Geometries are not reprojected or repaired.
    """
    verdict = (
        when(isnull("geom"), "unreadable")
        .when(col("srid") != srid, "wrong_srid")
        .when(~geo.type_name("geom").isin(*types), "wrong_type")
        .otherwise(coalesce(geo.defect("geom"), lit("ok")))
    )
    return (
        load_ewkt(df)
        .withColumn("verdict", evaluate_once(verdict))
        .drop("status", "srid")
    )


def filter_accepted_shapes(
    checked_df: DataFrame, types: Sequence[str] = AREA_TYPES, srid: int = MAP_SRID
) -> DataFrame:
    """Return the rows that passed ``check_ewkt`` as a layer that records its types and SRID."""
    return require_geometry(
        checked_df.filter(col("verdict") == "ok").drop("ewkt", "verdict"), types, srid
    )


def filter_rejected_shapes(checked_df: DataFrame) -> DataFrame:
    """Return the rows that failed ``check_ewkt``, with their original text and verdict."""
    return checked_df.filter(col("verdict") != "ok").drop("geom")


def as_ewkt(geom: Column | str, srid: int) -> Column:
    """Serialize a geometry to EWKT that round-trips losslessly through ``load_ewkt``."""
    return concat(lit(f"SRID={srid};"), geo.as_text(geom))
