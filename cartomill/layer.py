"""The layer model: a DataFrame with a WKB column ``geom`` whose metadata stores its SRID."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame

Arguments = ParamSpec("Arguments")


class SridMismatchError(ValueError):
    """Raised when combining layers with different SRIDs. Reprojection is never implicit."""


def srid_of(layer: DataFrame, geom: str = "geom") -> int | None:
    """Return the SRID from a geometry column's metadata, or None if it is not set."""
    return layer.schema[geom].metadata.get("srid")


def with_srid(layer: DataFrame, srid: int | None, geom: str = "geom") -> DataFrame:
    """Set the SRID in a geometry column's metadata without transforming its coordinates."""
    if srid is None or srid_of(layer, geom) == srid:
        return layer
    return layer.withMetadata(geom, {**layer.schema[geom].metadata, "srid": srid})


def common_srid(*srids: int | None) -> int | None:
    """Return the common SRID, ignoring None. Raise ``SridMismatchError`` if the SRIDs differ."""
    known_srids = set(srids) - {None}
    if len(known_srids) > 1:
        raise SridMismatchError(f"Expected one SRID but found {sorted(known_srids)}")
    return known_srids.pop() if known_srids else None


def keeps_srid(
    operator: Callable[Concatenate[DataFrame, Arguments], DataFrame],
) -> Callable[Concatenate[DataFrame, Arguments], DataFrame]:
    """Decorate an operator so that its result inherits the SRID of its first argument."""

    @wraps(operator)
    def wrapper(
        layer: DataFrame, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> DataFrame:
        return with_srid(operator(layer, *args, **kwargs), srid_of(layer))

    return wrapper


@keeps_srid
def with_geometry(layer: DataFrame, shape: Column) -> DataFrame:
    """Replace each feature's geometry with ``shape``, e.g. ``geometry.offset("geom", [10])``."""
    return layer.withColumn("geom", shape)
