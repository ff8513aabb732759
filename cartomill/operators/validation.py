"""Data quality checks for layers: geometry validity, geometry types, keys and duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from cartomill.execution import materialize, evaluate_once
from cartomill.functions import geometry as geo
from cartomill.layer import common_srid, srid_of
from cartomill.operators.cluster import with_group_totals


def with_reject_reason(layer: DataFrame) -> DataFrame:
    """Add ``reason``: ``null``, ``empty`` or ``invalid`` for rejected geometries, otherwise null."""
    return layer.withColumn("reason", evaluate_once(geo.defect("geom")))


def filter_valid(layer: DataFrame) -> DataFrame:
    """Return the features whose geometry is non-null, non-empty and valid."""
    return with_reject_reason(layer).filter(col("reason").isNull()).drop("reason")


def split_by_validity(layer: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid features, and rejected ones with a ``reason``. Validates each geometry once."""
    validated = materialize(with_reject_reason(layer))
    return validated.filter(col("reason").isNull()).drop("reason"), validated.filter(
        col("reason").isNotNull()
    )


def drop_empty(layer: DataFrame) -> DataFrame:
    """Drop null and empty geometries without checking validity."""
    return layer.filter(geo.n_points("geom") > 0)


def require_geometry(
    layer: DataFrame, types: Sequence[str], srid: int | None
) -> DataFrame:
    """Enforce a layer's geometry types and SRID, and record them in the column metadata.

    An SRID mismatch raises immediately; an unexpected geometry type fails the job that reads it.
    """
    srid = common_srid(srid_of(layer), srid)
    actual_type = geo.type_name("geom")
    message = concat(lit(f"Expected {' or '.join(types)} but found "), actual_type)
    validated = when(~actual_type.isin(*types), raise_error(message)).otherwise(
        col("geom")
    )
    metadata = {"srid": srid, "geometry_types": list(types)}
    return layer.withColumn("geom", validated).withMetadata("geom", metadata)


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return null or duplicate values of ``key``, with their row count in ``n_rows``."""
    has_null_key = reduce(or_, map(isnull, key))
    key_counts = df.groupBy(*key).agg(count("*").alias("n_rows"))
    return key_counts.filter((col("n_rows") > 1) | has_null_key)


def find_duplicate_areas(layer: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the areas that are spatially equal to one with a smaller ``fid``.

    ``kept_fid`` is the smallest fid among the ``n_copies`` equal areas. Geometries are grouped by a
    digest of their canonical form, which avoids pairwise comparisons.
    """
    dedup_key = struct(*within, geo.digest(geo.canonical("geom")).alias("digest"))
    digests = materialize(layer.select(*within, "fid", dedup_key.alias("ground")))
    return (
        with_group_totals(digests, "ground", kept_fid=F.min("fid"), n_copies=count("*"))
        .filter(col("fid") > col("kept_fid"))
        .drop("ground")
    )
