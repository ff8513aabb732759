"""Spatially partition layers on disk so that map window queries can skip most of the data."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from cartomill.functions import cells
from cartomill.functions import geometry as geo
from cartomill.layer import srid_of


class MapWindow(NamedTuple):
    """An axis-aligned map extent with inclusive bounds."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def meets(self, bbox_column: str = "bbox") -> Column:
        """Return whether a bounding box intersects the window. Supports Parquet filter pushdown."""
        bbox = col(bbox_column)
        overlaps_x = (bbox["xmin"] <= float(self.xmax)) & (
            bbox["xmax"] >= float(self.xmin)
        )
        return (
            overlaps_x
            & (bbox["ymin"] <= float(self.ymax))
            & (bbox["ymax"] >= float(self.ymin))
        )

    def covers(self, bbox_column: str = "bbox") -> Column:
        """Return whether a bounding box lies entirely within the window."""
        bbox = col(bbox_column)
        covers_x = (bbox["xmin"] >= float(self.xmin)) & (
            bbox["xmax"] <= float(self.xmax)
        )
        return (
            covers_x
            & (bbox["ymin"] >= float(self.ymin))
            & (bbox["ymax"] <= float(self.ymax))
        )


def is_layer(df: DataFrame) -> bool:
    """Return whether a DataFrame has a ``geom`` column with a known SRID."""
    return "geom" in df.columns and srid_of(df) is not None


def partition_spatially(layer: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Add ``bbox`` and repartition into spatially compact, similarly sized partitions for writing.

    Partitions are ranges of a Hilbert curve, so they cover less area where the data is dense, and
    readers can skip them using Parquet statistics on ``bbox``. A hash distributes co-located
    features. Without ``n_partitions``, adaptive query execution sizes the partitions.
    """
    sort_keys = [cells.hilbert_index("geom"), xxhash64(layer.columns[0])]
    return (
        layer.repartitionByRange(*([n_partitions] if n_partitions else []), *sort_keys)
        .withColumns({"bbox": geo.bbox("geom"), "_place": sort_keys[0]})
        .sortWithinPartitions("_place")
        .drop("_place")
    )


def with_chunk(df: DataFrame) -> DataFrame:
    """Add ``chunk``, each row's source file name, to a DataFrame read directly from files."""
    return df.withColumn("chunk", col("_metadata.file_name"))


def compute_chunk_extents(layer: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the overall ``bbox`` for each ``chunk`` of a stored layer."""
    extent = struct(
        *(F.min(f"bbox.{bound}").alias(bound) for bound in ("xmin", "ymin")),
        *(F.max(f"bbox.{bound}").alias(bound) for bound in ("xmax", "ymax")),
    )
    return (
        with_chunk(layer)
        .groupBy("chunk")
        .agg(count("*").alias("n_rows"), extent.alias("bbox"))
    )


def filter_by_window(layer: DataFrame, window: MapWindow) -> DataFrame:
    """Return the features of a stored layer whose geometry intersects the window."""
    return layer.filter(window.meets() & geo.is_within("geom", geo.box(*window)))
