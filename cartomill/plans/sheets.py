"""Clip layers to square map sheets and export them as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from cartomill.functions import cells
from cartomill.layer import srid_of
from cartomill.sources.ewkt import as_ewkt
from cartomill.sources.store import Store

SHEET_SIZE = 10_000

_PARTITION_COLUMNS = ("layer", "sheet_x", "sheet_y")


def export_sheets(areas: DataFrame, store: Store, size: int = SHEET_SIZE) -> DataFrame:
    """Overwrite the ``sheets`` export: JSON Lines with ``ewkt``, partitioned by layer and sheet.

    ``areas`` must have valid geometries and a ``layer`` column. A geometry that only touches a
    sheet's boundary produces no row for that sheet.
    """
    attributes = [column for column in areas.columns if column != "geom"]
    clipped_df = areas.select(
        *attributes, inline(cells.clip_to_tiles("geom", size)).alias("sheet", "piece")
    )
    output_df = clipped_df.select(
        *attributes,
        col("sheet.x").cast("int").alias("sheet_x"),
        col("sheet.y").cast("int").alias("sheet_y"),
        as_ewkt("piece", srid_of(areas)).alias("ewkt"),
    )
    # Rebalance to limit files per partition while splitting skewed sheets (cities) across tasks.
    return store.export(
        "sheets", output_df.hint("rebalance", *_PARTITION_COLUMNS), _PARTITION_COLUMNS
    )
