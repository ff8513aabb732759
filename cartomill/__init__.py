"""Map generalization on Spark: turns OpenStreetMap data into layers legible at small scales."""

from cartomill.layer import srid_of, with_geometry, with_srid
from cartomill.session import prepare
from cartomill.sources.store import Store

__all__ = ["Store", "prepare", "srid_of", "with_geometry", "with_srid"]
