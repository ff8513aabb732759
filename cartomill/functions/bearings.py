"""Column functions for bearings. Azimuths are degrees clockwise from north, in [0, 360)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import atan2, cos, degrees, hypot, radians, sin, when


def azimuth(dx: Column, dy: Column) -> Column:
    """Return the azimuth of the vector ``dx, dy``, or null if it has zero length."""
    return when(hypot(dx, dy) > 0, (degrees(atan2(dx, dy)) + 360) % 360)


def destination_point(
    x: Column, y: Column, distance: Column, heading: Column
) -> tuple[Column, Column]:
    """Return the coordinates ``distance`` metres from ``x, y`` along the azimuth ``heading``."""
    angle = radians(heading)
    return x + distance * sin(angle), y + distance * cos(angle)
