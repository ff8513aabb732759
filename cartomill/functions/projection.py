"""Project WGS 84 degrees to UTM metres with column expressions (Krueger series, Karney 2011)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import atan2, atanh, col, cos, cosh, radians, sin, sinh, sqrt

# WGS 84 ellipsoid parameters and UTM grid constants.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257223563
CENTRAL_SCALE = 0.9996
FALSE_EASTING = 500_000.0
SOUTHERN_FALSE_NORTHING = 10_000_000.0

# Krueger series coefficients alpha 1 to 6, each a polynomial in the third flattening (n to n**6).
_ALPHA_POLYNOMIALS = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (0, 13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (0, 0, 61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (0, 0, 0, 49561 / 161280, -179 / 168, 6601661 / 7257600),
    (0, 0, 0, 0, 34729 / 80640, -3418889 / 1995840),
    (0, 0, 0, 0, 0, 212378941 / 319334400),
)

_THIRD_FLATTENING = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_RADIUS = (
    CENTRAL_SCALE
    * SEMI_MAJOR_AXIS
    / (1 + _THIRD_FLATTENING)
    * (
        1
        + _THIRD_FLATTENING**2 / 4
        + _THIRD_FLATTENING**4 / 64
        + _THIRD_FLATTENING**6 / 256
    )
)
_ALPHAS = [
    sum(factor * _THIRD_FLATTENING**power for power, factor in enumerate(polynomial, 1))
    for polynomial in _ALPHA_POLYNOMIALS
]


def project_to_utm(positions: DataFrame, srid: int) -> DataFrame:
    """Add the UTM coordinates ``x`` and ``y``, computed from ``lon`` and ``lat``.

    ``srid`` selects the zone: 32601 to 32660 in the north, 32701 to 32760 in the south. Positions
    outside the zone's bounds are still projected into that zone.
    """
    hemisphere, zone = divmod(srid, 100)
    if hemisphere not in (326, 327) or not 1 <= zone <= 60:
        raise ValueError(f"EPSG:{srid} is not a WGS 84 UTM zone")
    false_northing = SOUTHERN_FALSE_NORTHING if hemisphere == 327 else 0.0
    sin_lat = sin(radians("lat"))
    delta_lon = radians(col("lon") - (6 * zone - 183))
    tan_conformal_lat = sinh(
        atanh(sin_lat) - _ECCENTRICITY * atanh(_ECCENTRICITY * sin_lat)
    )
    spherical_coords = {
        "_xi": atan2("_tangent", cos(delta_lon)),
        "_eta": atanh(sin(delta_lon) / sqrt(1 + col("_tangent") * col("_tangent"))),
    }
    xi, eta = col("_xi"), col("_eta")
    terms = [
        (alpha, 2 * order * xi, 2 * order * eta)
        for order, alpha in enumerate(_ALPHAS, 1)
    ]
    east = eta + sum(
        alpha * cos(xi_arg) * sinh(eta_arg) for alpha, xi_arg, eta_arg in terms
    )
    north = xi + sum(
        alpha * sin(xi_arg) * cosh(eta_arg) for alpha, xi_arg, eta_arg in terms
    )
    return (
        positions.withColumn("_tangent", tan_conformal_lat)
        .withColumns(spherical_coords)
        .withColumns(
            {"x": FALSE_EASTING + _RADIUS * east, "y": false_northing + _RADIUS * north}
        )
        .drop("_tangent", *spherical_coords)
    )
