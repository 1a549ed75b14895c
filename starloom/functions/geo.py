"""Convert grid coordinates from metres to degrees with the inverse Transverse Mercator projection.

Uses the third-order Krueger series, which is accurate to a millimetre; see C. F. F. Karney,
"Transverse Mercator with an accuracy of a few nanometers", Journal of Geodesy 85 (2011).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grid:
    """A Transverse Mercator grid, with inclusive bounds for valid coordinates."""

    semi_major_axis: float
    semi_minor_axis: float
    scale: float
    origin_latitude: float
    origin_longitude: float
    false_easting: int
    false_northing: int
    eastings: tuple[int, int]
    northings: tuple[int, int]

    def covers(self) -> Column:
        """Check whether a row's numeric ``eastings`` and ``northings`` are within bounds."""
        return F.col("eastings").between(*self.eastings) & F.col("northings").between(
            *self.northings
        )


# The British National Grid on the OSGB36 datum. Postcode lists use 0 for missing coordinates.
NATIONAL_GRID = Grid(
    semi_major_axis=6377563.396,
    semi_minor_axis=6356256.909,
    scale=0.9996012717,
    origin_latitude=49.0,
    origin_longitude=-2.0,
    false_easting=400_000,
    false_northing=-100_000,
    eastings=(1, 700_000),
    northings=(1, 1_300_000),
)

# UTM zone 30 north on WGS84. National Grid coordinates interpreted as UTM map near the equator.
UTM_ZONE_30 = Grid(
    semi_major_axis=6378137.0,
    semi_minor_axis=6356752.314245,
    scale=0.9996,
    origin_latitude=0.0,
    origin_longitude=-3.0,
    false_easting=500_000,
    false_northing=0,
    eastings=(100_000, 999_999),
    northings=(0, 10_000_000),
)

GRIDS = {"national": NATIONAL_GRID, "utm30": UTM_ZONE_30}


def with_lat_lon(points: DataFrame, grid: Grid) -> DataFrame:
    """Add ``latitude`` and ``longitude`` to rows with numeric ``eastings`` and ``northings``."""
    a, b = grid.semi_major_axis, grid.semi_minor_axis
    n = (a - b) / (a + b)
    radius = grid.scale * (a + b) / 2 * (1 + n**2 / 4 + n**4 / 64)
    rectifying_coeffs = (-3 * n / 2 + 9 * n**3 / 16, 15 * n**2 / 16, -35 * n**3 / 48)
    spherical_coeffs = (
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96,
        n**2 / 48 + n**3 / 15,
        17 * n**3 / 480,
    )
    geodetic_coeffs = (
        2 * n - 2 * n**2 / 3 - 2 * n**3,
        7 * n**2 / 3 - 8 * n**3 / 5,
        56 * n**3 / 15,
    )

    phi = math.radians(grid.origin_latitude)
    origin_xi = phi + sum(
        c * math.sin(2 * j * phi) for j, c in enumerate(rectifying_coeffs, 1)
    )

    steps = [
        {
            "_xi": f"(double(northings) - ({grid.false_northing})) / {radius}D + {origin_xi}D",
            "_eta": f"(double(eastings) - ({grid.false_easting})) / {radius}D",
        },
        {
            "_xi": "_xi - "
            + _build_series_sql(spherical_coeffs, "sin({k} * _xi) * cosh({k} * _eta)"),
            "_eta": "_eta - "
            + _build_series_sql(spherical_coeffs, "cos({k} * _xi) * sinh({k} * _eta)"),
        },
        {"_chi": "asin(sin(_xi) / cosh(_eta))"},
        {
            "latitude": f"degrees(_chi + {_build_series_sql(geodetic_coeffs, 'sin({k} * _chi)')})",
            "longitude": f"{grid.origin_longitude}D + degrees(atan2(sinh(_eta), cos(_xi)))",
        },
    ]
    for step in steps:
        points = points.withColumns(
            {name: F.expr(formula) for name, formula in step.items()}
        )
    return points.drop("_xi", "_eta", "_chi")


def _build_series_sql(coefficients: Sequence[float], harmonic: str) -> str:
    """Build SQL that sums each coefficient times the harmonic at k = 2, 4, 6 and so on."""
    terms = (
        f"{c}D * {harmonic.format(k=2 * j)}" for j, c in enumerate(coefficients, 1)
    )
    return f"({' + '.join(terms)})"
