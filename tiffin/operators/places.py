"""Points on the globe: distances, and grid cells that bring near points together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.functions.expressions import col

EARTH_RADIUS_KM = 6371.0
# Cells are made a little larger than needed, so rounding cannot put a neighbour two cells away.
MARGIN = 1.0001


def known_place(lat, lon) -> Column:
    """Both coordinates given and possible."""
    return F.coalesce(col(lat).between(-90, 90) & col(lon).between(-180, 180), F.lit(False))


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance of two known places."""
    a1, o1, a2, o2 = (F.radians(col(c).cast("double")) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((a2 - a1) / 2), 2) + F.cos(a1) * F.cos(a2) * F.pow(F.sin((o2 - o1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


class Grid:
    """Cells such that places at most ``km`` apart lie in the same cell or in neighbouring ones.

    Bands of latitude are ``km`` high. Each is cut into as many cells as leave
    them ``km`` wide at the band's neighbour closer to the pole; next to the
    poles that is a single one. The last cell of a band borders on the first.
    """

    def __init__(self, km: float):
        self.km = km
        self.height = math.degrees(km / EARTH_RADIUS_KM) * MARGIN

    def band(self, lat) -> Column:
        return F.floor((col(lat).cast("double") + 90) / self.height)

    def _cells(self, band: Column) -> Column:
        """Number of cells in a band."""
        nearest_pole = F.greatest(F.abs((band - 1) * self.height - 90), F.abs((band + 2) * self.height - 90))
        across = math.sin(self.km / (2 * EARTH_RADIUS_KM)) / F.greatest(F.cos(F.radians(F.least(nearest_pole, F.lit(90.0)))), F.lit(1e-12))
        return F.greatest(F.floor(math.pi / (F.asin(F.least(across, F.lit(1.0))) * MARGIN)), F.lit(1))

    def cell(self, lon, band: Column) -> Column:
        n = self._cells(band)
        return F.pmod(F.floor((col(lon).cast("double") + 180) / 360 * n), n)

    def with_cell(self, df: DataFrame, lat: str, lon: str) -> DataFrame:
        """Add the place's own ``band`` and ``cell``."""
        return df.withColumn("band", self.band(lat)).withColumn("cell", self.cell(lon, F.col("band")))

    def with_neighbours(self, df: DataFrame, lat: str, lon: str) -> DataFrame:
        """Repeat each row once for every ``band`` and ``cell`` within ``km`` of it."""
        bands = df.withColumn("band", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda i: self.band(lat) + i)))
        around = F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda i: F.pmod(self.cell(lon, F.col("band")) + i, self._cells(F.col("band"))))
        return bands.withColumn("cell", F.explode(F.array_distinct(around)))
