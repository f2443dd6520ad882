"""Geographic column expressions: great-circle distance, grid cells, boxes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Default landmark box: the palace square in the centre of the main city,
# half-width 0.005 degrees on both axes.
BOX_LAT = 39.916
BOX_LON = 116.397
BOX_HALF_WIDTH = 0.005


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km on a 6371 km sphere, atan2 form.

    The haversine term is clamped to [0, 1] so that rounding near antipodes
    can never make a square root argument negative. NULL in, NULL out.
    """
    lat1, lon1, lat2, lon2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    d_lat = F.radians(lat2 - lat1)
    d_lon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(d_lat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin(d_lon / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    c = F.lit(2.0) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    return F.lit(EARTH_RADIUS_KM) * c


def grid_cell(coord, cell: float) -> Column:
    """Index of the grid cell of a coordinate: floor(coord / cell) as bigint."""
    return F.floor(_col(coord).cast("double") / F.lit(float(cell))).cast("bigint")


def in_box(
    lat="latitude",
    lon="longitude",
    lat0: float = BOX_LAT,
    lon0: float = BOX_LON,
    d: float = BOX_HALF_WIDTH,
) -> Column:
    """Strictly inside the box abs(lat - lat0) < d and abs(lon - lon0) < d."""
    lat, lon = _col(lat), _col(lon)
    return (F.abs(lat - F.lit(lat0)) < F.lit(d)) & (F.abs(lon - F.lit(lon0)) < F.lit(d))


def box_prefilter(
    lat="latitude",
    lon="longitude",
    lat0: float = BOX_LAT,
    lon0: float = BOX_LON,
    d: float = BOX_HALF_WIDTH,
) -> Column:
    """A slightly wider plain range around the box.

    Unlike the exact `abs` test it is pushed into the Parquet scan, so row
    groups far from the box are skipped; the exact test still decides.
    """
    lat, lon = _col(lat), _col(lon)
    pad = d * 1.001 + 1e-9
    return (
        (lat > F.lit(lat0 - pad))
        & (lat < F.lit(lat0 + pad))
        & (lon > F.lit(lon0 - pad))
        & (lon < F.lit(lon0 + pad))
    )
