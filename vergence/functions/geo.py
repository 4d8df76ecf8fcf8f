"""Geographic distances using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from vergence.functions.columns import ColumnLike

EARTH_RADIUS_KM = 6371.0


def distance_km(
    lat_a: ColumnLike, lng_a: ColumnLike, lat_b: ColumnLike, lng_b: ColumnLike
) -> Column:
    """Return the great-circle distance between two points given in degrees (haversine formula)."""

    def haversine(start: ColumnLike, end: ColumnLike) -> Column:
        return F.sin((F.radians(end) - F.radians(start)) / 2) ** 2

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b)
    )
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def latitude_band(lat: str, height_km: float) -> Column:
    """Bucket latitudes into bands of ``height_km`` and return the band index.

    Points at most ``height_km`` apart fall in the same or adjacent bands, which turns a distance
    search into an equi-join.
    """
    return F.floor(F.col(lat) / math.degrees(height_km / EARTH_RADIUS_KM))
