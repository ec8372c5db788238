"""Great-circle distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(from_lat: str, from_lng: str, to_lat: str, to_lng: str) -> Column:
    """Return the haversine distance in km between two points given in degrees; null if any coordinate is null."""
    lat_a, lng_a, lat_b, lng_b = map(radians, (from_lat, from_lng, to_lat, to_lng))
    haversine = _haversine(lat_b - lat_a) + cos(lat_a) * cos(lat_b) * _haversine(
        lng_b - lng_a
    )
    # Floating-point error can push the haversine just outside [0, 1]; abs() keeps sqrt() from returning NaN.
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def _haversine(angle: Column) -> Column:
    return F.pow(sin(angle / 2), 2)
