"""Great-circle distance, ray casting and point-to-segment distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    try_divide,
)

EARTH_RADIUS_KM = 6371.0


def is_finite(number: Column) -> Column:
    """Return whether a double is neither null, NaN nor infinite."""
    return number.isNotNull() & (F.abs(number) < float("inf"))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in kilometers between two points given in degrees."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def ray_crosses_edge(lat: Column, lon: Column, south: Column, north: Column) -> Column:
    """Return whether a point's eastward ray crosses the edge between two (lat, lon) vertices.

    Only the southern endpoint is inclusive, so a ray through a vertex is counted once.
    """
    fraction = try_divide(lat - south.lat, north.lat - south.lat)
    intersection_lon = south.lon + fraction * (north.lon - south.lon)
    return (south.lat <= lat) & (lat < north.lat) & (lon < intersection_lon)


def degrees_to_edge(lat: Column, lon: Column, start: Column, end: Column) -> Column:
    """Return the distance in degrees from a point to an edge, treating coordinates as planar."""
    edge_dy = end.lat - start.lat
    edge_dx = end.lon - start.lon
    dy, dx = lat - start.lat, lon - start.lon
    projection = try_divide(
        dy * edge_dy + dx * edge_dx, edge_dy * edge_dy + edge_dx * edge_dx
    )
    clamped = least(greatest(projection, lit(0.0)), lit(1.0))
    return sqrt(F.pow(dy - clamped * edge_dy, 2) + F.pow(dx - clamped * edge_dx, 2))
