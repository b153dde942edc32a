"""Geospatial column expressions. Coordinates are in degrees."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from atalaya.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

LatLon = tuple[ColumnOrName, ColumnOrName]


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
        """Return whether the point is inside the bounding box."""
        in_latitude_range = as_column(latitude).between(self.south, self.north)
        return in_latitude_range & as_column(longitude).between(self.west, self.east)


def unit_vector(position: LatLon) -> dict[str, Column]:
    """Convert (latitude, longitude) to Cartesian ``x``, ``y`` and ``z`` on the unit sphere."""
    latitude, longitude = map(F.radians, position)
    cos_latitude = F.cos(latitude)
    return {
        "x": cos_latitude * F.cos(longitude),
        "y": cos_latitude * F.sin(longitude),
        "z": F.sin(latitude),
    }


def haversine(origin: LatLon, target: LatLon) -> Column:
    """Return the haversine (0 to 1) of the angle between two (latitude, longitude) pairs."""
    lat_a, lon_a, lat_b, lon_b = map(as_column, (*origin, *target))
    lat_term, lon_term = (
        F.sin(F.radians(delta) / 2) for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    return lat_term**2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term**2


def great_circle_km(origin: LatLon, target: LatLon) -> Column:
    """Return the great-circle distance in km between two (latitude, longitude) pairs."""
    # Floating-point error can push the haversine of antipodal points slightly above 1.
    half_chord = F.sqrt(F.abs(haversine(origin, target))) * math.nextafter(1, 0)
    return 2 * EARTH_RADIUS_KM * F.asin(half_chord)
