"""Distance calculations on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def distance_m(first: Column, second: Column) -> Column:
    """Return the great-circle distance in whole metres between two latitude/longitude structs."""

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(second[field] - first[field]) / 2), 2)

    cos_product = F.cos(F.radians(first["latitude"])) * F.cos(
        F.radians(second["latitude"])
    )
    hav_angle = F.greatest(
        haversine("latitude") + cos_product * haversine("longitude"), F.lit(0.0)
    )
    return chord_to_metres(2 * EARTH_RADIUS_M * F.sqrt(hav_angle))


def chord_to_metres(chord: Column) -> Column:
    """Convert a chord length in metres to a great-circle distance in whole metres."""
    half_angle = F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    return F.floor(2 * EARTH_RADIUS_M * half_angle + 0.5)


def metres_to_chord(metres: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(metres / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def position(latitude: Column, longitude: Column) -> Column:
    """Return Earth-centred Cartesian coordinates as a struct of x, y and z in metres."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(lat_rad)
    coords = [
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_M * F.sin(lat_rad),
    ]
    return F.struct(*[coord.alias(axis) for axis, coord in zip(AXES, coords)])
