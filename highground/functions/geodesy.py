"""Distance and area expressions for a spherical Earth."""

from __future__ import annotations

import math

from highground.functions.sql import double

EARTH_RADIUS_KM = 6371


def unit_vector(lat: str = "lat", lon: str = "lon") -> tuple[str, str, str]:
    """Return the Cartesian coordinates of a position on the unit sphere."""
    return (
        f"cos(radians({lat})) * cos(radians({lon}))",
        f"cos(radians({lat})) * sin(radians({lon}))",
        f"sin(radians({lat}))",
    )


def chord_to_km(chord: str) -> str:
    """Convert the chord length between two unit vectors to a great-circle distance in kilometres."""
    return f"({2 * EARTH_RADIUS_KM} * asin(IF({chord} > 2, 1, {chord} / 2)))"


def square_degrees_to_km2(square_degrees: float, lat: str = "lat") -> str:
    """Convert a small area at the given latitude from square degrees to square kilometres."""
    return f"({double(square_degrees * math.radians(EARTH_RADIUS_KM) ** 2)} * cos(radians({lat})))"


def great_circle_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Return the great-circle distance between two positions, using the haversine formula."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    return chord_to_km(f"(2 * sqrt({lat_term} + {lon_term}))")
