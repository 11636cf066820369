"""Spherical geometry helpers.

Spatial searches map points onto the unit sphere and compare squared Euclidean (chord) distances.
These give the same ordering as great-circle distances, need no per-pair trigonometry, and
have no special cases at the poles or the antimeridian.
"""

import math

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates_sql(
    latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """Return SQL checking that coordinates are in range and not the (0, 0) placeholder. Never evaluates to null."""
    in_range = f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
    return f"coalesce({in_range} AND ({latitude} != 0 OR {longitude} != 0), false)"


def unit_vector_sql(prefix: str = "") -> list[str]:
    """Return SQL expressions converting `latitude` and `longitude` to prefixed x, y and z unit vector columns."""
    lat_rad = "radians(latitude)"
    lon_rad = "radians(longitude)"
    components = (
        f"cos({lat_rad}) * cos({lon_rad})",
        f"cos({lat_rad}) * sin({lon_rad})",
        f"sin({lat_rad})",
    )
    return [
        f"{component} AS {prefix}{axis}" for axis, component in zip(AXES, components)
    ]


def km_to_chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)


def squared_chord_sql(left_prefix: str, right_prefix: str) -> str:
    """Return SQL for the squared chord distance between two unit vectors, given their column prefixes."""
    return (
        "("
        + " + ".join(
            f"({left_prefix}{axis} - {right_prefix}{axis}) * ({left_prefix}{axis} - {right_prefix}{axis})"
            for axis in AXES
        )
        + ")"
    )


def great_circle_km_sql(squared_chord: str) -> str:
    return f"({2 * EARTH_RADIUS_KM}D * asin(least(sqrt({squared_chord}) / 2, 1D)))"
