"""Coordinate conversions and distance calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    bround,
    cos,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0

# The origin of the Swiss national grid LV95 (Bern), in metres.
LV95_ORIGIN_EAST = 2_600_000
LV95_ORIGIN_NORTH = 1_200_000
# Bounding box of Switzerland, in degrees.
LONGITUDE_RANGE = (5.5, 11.0)
LATITUDE_RANGE = (45.5, 48.0)


def is_in_country(longitude: Column, latitude: Column) -> Column:
    """Check the Swiss bounding box, rejecting implausible values like (0, 0) or swapped axes."""
    return longitude.between(*LONGITUDE_RANGE) & latitude.between(*LATITUDE_RANGE)


def lv95_to_wgs84(east: Column, north: Column) -> dict[str, Column]:
    """Convert LV95 to `longitude` and `latitude` in degrees (six decimals) for `withColumns`.

    Uses the federal approximation formula, which is accurate to a few metres. The formula takes
    offsets from the origin in units of 1,000 km and returns angles in units of 10,000 arc seconds.
    """
    y = (east.cast("double") - LV95_ORIGIN_EAST) / 1e6
    x = (north.cast("double") - LV95_ORIGIN_NORTH) / 1e6
    angles = {
        "longitude": (
            2.6779094
            + 4.728982 * y
            + 0.791484 * y * x
            + 0.1306 * y * x**2
            - 0.0436 * y**3
        ),
        "latitude": (
            16.9023892
            + 3.238272 * x
            - 0.270978 * y**2
            - 0.002528 * x**2
            - 0.0447 * y**2 * x
            - 0.0140 * x**3
        ),
    }
    return {name: bround(angle * 100 / 36, 6) for name, angle in angles.items()}


def haversine_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two structs with `longitude` and `latitude`."""
    sin_half_dlon = sin(radians(b["longitude"] - a["longitude"]) / 2)
    sin_half_dlat = sin(radians(b["latitude"] - a["latitude"]) / 2)
    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    half_chord = sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
    # Rounding can push `half_chord` above 1 for antipodes. `least` would also turn null into 1.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(half_chord), asin(lit(1.0)))


def make_point(longitude: Column, latitude: Column) -> Column:
    """Build a struct of longitude, latitude and Cartesian coordinates `x`, `y` and `z` in km.

    Cartesian coordinates need no special handling at the poles or the antimeridian, and Euclidean
    distance never exceeds great-circle distance. The origin is offset to keep them non-negative.
    """
    lon_rad = radians(longitude)
    lat_rad = radians(latitude)
    unit_vector = {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }
    return struct(
        longitude.alias("longitude"),
        latitude.alias("latitude"),
        *(
            ((value + 1) * EARTH_RADIUS_KM).alias(axis)
            for axis, value in unit_vector.items()
        ),
    )
