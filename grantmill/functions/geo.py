"""Geospatial functions using a spherical Earth model. A point is a struct of `latitude` and `longitude` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantmill.functions.values import parse_decimal

EARTH_RADIUS_KM = 6371.0


def place(latitude_text: Column | str, longitude_text: Column | str) -> Column:
    """Parse coordinates into a point struct. Return null unless both are plain decimals within range."""
    latitude = parse_decimal(latitude_text)
    longitude = parse_decimal(longitude_text)
    is_valid = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return F.when(
        is_valid, F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def unit_vector(where: Column) -> Column:
    """Convert a point to an (`x`, `y`, `z`) unit vector struct, avoiding edge cases at the antimeridian and poles."""
    latitude = F.radians(where["latitude"])
    longitude = F.radians(where["longitude"])
    return F.struct(
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    )


def great_circle_km(left: Column, right: Column) -> Column:
    """Return the great-circle distance in km between two unit vectors. Equal vectors give exactly 0."""
    chord = F.hypot(
        F.hypot(left["x"] - right["x"], left["y"] - right["y"]), left["z"] - right["z"]
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))
