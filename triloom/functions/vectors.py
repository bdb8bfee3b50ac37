"""Column functions for feature vectors and geographic coordinates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_vector(vector: Column | str, dimensions: int | None = None) -> Column:
    """Check that the vector is non-empty, contains only finite numbers and has length ``dimensions``, if given."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    is_valid = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)
    if dimensions is not None:
        is_valid = (F.size(vector) == dimensions) & is_valid
    return F.coalesce(is_valid, F.lit(False))


def is_float32_exact(vector: Column) -> Column:
    """Check that every element is exactly representable as a single-precision float."""
    return vector.cast("array<float>").cast("array<double>") == vector


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance, summed in index order, or null if the vector lengths differ."""
    squared_diffs = F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that the latitude and longitude, in degrees, are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def unit_vector(lat: Column, lon: Column) -> Column:
    """Convert a coordinate to a 3D unit vector, so that Euclidean distance preserves great-circle distance order."""
    lat, lon = F.radians(lat), F.radians(lon)
    return F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def great_circle_km(squared_chord: Column | str) -> Column:
    """Convert the squared distance between two `unit_vector` values to a great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(squared_chord) / 2, F.lit(1.0)))
