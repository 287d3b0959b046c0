"""Great-circle distance calculations."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from crewledger.functions import ColumnOrName, as_column

# Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def great_circle_distance(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Compute the haversine distance between two points given in degrees."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unit must be one of {sorted(UNITS_PER_MILE)}, not {unit!r}")
    cos_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    half_chord = sqrt(
        _haversine(from_latitude, to_latitude)
        + cos_product * _haversine(from_longitude, to_longitude)
    )
    # Clamp to 1: for antipodal points, floating-point error can push the value outside the domain of asin.
    angle = 2 * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
    return angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit]


def _haversine(from_degrees: ColumnOrName, to_degrees: ColumnOrName) -> Column:
    return sin(radians(as_column(to_degrees) - as_column(from_degrees)) / 2) ** 2
