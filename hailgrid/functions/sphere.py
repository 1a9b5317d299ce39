"""Distance calculations using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

EARTH_RADIUS_METRES = 6_371_008.8


def great_circle_distance_metres(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two structs with `lat` and `lng` in degrees."""

    def haversine(field: str) -> Column:
        return sin(radians(start[field] - end[field]) / 2) ** 2

    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    hav = haversine("lat") + cos_lat_product * haversine("lng")
    return 2 * EARTH_RADIUS_METRES * atan2(sqrt(F.abs(hav)), sqrt(F.abs(1 - hav)))
