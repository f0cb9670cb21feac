"""Great-circle distance between two points given in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres used for step distances.
EARTH_RADIUS_KM = 6371.009


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km: ``2R*asin(sqrt(h))`` with ``h`` capped at 1.

    The cap keeps antipodal points finite when rounding pushes ``h`` past 1.
    It is applied with ``when`` rather than ``least`` because ``least`` skips
    nulls, which would turn a missing point into half the globe.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dlat = (phi2 - phi1) / 2
    half_dlng = F.radians(lng2 - lng1) / 2
    h = F.pow(F.sin(half_dlat), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlng), 2)
    capped = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_km) * F.asin(F.sqrt(capped))


def globe_km(lat: Column, lng: Column) -> dict[str, Column]:
    """A point's kilometres from the earth's centre along three axes, which need no care at the poles or the date line."""
    a, b, km = F.radians(lat), F.radians(lng), F.lit(EARTH_RADIUS_KM)
    return {"x": km * F.cos(a) * F.cos(b), "y": km * F.cos(a) * F.sin(b), "z": km * F.sin(a)}
