"""Trip measures: duration in minutes and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the haversine formula.
EARTH_RADIUS_KM = 6371.0


def duration_minutes(seconds: Column) -> Column:
    """Seconds divided by 60, keeping the fraction."""
    return seconds.cast("double") / F.lit(60.0)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; NULL when any coordinate is NULL.

    ``h`` is capped at 1 with an explicit ``when`` (``least`` would turn a NULL
    into 1) so rounding can never push ``asin`` outside its domain.
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    d_phi = F.radians(lat2 - lat1)
    d_lambda = F.radians(lon2 - lon1)
    h = F.pow(F.sin(d_phi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(d_lambda / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))
