"""Distance, speed and detour expressions.

The native expressions are the default: they are Catalyst expressions and run
inside generated code.  :func:`haversine_km_udf` is a vectorised pandas UDF of
the same formula, kept as an independent second implementation that checks
the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Mean Earth radius used by the great-circle distance, in kilometres.
EARTH_RADIUS_KM = 6371.0
# Kilometres per mile as the reports apply it (1.60934, not 1.609344).
KM_PER_MILE = 1.60934
# Service-area box in degrees, bounds inclusive.
SERVICE_LATITUDE = (40.50, 40.95)
SERVICE_LONGITUDE = (-74.25, -73.70)
# A trip is a congestion candidate below this speed over at least this distance.
CONGESTION_MAX_KMH = 10.0
CONGESTION_MIN_KM = 1.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def miles_to_km(miles="trip_distance") -> Column:
    """Metered miles in kilometres, by the reports' factor."""
    return _col(miles) * F.lit(KM_PER_MILE)


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def haversine_km(
    lat1="pickup_latitude",
    lon1="pickup_longitude",
    lat2="dropoff_latitude",
    lon2="dropoff_longitude",
) -> Column:
    """Great-circle distance in km between two points given in degrees.

    a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2), clamped to [0, 1] so that
    rounding near antipodes cannot push it past 1; d = 2R · atan2(√a, √(1−a)).
    NULL when any coordinate is NULL, NaN or infinite.
    """
    la1, lo1, la2, lo2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(la1), F.radians(la2)
    half_dphi = F.radians(la2 - la1) / 2
    half_dlmb = F.radians(lo2 - lo1) / 2
    a = F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlmb), 2)
    # least/greatest skip NULLs, but the finiteness guard below already makes
    # the result NULL for any NULL or NaN input, so the clamp only meets
    # finite values.  It keeps the expression small: filters on the distance
    # are evaluated without common-subexpression elimination.
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    dist = F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
    finite = _finite(la1) & _finite(lo1) & _finite(la2) & _finite(lo2)
    return F.when(finite, dist)


def _make_haversine_udf():
    """Build the pandas UDF from a nested function.

    A nested function is serialised by value, so Spark's Python workers run
    it without importing this package; only numpy and pandas must be present.
    """
    radius = EARTH_RADIUS_KM

    def haversine(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
        la1, lo1, la2, lo2 = (np.asarray(v, dtype="float64") for v in (lat1, lon1, lat2, lon2))
        with np.errstate(invalid="ignore"):
            a = (
                np.sin(np.radians(la2 - la1) / 2) ** 2
                + np.cos(np.radians(la1)) * np.cos(np.radians(la2)) * np.sin(np.radians(lo2 - lo1) / 2) ** 2
            )
            a = np.clip(a, 0.0, 1.0)
            d = 2 * radius * np.arctan2(np.sqrt(a), np.sqrt(1.0 - a))
        ok = np.isfinite(la1) & np.isfinite(lo1) & np.isfinite(la2) & np.isfinite(lo2)
        return pd.Series(np.where(ok, d, np.nan)).where(lambda s: s.notna(), None)

    return F.pandas_udf(haversine, T.DoubleType())


# The great-circle distance as an Arrow-batched pandas UDF: same formula and
# clamping as haversine_km; a NULL or non-finite input gives NULL.
haversine_km_udf = _make_haversine_udf()


def speed_kmh(km: Column, hours: Column) -> Column:
    """Kilometres per hour; NULL when the duration is zero or NULL."""
    return F.try_divide(km, hours)


def duration_per_km(minutes: Column, km: Column) -> Column:
    """Minutes per metered kilometre; NULL when the distance is zero or NULL."""
    return F.try_divide(minutes, km)


def speed_and_pace(km: Column, hours: Column, minutes: Column | None = None) -> dict[str, Column]:
    """``speed_kmh`` and ``duration_per_km`` as named columns."""
    minutes = hours * F.lit(60.0) if minutes is None else minutes
    return {"speed_kmh": speed_kmh(km, hours), "duration_per_km": duration_per_km(minutes, km)}


def distance_gap_km(km: Column, great_circle_km: Column) -> Column:
    """Metered minus great-circle kilometres; negative when the meter under-reads."""
    return km - great_circle_km


def detour_ratio(km: Column, great_circle_km: Column) -> Column:
    """Metered over great-circle kilometres; NULL for a zero distance."""
    return F.try_divide(km, great_circle_km)


def detour_metrics(km: Column, great_circle_km: Column) -> dict[str, Column]:
    """``distance_gap_km`` and ``detour_ratio`` as named columns."""
    return {"distance_gap_km": distance_gap_km(km, great_circle_km), "detour_ratio": detour_ratio(km, great_circle_km)}


def congestion_flag(speed: Column, km: Column, max_kmh: float = CONGESTION_MAX_KMH, min_km: float = CONGESTION_MIN_KM) -> Column:
    """1 when the trip crawls (speed below ``max_kmh`` over at least ``min_km``), else 0."""
    return F.when((speed < F.lit(max_kmh)) & (km >= F.lit(min_km)), F.lit(1)).otherwise(F.lit(0))


def in_box(lat, lon, latitude=SERVICE_LATITUDE, longitude=SERVICE_LONGITUDE) -> Column:
    """Inside the box, bounds inclusive; NULL and NaN fail."""
    la, lo = _col(lat), _col(lon)
    cond = la.between(latitude[0], latitude[1]) & lo.between(longitude[0], longitude[1])
    # NaN sorts above every number in Spark, so it already fails the upper bound;
    # the explicit test keeps that independent of ordering rules.
    return F.coalesce(cond & ~F.isnan(la) & ~F.isnan(lo), F.lit(False))
