"""Row filters: the different notions of a usable trip.

Each returns the input rows unchanged (all columns, repeats kept).  A NULL in
a tested value fails the test.  Plain comparisons on stored columns are pushed
into the Parquet scan by Catalyst; tests on ``hour(...)`` or ``dayofmonth(...)``
are evaluated after the scan unless the table stores those parts, which is
why the window filters accept stored ``pickup_hour``/``pickup_day`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.functions import geo
from tripframe.functions import temporal as tm
from tripframe.schemas import DROPOFF, PICKUP

DEMAND_DAYS = (11, 12, 13)
MOTION_HOURS = (11, 12, 13)
MIN_DISPLACEMENT_KM = 0.2


def _hour(df: DataFrame, hour_col: str | None) -> Column:
    if hour_col is not None:
        return F.col(hour_col)
    return tm.pickup_hour()


def _day(df: DataFrame, day_col: str | None) -> Column:
    if day_col is not None:
        return F.col(day_col)
    return tm.pickup_day()


def complete_timestamps() -> Column:
    return F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()


def in_hour_window(trips: DataFrame, year: int, start_hour: int, length: int = 4, hour_col: str | None = None) -> DataFrame:
    """Pickups in ``year`` and in ``length`` consecutive hours from ``start_hour``.

    The window wraps at midnight: start 22 gives 22, 23, 0, 1.
    """
    hours = tm.hour_window(start_hour, length)
    return trips.where((tm.pickup_year() == F.lit(int(year))) & _hour(trips, hour_col).isin(hours))


def in_day_window(trips: DataFrame, start_day: int, length: int = 3, day_col: str | None = None) -> DataFrame:
    """Pickups on ``length`` consecutive days of the month, in every month and year."""
    days = tm.day_window(start_day, length)
    return trips.where(_day(trips, day_col).isin(days))


def valid_demand_trips(trips: DataFrame, days: Sequence[int] = DEMAND_DAYS, day_col: str | None = None) -> DataFrame:
    """Trips the demand reports count.

    Both timestamps present, positive whole-second duration, positive distance
    and positive total, picked up on one of ``days`` of the month.  There is no
    year test.
    """
    return trips.where(
        complete_timestamps()
        & (tm.duration_minutes() > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("total_amount") > 0)
        & _day(trips, day_col).isin([int(d) for d in days])
    )


def moving_trips(trips: DataFrame) -> DataFrame:
    """Both timestamps, positive duration and positive metered distance."""
    return trips.where(complete_timestamps() & (tm.duration_minutes() > 0) & (F.col("trip_distance") > 0))


def valid_motion_trips(trips: DataFrame, hours: Sequence[int] | None = MOTION_HOURS, hour_col: str | None = None) -> DataFrame:
    """Trips the mobility report starts from: :func:`moving_trips` in ``hours``.

    ``hours=None`` keeps every hour.  No test on amounts or year.
    """
    out = moving_trips(trips)
    if hours is not None:
        out = out.where(_hour(trips, hour_col).isin([int(h) for h in hours]))
    return out


def within_bounding_box(trips: DataFrame, latitude=geo.SERVICE_LATITUDE, longitude=geo.SERVICE_LONGITUDE) -> DataFrame:
    """Both pickup and dropoff inside the box, bounds inclusive."""
    return trips.where(
        geo.in_box("pickup_latitude", "pickup_longitude", latitude, longitude)
        & geo.in_box("dropoff_latitude", "dropoff_longitude", latitude, longitude)
    )


def min_displacement(trips: DataFrame, km: float = MIN_DISPLACEMENT_KM) -> DataFrame:
    """Great-circle distance strictly above ``km``; NULL or NaN distances fail."""
    return trips.where(geo.haversine_km() > F.lit(float(km)))


def paid_trips(trips: DataFrame) -> DataFrame:
    """Positive metered distance and positive fare (total is not tested)."""
    return trips.where((F.col("trip_distance") > 0) & (F.col("fare_amount") > 0))


def negative_amount_trips(trips: DataFrame) -> DataFrame:
    """Total strictly below zero, such as refunds."""
    return trips.where(F.col("total_amount") < 0)


def project_rename(df: DataFrame, columns: Sequence[str] | None = None, renames: dict[str, str] | None = None) -> DataFrame:
    """Keep ``columns`` (all when None), then rename per ``renames``."""
    out = df.select(*columns) if columns is not None else df
    return out.withColumnsRenamed(renames) if renames else out
