"""Time expressions over zone-less pickup and dropoff timestamps.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  On ``timestamp_ntz`` columns none depends on the session
time zone: a trip across a clock change keeps its wall-clock length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripframe.schemas import DROPOFF, PICKUP


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(pickup=PICKUP, dropoff=DROPOFF) -> Column:
    """Whole-second difference of the two timestamps, in minutes.

    Fractions of a second are dropped from each timestamp before subtracting,
    so 00:00:00.9 to 00:00:01.1 is one second.  Zero and negative results are
    kept; a NULL timestamp gives NULL.
    """
    secs = F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))
    return secs / F.lit(60.0)


def duration_hours(pickup=PICKUP, dropoff=DROPOFF) -> Column:
    return duration_minutes(pickup, dropoff) / F.lit(60.0)


def trip_duration(pickup=PICKUP, dropoff=DROPOFF) -> dict[str, Column]:
    """``duration_minutes`` and ``duration_hours`` as named columns."""
    minutes = duration_minutes(pickup, dropoff)
    return {"duration_minutes": minutes, "duration_hours": minutes / F.lit(60.0)}


def pickup_year(ts=PICKUP) -> Column:
    return F.year(_col(ts))


def pickup_month(ts=PICKUP) -> Column:
    return F.month(_col(ts))


def pickup_date(ts=PICKUP) -> Column:
    return F.to_date(_col(ts))


def pickup_day(ts=PICKUP) -> Column:
    return F.dayofmonth(_col(ts))


def pickup_hour(ts=PICKUP) -> Column:
    return F.hour(_col(ts))


def weekday(ts=PICKUP) -> Column:
    """English three-letter weekday name, 'Mon' .. 'Sun'."""
    return F.date_format(_col(ts), "E")


def is_weekend(ts=PICKUP) -> Column:
    """1 on Saturday or Sunday, 0 on other days, NULL for a NULL timestamp."""
    dow = F.dayofweek(_col(ts))  # 1 = Sunday .. 7 = Saturday
    return F.when(dow.isNull(), F.lit(None).cast("int")).when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0))


# Time-of-day bands by pickup hour: (name, first hour, last hour).  Any other
# hour, NULL included, is 'Late'.
TIME_BANDS = (
    ("Night", 0, 5),
    ("Morning", 6, 11),
    ("Afternoon", 12, 16),
    ("Evening", 17, 21),
)
LATE_BAND = "Late"


def time_band(hour="pickup_hour") -> Column:
    h = _col(hour)
    expr = None
    for name, first, last in TIME_BANDS:
        cond = (h >= first) & (h <= last)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LATE_BAND))


def hour_window(start_hour: int, length: int = 4) -> list[int]:
    """``length`` consecutive hours from ``start_hour``, wrapping at midnight."""
    if not 0 <= int(start_hour) <= 23:
        raise ValueError("start_hour must be within 0..23")
    if not 1 <= int(length) <= 24:
        raise ValueError("length must be within 1..24")
    return [(int(start_hour) + i) % 24 for i in range(int(length))]


def day_window(start_day: int, length: int = 3) -> list[int]:
    """``length`` consecutive days of the month from ``start_day``.

    The start is limited to 1..26 so that a three-day window never passes the
    28th and therefore exists in every month.
    """
    if not 1 <= int(start_day) <= 26:
        raise ValueError("start_day must be within 1..26")
    if not 1 <= int(length) or int(start_day) + int(length) - 1 > 28:
        raise ValueError("the day window must end by the 28th")
    return [int(start_day) + i for i in range(int(length))]


def calendar_parts(ts=PICKUP) -> dict[str, Column]:
    """Year, date, day of month and hour of the pickup as named columns."""
    return {
        "pickup_year": pickup_year(ts),
        "pickup_date": pickup_date(ts),
        "pickup_day": pickup_day(ts),
        "pickup_hour": pickup_hour(ts),
    }


def weekday_flags(ts=PICKUP) -> dict[str, Column]:
    """English three-letter weekday and the 0/1 weekend flag as named columns."""
    return {"weekday": weekday(ts), "is_weekend": is_weekend(ts)}


def calendar_columns(ts=PICKUP) -> dict[str, Column]:
    """Calendar parts, weekday flags and time-of-day band, as the enrichment appends them."""
    return {**calendar_parts(ts), **weekday_flags(ts), "time_band": time_band(pickup_hour(ts))}
