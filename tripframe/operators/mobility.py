"""Mobility reports: speed, great-circle distance, detours and congestion.

The per-trip measures are native column expressions.  Durations are whole
seconds, so reports with duration percentiles first sum up the trips of each
pickup hour and duration, then rank those few rows: no task has to gather an
hour's trips or merge a sketch from every other task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.functions import geo
from tripframe.functions import temporal as tm
from tripframe.operators import filters

MOBILITY_COLUMNS = [
    "pickup_hour",
    "trips",
    "avg_duration_minutes",
    "median_duration_minutes",
    "p90_duration_minutes",
    "avg_speed_kmh",
    "agg_speed_kmh",
    "avg_haversine_km",
    "avg_distance_gap_km",
    "avg_detour_ratio",
    "congestion_candidate_share",
]


def _motion_columns(great_circle=None) -> dict:
    km = geo.miles_to_km()
    minutes = tm.duration_minutes()
    hours = minutes / F.lit(60.0)
    hav = geo.haversine_km() if great_circle is None else great_circle
    return {
        "trip_distance_km": km,
        "duration_minutes": minutes,
        "duration_hours": hours,
        "haversine_km": hav,
    }


def trip_motion_metrics(trips: DataFrame) -> DataFrame:
    """Every trip with metered km, duration, speed, pace, distance, detour and flag."""
    base = trips.withColumns(_motion_columns())
    km, hav = F.col("trip_distance_km"), F.col("haversine_km")
    speed = geo.speed_kmh(km, F.col("duration_hours"))
    return base.withColumns(
        {
            "speed_kmh": speed,
            "duration_per_km": geo.duration_per_km(F.col("duration_minutes"), km),
        }
    ).select(
        *trips.columns,
        "trip_distance_km",
        "duration_minutes",
        "duration_hours",
        "speed_kmh",
        "duration_per_km",
        "haversine_km",
        geo.distance_gap_km(km, hav).alias("distance_gap_km"),
        geo.detour_ratio(km, hav).alias("detour_ratio"),
        geo.congestion_flag(F.col("speed_kmh"), km).alias("congestion_candidate"),
    )


def mobility_trips(
    trips: DataFrame,
    hours: Sequence[int] | None = filters.MOTION_HOURS,
    min_km: float = filters.MIN_DISPLACEMENT_KM,
    hour_col: str | None = None,
) -> DataFrame:
    """Valid, in-box, displaced trips with their motion measures.

    The cheap tests (timestamps, distance, box, hour) run first and are pushed
    to the scan where possible; the great-circle distance is computed only for
    the survivors.
    """
    kept = filters.within_bounding_box(filters.valid_motion_trips(trips, hours, hour_col=hour_col))
    withm = kept.withColumns(_motion_columns()).where(F.col("haversine_km") > F.lit(float(min_km)))
    km, hav = F.col("trip_distance_km"), F.col("haversine_km")
    return withm.withColumns(
        {
            "pickup_hour": F.col(hour_col) if hour_col else tm.pickup_hour(),
            "speed_kmh": geo.speed_kmh(km, F.col("duration_hours")),
            "duration_per_km": geo.duration_per_km(F.col("duration_minutes"), km),
            "distance_gap_km": geo.distance_gap_km(km, hav),
            "detour_ratio": geo.detour_ratio(km, hav),
        }
    ).withColumn("congestion_candidate", geo.congestion_flag(F.col("speed_kmh"), km))


def _duration_at(percent: int):
    """The smallest duration that at least ``percent`` of the group's trips don't exceed."""
    return F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col("duration_minutes")))


def _ranked(per_duration: DataFrame) -> DataFrame:
    """Rows per pickup hour and duration, with the trips up to that duration and in the whole hour."""
    hour = Window.partitionBy("pickup_hour")
    return per_duration.withColumns({"_up_to": F.sum("trips").over(hour.orderBy("duration_minutes")), "_all": F.sum("trips").over(hour)})


def _hourly_mobility(measured: DataFrame) -> DataFrame:
    summed = ["speed_kmh", "trip_distance_km", "duration_hours", "haversine_km", "distance_gap_km", "detour_ratio", "congestion_candidate"]
    per_duration = measured.groupBy("pickup_hour", "duration_minutes").agg(F.count(F.lit(1)).alias("trips"), *(F.sum(c).alias(c) for c in summed))
    trips = F.sum("trips")
    return (
        _ranked(per_duration)
        .groupBy("pickup_hour")
        .agg(
            trips.alias("trips"),
            (F.sum(F.col("duration_minutes") * F.col("trips")) / trips).alias("avg_duration_minutes"),
            _duration_at(50).alias("median_duration_minutes"),
            _duration_at(90).alias("p90_duration_minutes"),
            (F.sum("speed_kmh") / trips).alias("avg_speed_kmh"),
            F.try_divide(F.sum("trip_distance_km"), F.sum("duration_hours")).alias("agg_speed_kmh"),
            (F.sum("haversine_km") / trips).alias("avg_haversine_km"),
            (F.sum("distance_gap_km") / trips).alias("avg_distance_gap_km"),
            (F.sum("detour_ratio") / trips).alias("avg_detour_ratio"),
            (F.sum("congestion_candidate") / trips).alias("congestion_candidate_share"),
        )
        .select(MOBILITY_COLUMNS)
        .orderBy("pickup_hour")
    )


def hourly_mobility(
    trips: DataFrame,
    hours: Sequence[int] | None = filters.MOTION_HOURS,
    min_km: float = filters.MIN_DISPLACEMENT_KM,
    hour_col: str | None = None,
) -> DataFrame:
    """Per pickup hour: trips, mean duration, median and p90,
    mean and aggregate speed, mean great-circle distance, gap, detour and the
    congested share.  ``hours=None`` reports every hour of the day."""
    return _hourly_mobility(mobility_trips(trips, hours, min_km, hour_col=hour_col))


# Spark SQL form of the hourly mobility report over the measured trips.
HOURLY_MOBILITY_SPARK_SQL = """
WITH per_duration AS (
  SELECT hour(tpep_pickup_datetime) AS pickup_hour, duration_minutes, COUNT(*) AS n,
         SUM(speed_kmh) AS speed, SUM(trip_distance_km) AS km, SUM(duration_hours) AS hours,
         SUM(haversine_km) AS haversine, SUM(distance_gap_km) AS gap, SUM(detour_ratio) AS detour,
         SUM(congestion_candidate) AS congested
  FROM {measured}
  GROUP BY hour(tpep_pickup_datetime), duration_minutes
), ranked AS (
  SELECT *, SUM(n) OVER (PARTITION BY pickup_hour ORDER BY duration_minutes) AS up_to,
         SUM(n) OVER (PARTITION BY pickup_hour) AS all_trips
  FROM per_duration
)
SELECT pickup_hour,
       SUM(n) AS trips,
       SUM(duration_minutes * n) / SUM(n) AS avg_duration_minutes,
       MIN(duration_minutes) FILTER (WHERE up_to * 100 >= all_trips * 50) AS median_duration_minutes,
       MIN(duration_minutes) FILTER (WHERE up_to * 100 >= all_trips * 90) AS p90_duration_minutes,
       SUM(speed) / SUM(n) AS avg_speed_kmh,
       try_divide(SUM(km), SUM(hours)) AS agg_speed_kmh,
       SUM(haversine) / SUM(n) AS avg_haversine_km,
       SUM(gap) / SUM(n) AS avg_distance_gap_km,
       SUM(detour) / SUM(n) AS avg_detour_ratio,
       SUM(congested) / SUM(n) AS congestion_candidate_share
FROM ranked
GROUP BY pickup_hour
ORDER BY pickup_hour
"""


def hourly_mobility_sql(
    spark: SparkSession,
    trips: DataFrame,
    hours: Sequence[int] | None = filters.MOTION_HOURS,
    min_km: float = filters.MIN_DISPLACEMENT_KM,
) -> DataFrame:
    """The hourly mobility report as Spark SQL over the measured trips."""
    return spark.sql(HOURLY_MOBILITY_SPARK_SQL, measured=mobility_trips(trips, hours, min_km))


def hourly_motion_counts(
    trips: DataFrame,
    hours: Sequence[int] | None = filters.MOTION_HOURS,
    min_km: float = filters.MIN_DISPLACEMENT_KM,
) -> DataFrame:
    """Per-hour count of mobility trips, using the pandas-UDF distance.

    An independent check of the native pipeline: it must equal ``trips`` of
    :func:`hourly_mobility` for every hour.  Only the rows that pass the cheap
    tests reach the Python worker.
    """
    kept = filters.within_bounding_box(filters.valid_motion_trips(trips, hours))
    dist = geo.haversine_km_udf("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    return (
        kept.select(tm.pickup_hour().alias("pickup_hour"), dist.alias("haversine_km"))
        .where(F.col("haversine_km") > F.lit(float(min_km)))
        .groupBy("pickup_hour")
        .agg(F.count(F.lit(1)).alias("count"))
    )


TRIP_LISTING_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "duration_minutes",
    "pickup_latitude",
    "pickup_longitude",
    "haversine_km",
]


def _extreme_trips(measured: DataFrame, measure: str, k: int) -> DataFrame:
    cols = TRIP_LISTING_COLUMNS + [measure]
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in TRIP_LISTING_COLUMNS]
    return measured.select(cols).orderBy(order).limit(int(k))


def slowest_trips(trips: DataFrame, k: int = 5, hours: Sequence[int] | None = filters.MOTION_HOURS) -> DataFrame:
    """The ``k`` mobility trips with the most minutes per metered km."""
    return _extreme_trips(mobility_trips(trips, hours), "duration_per_km", k)


def fastest_trips(trips: DataFrame, k: int = 5, hours: Sequence[int] | None = filters.MOTION_HOURS) -> DataFrame:
    """The ``k`` mobility trips with the highest metered speed, uncapped."""
    return _extreme_trips(mobility_trips(trips, hours), "speed_kmh", k)


def _positive_durations(trips: DataFrame) -> DataFrame:
    return trips.where(filters.complete_timestamps() & (tm.duration_minutes() > 0)).select(
        tm.pickup_hour().alias("pickup_hour"), tm.duration_minutes().alias("duration_minutes")
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Median and 90th percentile of trip duration per pickup hour.

    Both are exact and occur in the group: the durations at rank ceil(p * n),
    never interpolated.
    """
    per_duration = _positive_durations(trips).groupBy("pickup_hour", "duration_minutes").agg(F.count(F.lit(1)).alias("trips"))
    return (
        _ranked(per_duration)
        .groupBy("pickup_hour")
        .agg(F.sum("trips").alias("trips"), _duration_at(50).alias("median_duration_minutes"), _duration_at(90).alias("p90_duration_minutes"))
    )


def _speed_inputs(trips: DataFrame) -> DataFrame:
    km = geo.miles_to_km()
    hours = tm.duration_minutes() / F.lit(60.0)
    return filters.moving_trips(trips).select(
        "*",
        tm.pickup_hour().alias("pickup_hour"),
        km.alias("trip_distance_km"),
        hours.alias("duration_hours"),
    ).withColumn("speed_kmh", geo.speed_kmh(F.col("trip_distance_km"), F.col("duration_hours")))


def aggregate_speed(trips: DataFrame) -> DataFrame:
    """Per pickup hour: mean of per-trip speeds beside total km over total hours."""
    return (
        _speed_inputs(trips)
        .groupBy("pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("speed_kmh").alias("avg_speed_kmh"),
            F.try_divide(F.sum("trip_distance_km"), F.sum("duration_hours")).alias("agg_speed_kmh"),
        )
    )


def congestion_share(trips: DataFrame) -> DataFrame:
    """Per pickup hour: fraction (0..1) of moving trips that look congested."""
    flagged = _speed_inputs(trips).withColumn(
        "congestion_candidate", geo.congestion_flag(F.col("speed_kmh"), F.col("trip_distance_km"))
    )
    return flagged.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("congestion_candidate").alias("congestion_candidate_share"),
    )


def zone_speed_inputs(trips: DataFrame) -> DataFrame:
    """Moving trips with km, hours and congestion flag, for per-zone reports."""
    return _speed_inputs(trips).withColumn(
        "congestion_candidate", geo.congestion_flag(F.col("speed_kmh"), F.col("trip_distance_km"))
    )
