"""Mobility jobs over a data folder, with reference SQL for each report.

The older (coordinate layout) table feeds the distance reports; the recent
table feeds the per-hour speed and percentile reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripframe.operators import filters, mobility
from tripframe.sources.tables import TripTables

# Great-circle distance of a coordinate-layout row in DuckDB SQL: the clamped
# haversine with R = 6371 km, NULL for non-finite coordinates.
_HAV_A = """(pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
   + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
   * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2))"""
HAVERSINE_SQL_EXPR = f"""CASE WHEN isfinite(pickup_latitude) AND isfinite(pickup_longitude)
      AND isfinite(dropoff_latitude) AND isfinite(dropoff_longitude)
 THEN 2 * 6371.0 * atan2(sqrt(CASE WHEN {_HAV_A} < 0 THEN 0 WHEN {_HAV_A} > 1 THEN 1 ELSE {_HAV_A} END),
                        sqrt(1 - CASE WHEN {_HAV_A} < 0 THEN 0 WHEN {_HAV_A} > 1 THEN 1 ELSE {_HAV_A} END))
 END"""

DURATION_SQL_EXPR = "(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60"

IN_BOX_SQL = """pickup_latitude BETWEEN 40.50 AND 40.95 AND pickup_longitude BETWEEN -74.25 AND -73.70
  AND dropoff_latitude BETWEEN 40.50 AND 40.95 AND dropoff_longitude BETWEEN -74.25 AND -73.70
  AND NOT isnan(pickup_latitude) AND NOT isnan(pickup_longitude)
  AND NOT isnan(dropoff_latitude) AND NOT isnan(dropoff_longitude)"""

MOVING_SQL = f"""tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND {DURATION_SQL_EXPR} > 0 AND trip_distance > 0"""


def _measured_cte(hours_clause: str, table: str = "taxi_trips_legacy") -> str:
    return f"""
measured AS (
  SELECT *, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         trip_distance * 1.60934 AS km,
         {DURATION_SQL_EXPR} AS duration_minutes,
         {DURATION_SQL_EXPR} / 60 AS duration_hours,
         {HAVERSINE_SQL_EXPR} AS haversine_km
  FROM {table}
  WHERE {MOVING_SQL} {hours_clause} AND {IN_BOX_SQL}
),
kept AS (
  SELECT *, km / NULLIF(duration_hours, 0) AS speed_kmh,
         duration_minutes / NULLIF(km, 0) AS duration_per_km,
         km - haversine_km AS distance_gap_km,
         km / NULLIF(haversine_km, 0) AS detour_ratio,
         CASE WHEN km / NULLIF(duration_hours, 0) < 10 AND km >= 1 THEN 1 ELSE 0 END AS congestion_candidate
  FROM measured WHERE haversine_km > 0.2
)"""


def hourly_mobility_sql_over(hours_clause: str, table: str = "taxi_trips_legacy", prefix: str = "") -> str:
    """DuckDB SQL of the hourly mobility report over ``table`` (``prefix`` adds CTEs)."""
    return f"""
WITH {prefix}{_measured_cte(hours_clause, table)},
ranked AS (
  SELECT pickup_hour, duration_minutes,
         row_number() OVER (PARTITION BY pickup_hour ORDER BY duration_minutes) AS rn,
         COUNT(*) OVER (PARTITION BY pickup_hour) AS n
  FROM kept
),
pct AS (
  SELECT pickup_hour,
         MIN(duration_minutes) FILTER (WHERE rn = ceil(0.5 * n)) AS median_duration_minutes,
         MIN(duration_minutes) FILTER (WHERE rn = ceil(0.9 * n)) AS p90_duration_minutes
  FROM ranked GROUP BY pickup_hour
)
SELECT k.pickup_hour, COUNT(*) AS trips,
       AVG(duration_minutes) AS avg_duration_minutes,
       ANY_VALUE(p.median_duration_minutes) AS median_duration_minutes,
       ANY_VALUE(p.p90_duration_minutes) AS p90_duration_minutes,
       AVG(speed_kmh) AS avg_speed_kmh,
       (SUM(km) / NULLIF(SUM(duration_hours), 0)) AS agg_speed_kmh,
       AVG(haversine_km) AS avg_haversine_km,
       AVG(distance_gap_km) AS avg_distance_gap_km,
       AVG(detour_ratio) AS avg_detour_ratio,
       AVG(congestion_candidate) AS congestion_candidate_share
FROM kept k JOIN pct p ON k.pickup_hour = p.pickup_hour
GROUP BY k.pickup_hour ORDER BY k.pickup_hour
"""


_MOTION_HOURS = "AND hour(tpep_pickup_datetime) IN (11, 12, 13)"

MOTION_HOURS_SQL = _MOTION_HOURS
HOURLY_MOBILITY_SQL = hourly_mobility_sql_over(_MOTION_HOURS)
HOURLY_MOBILITY_ALL_HOURS_SQL = hourly_mobility_sql_over("")

HOURLY_MOTION_COUNTS_SQL = f"""
WITH {_measured_cte(_MOTION_HOURS)}
SELECT pickup_hour, COUNT(*) AS count FROM kept GROUP BY pickup_hour
"""


def _extreme_sql(measure: str) -> str:
    cols = "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, duration_minutes, pickup_latitude, pickup_longitude, haversine_km"
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols.split(", "))
    return f"""
WITH {_measured_cte(_MOTION_HOURS)}
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
       duration_minutes, pickup_latitude, pickup_longitude,
       haversine_km, ({measure}) AS {measure}
FROM kept ORDER BY {measure} DESC NULLS LAST, {order} LIMIT 5
"""


SLOWEST_TRIPS_SQL = _extreme_sql("duration_per_km")
FASTEST_TRIPS_SQL = _extreme_sql("speed_kmh")

TRIP_MOTION_METRICS_SQL = f"""
WITH m AS (
  SELECT *, trip_distance * 1.60934 AS trip_distance_km,
         {DURATION_SQL_EXPR} AS duration_minutes,
         {DURATION_SQL_EXPR} / 60 AS duration_hours,
         {HAVERSINE_SQL_EXPR} AS haversine_km
  FROM taxi_trips_legacy
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       pickup_longitude, pickup_latitude, RateCodeID, store_and_fwd_flag, dropoff_longitude,
       dropoff_latitude, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount,
       trip_distance_km,
       duration_minutes,
       duration_hours,
       trip_distance_km / NULLIF(duration_hours, 0) AS speed_kmh,
       duration_minutes / NULLIF(trip_distance_km, 0) AS duration_per_km,
       haversine_km,
       trip_distance_km - haversine_km AS distance_gap_km,
       trip_distance_km / NULLIF(haversine_km, 0) AS detour_ratio,
       CAST(CASE WHEN trip_distance_km / NULLIF(duration_hours, 0) < 10 AND trip_distance_km >= 1
                 THEN 1 ELSE 0 END AS INTEGER) AS congestion_candidate
FROM m
"""

VALID_MOTION_TRIPS_SQL = f"""
SELECT * FROM taxi_trips_legacy WHERE {MOVING_SQL} {_MOTION_HOURS}
"""

WITHIN_BOUNDING_BOX_SQL = f"SELECT * FROM taxi_trips_legacy WHERE {IN_BOX_SQL}"

MIN_DISPLACEMENT_SQL = f"SELECT * FROM taxi_trips_legacy WHERE {HAVERSINE_SQL_EXPR} > 0.2"

_RECENT_DURATIONS = f"""
durations AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, {DURATION_SQL_EXPR} AS duration_minutes
  FROM taxi_trips
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND {DURATION_SQL_EXPR} > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pickup_hour ORDER BY duration_minutes) AS rn,
         COUNT(*) OVER (PARTITION BY pickup_hour) AS n
  FROM durations
)"""

DURATION_PERCENTILES_SQL = f"""
WITH {_RECENT_DURATIONS}
SELECT pickup_hour, COUNT(*) AS trips,
       (MIN(duration_minutes) FILTER (WHERE rn = ceil(0.5 * n))) AS median_duration_minutes,
       (MIN(duration_minutes) FILTER (WHERE rn = ceil(0.9 * n))) AS p90_duration_minutes
FROM ranked GROUP BY pickup_hour
"""

_RECENT_SPEEDS = f"""
speeds AS (
  SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         trip_distance * 1.60934 AS km, {DURATION_SQL_EXPR} / 60 AS hours,
         trip_distance * 1.60934 / ({DURATION_SQL_EXPR} / 60) AS speed_kmh
  FROM taxi_trips WHERE {MOVING_SQL}
)"""

AGGREGATE_SPEED_SQL = f"""
WITH {_RECENT_SPEEDS}
SELECT pickup_hour, COUNT(*) AS trips, AVG(speed_kmh) AS avg_speed_kmh,
       (SUM(km) / SUM(hours)) AS agg_speed_kmh
FROM speeds GROUP BY pickup_hour
"""

CONGESTION_SHARE_SQL = f"""
WITH {_RECENT_SPEEDS}
SELECT pickup_hour, COUNT(*) AS trips,
       AVG(CASE WHEN speed_kmh < 10 AND km >= 1 THEN 1 ELSE 0 END) AS congestion_candidate_share
FROM speeds GROUP BY pickup_hour
"""


def _legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripTables(spark, data_dir).legacy_trips()


def _recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripTables(spark, data_dir).trips()


def hourly_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour 11-13: speed, distance, detour and congestion of valid in-box older trips."""
    return mobility.hourly_mobility(_legacy(spark, data_dir))


def hourly_mobility_all_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mobility report for every pickup hour of the day."""
    return mobility.hourly_mobility(_legacy(spark, data_dir), hours=None)


def hourly_mobility_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mobility report in Spark SQL; equals the DataFrame form."""
    return mobility.hourly_mobility_sql(spark, _legacy(spark, data_dir))


def hourly_motion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobility trips per hour counted with the pandas-UDF distance, a check of the native one."""
    return mobility.hourly_motion_counts(_legacy(spark, data_dir))


def slowest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five mobility trips with the most minutes per metered km."""
    legacy = _legacy(spark, data_dir)
    return mobility.slowest_trips(legacy)


def fastest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five mobility trips with the highest metered speed."""
    legacy = _legacy(spark, data_dir)
    return mobility.fastest_trips(legacy)


def trip_motion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every older trip with km, duration, speed, pace, distance, detour and congestion flag."""
    legacy = _legacy(spark, data_dir)
    return mobility.trip_motion_metrics(legacy)


def valid_motion_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older trips with complete, positive duration and distance, picked up in hours 11-13."""
    return filters.valid_motion_trips(_legacy(spark, data_dir))


def within_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older trips with both endpoints inside the service box."""
    return filters.within_bounding_box(_legacy(spark, data_dir))


def min_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older trips whose endpoints are more than 0.2 km apart."""
    return filters.min_displacement(_legacy(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower median and p90 of recent trip durations per pickup hour."""
    return mobility.duration_percentiles(_recent(spark, data_dir))


def aggregate_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour: mean per-trip speed beside total km over total hours."""
    return mobility.aggregate_speed(_recent(spark, data_dir))


def congestion_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour: the fraction of moving recent trips that look congested."""
    return mobility.congestion_share(_recent(spark, data_dir))
