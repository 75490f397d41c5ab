"""Demand jobs over a data folder, with reference SQL for each report.

Each job reads the tables it needs from ``data_dir`` and runs the operators.
The ``*_SQL`` constants state the same reports in DuckDB SQL over views
named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripframe.operators import demand, filters
from tripframe.sources.tables import TripTables

# Valid demand trips (both timestamps, positive duration, distance and total,
# days 11-13 of any month) with their derived columns, in DuckDB SQL.
def valid_demand_trips_cte(table: str = "taxi_trips") -> str:
    """DuckDB CTE ``valid``: the valid demand trips of ``table`` with derived columns."""
    return f"""
valid AS (
  SELECT *,
         CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
         (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60 AS duration_minutes
  FROM {table}
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND (floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60 > 0
    AND trip_distance > 0 AND total_amount > 0
    AND day(tpep_pickup_datetime) IN (11, 12, 13)
)"""


VALID_DEMAND_TRIPS_CTE = valid_demand_trips_cte()

TIME_BAND_SQL_EXPR = """CASE WHEN pickup_hour BETWEEN 0 AND 5 THEN 'Night'
            WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
            WHEN pickup_hour BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN pickup_hour BETWEEN 17 AND 21 THEN 'Evening'
            ELSE 'Late' END"""

def hourly_demand_sql(cte: str = VALID_DEMAND_TRIPS_CTE) -> str:
    """DuckDB SQL of the hourly demand report over the ``valid`` CTE given."""
    return f"""
WITH {cte},
grouped AS (
  SELECT pickup_date, pickup_hour,
         COUNT(VendorID) AS trips, COUNT(*) AS n_rows,
         COUNT(DISTINCT PULocationID) AS unique_pickup_zones,
         AVG(passenger_count) AS avg_passenger_count,
         AVG(duration_minutes) AS avg_duration_minutes,
         AVG(trip_distance) AS avg_trip_distance,
         AVG(total_amount) AS avg_total_amount,
         SUM(total_amount) AS total_revenue
  FROM valid GROUP BY pickup_date, pickup_hour
)
SELECT pickup_date, pickup_hour, {TIME_BAND_SQL_EXPR} AS time_band,
       trips, unique_pickup_zones,
       avg_passenger_count,
       avg_duration_minutes,
       avg_trip_distance,
       avg_total_amount,
       total_revenue,
       (100.0 * trips / SUM(n_rows) OVER ()) AS trip_share_in_personal_window
FROM grouped
"""


def busiest_hours_sql_over(cte: str = VALID_DEMAND_TRIPS_CTE) -> str:
    """DuckDB SQL of the ten busiest date-hours over the ``valid`` CTE given."""
    return f"""
SELECT * FROM ({hourly_demand_sql(cte)}) h
ORDER BY trips DESC, total_revenue DESC, pickup_date, pickup_hour
LIMIT 10
"""


HOURLY_DEMAND_SQL = hourly_demand_sql()
BUSIEST_HOURS_SQL = busiest_hours_sql_over()

BUSIEST_HOURS_SQL_FORM_SQL = f"""
WITH {VALID_DEMAND_TRIPS_CTE}
SELECT pickup_date, pickup_hour, COUNT(*) AS trips,
       COUNT(DISTINCT PULocationID) AS unique_pickup_zones,
       AVG(passenger_count) AS avg_passenger_count,
       AVG(duration_minutes) AS avg_duration_minutes,
       AVG(trip_distance) AS avg_trip_distance,
       AVG(total_amount) AS avg_total_amount,
       SUM(total_amount) AS total_revenue
FROM valid GROUP BY pickup_date, pickup_hour
ORDER BY trips DESC, SUM(total_amount) DESC, pickup_date, pickup_hour
LIMIT 10
"""

TIME_BAND_SUMMARY_SQL = f"""
WITH {VALID_DEMAND_TRIPS_CTE}
SELECT {TIME_BAND_SQL_EXPR} AS time_band, COUNT(VendorID) AS trips,
       AVG(duration_minutes) AS avg_duration,
       AVG(trip_distance) AS avg_distance,
       SUM(total_amount) AS total_revenue
FROM valid GROUP BY 1
"""

WEEKEND_BAND_SUMMARY_SQL = f"""
WITH {VALID_DEMAND_TRIPS_CTE}
SELECT CAST(CASE WHEN strftime(tpep_pickup_datetime, '%a') IN ('Sat', 'Sun') THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       {TIME_BAND_SQL_EXPR} AS time_band, COUNT(VendorID) AS trips,
       AVG(duration_minutes) AS avg_duration,
       AVG(trip_distance) AS avg_distance,
       SUM(total_amount) AS total_revenue
FROM valid GROUP BY 1, 2
"""

WEEKDAY_HOUR_DEMAND_SQL = """
SELECT strftime(tpep_pickup_datetime, '%a') AS weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(CASE WHEN tpep_pickup_datetime IS NULL THEN NULL
                 WHEN strftime(tpep_pickup_datetime, '%a') IN ('Sat', 'Sun') THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       COUNT(*) AS trips,
       SUM(total_amount) AS total_revenue,
       AVG(total_amount) AS avg_total_amount
FROM taxi_trips GROUP BY 1, 2, 3
"""

MONTHLY_TRIP_SUMMARY_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       COUNT(*) AS trips,
       SUM(total_amount) AS total_revenue,
       AVG(trip_distance) AS avg_trip_distance,
       COUNT(*) FILTER (WHERE total_amount < 0) AS refunds
FROM taxi_trips GROUP BY 1, 2
"""

ZONE_DAILY_DEMAND_SQL = """
SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       COUNT(*) AS trips,
       SUM(total_amount) AS total_revenue,
       AVG(trip_distance) AS avg_trip_distance
FROM taxi_trips GROUP BY 1, 2
"""

TRIP_CALENDAR_ENRICHMENT_SQL = """
SELECT *,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       strftime(tpep_pickup_datetime, '%a') AS weekday,
       CAST(CASE WHEN tpep_pickup_datetime IS NULL THEN NULL
                 WHEN strftime(tpep_pickup_datetime, '%a') IN ('Sat', 'Sun') THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CASE WHEN hour(tpep_pickup_datetime) BETWEEN 0 AND 5 THEN 'Night'
            WHEN hour(tpep_pickup_datetime) BETWEEN 6 AND 11 THEN 'Morning'
            WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 21 THEN 'Evening'
            ELSE 'Late' END AS time_band,
       ((floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 60) AS duration_minutes,
       ((floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 3600) AS duration_hours
FROM taxi_trips
"""

VALID_DEMAND_TRIPS_SQL = """
SELECT * FROM taxi_trips
WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
  AND floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime)) > 0
  AND trip_distance > 0 AND total_amount > 0
  AND day(tpep_pickup_datetime) IN (11, 12, 13)
"""

IN_HOUR_WINDOW_SQL = """
SELECT * FROM taxi_trips
WHERE year(tpep_pickup_datetime) = 2024 AND hour(tpep_pickup_datetime) IN (5, 6, 7, 8)
"""

IN_DAY_WINDOW_SQL = """
SELECT * FROM taxi_trips WHERE day(tpep_pickup_datetime) IN (12, 13, 14)
"""


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripTables(spark, data_dir).trips()


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pickup date-hour of valid trips on days 11-13 with trips, zones,
    means, revenue and share."""
    return demand.hourly_demand(_trips(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup date-hours of valid trips on days 11-13."""
    return demand.busiest_hours(_trips(spark, data_dir))


def busiest_hours_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest-hours report in Spark SQL: all valid rows, no band or share."""
    return demand.busiest_hours_sql(spark, _trips(spark, data_dir))


def time_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid demand trips on days 11-13 per time-of-day band: trips, mean duration and distance, revenue."""
    return demand.time_band_summary(_trips(spark, data_dir))


def weekend_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid demand trips on days 11-13 per weekend flag and time-of-day band."""
    return demand.weekend_band_summary(_trips(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean total per weekday and pickup hour, over all trips."""
    return demand.weekday_hour_demand(_trips(spark, data_dir))


def monthly_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean distance and refunds per pickup year and month, stray years included."""
    return demand.monthly_trip_summary(_trips(spark, data_dir))


def zone_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup zone id and pickup date, over all trips."""
    return demand.zone_daily_demand(_trips(spark, data_dir))


def trip_calendar_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recent trip with calendar parts, weekday, weekend flag, band and duration."""
    return demand.trip_calendar_enrichment(_trips(spark, data_dir))


def valid_demand_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent trips the demand reports count (complete, positive, days 11-13)."""
    return filters.valid_demand_trips(_trips(spark, data_dir))


def in_hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 pickups in the four hours from 05:00."""
    return filters.in_hour_window(_trips(spark, data_dir), year=2024, start_hour=5, length=4)


def in_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups on days 12-14 of any month."""
    return filters.in_day_window(_trips(spark, data_dir), start_day=12, length=3)


def paid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent trips with positive distance and positive fare."""
    return filters.paid_trips(_trips(spark, data_dir))


def negative_amount_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent trips with a total below zero, such as refunds."""
    return filters.negative_amount_trips(_trips(spark, data_dir))


PAID_TRIPS_SQL = "SELECT * FROM taxi_trips WHERE trip_distance > 0 AND fare_amount > 0"
NEGATIVE_AMOUNT_TRIPS_SQL = "SELECT * FROM taxi_trips WHERE total_amount < 0"
