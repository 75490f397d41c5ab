"""Route jobs: trips beside their route's typical one, fastest ways, forecasts and duration estimates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripframe.functions import temporal as tm
from tripframe.operators import forecasts, routes
from tripframe.plans.workspace import job_dir
from tripframe.sources.files import write_parquet
from tripframe.sources.tables import TripTables

#: Trips picked up from this month on are estimated, earlier ones are learned from.
FIRST_ESTIMATED_MONTH = 10

TRIP_ROUTE_COMPARISON_SQL = """
WITH kept AS (
  SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0 AS duration_minutes FROM taxi_trips
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance > 0 AND fare_amount > 0
),
routes AS (
  SELECT PULocationID, DOLocationID, COUNT(*) AS n, quantile_disc(duration_minutes, 0.5) AS d, quantile_disc(fare_amount, 0.5) AS f
  FROM kept GROUP BY 1, 2
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, RatecodeID, trip_distance, fare_amount,
       duration_minutes, n AS route_trips, d AS median_duration_minutes, f AS median_fare_amount,
       duration_minutes / d AS duration_ratio, fare_amount / f AS fare_ratio
FROM kept JOIN routes USING (PULocationID, DOLocationID)
"""

ZONE_DEMAND_FORECAST_SQL = """
WITH counts AS (
  SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS d, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS h, COUNT(*) AS n
  FROM taxi_trips WHERE year(tpep_pickup_datetime) = 2024 GROUP BY 1, 2, 3
),
cells AS (SELECT DISTINCT PULocationID, d + CAST(7 * w AS INTEGER) AS d, h FROM counts, range(5) r(w))
SELECT c.PULocationID, c.d AS pickup_date, c.h AS pickup_hour,
       CASE WHEN year(c.d) = 2024 THEN coalesce(MAX(t.n) FILTER (WHERE t.d = c.d), 0) END AS trips,
       coalesce(SUM(t.n) FILTER (WHERE t.d < c.d), 0) / 4.0 AS expected_trips
FROM cells c JOIN counts t ON t.PULocationID = c.PULocationID AND t.h = c.h AND c.d - t.d IN (0, 7, 14, 21, 28)
WHERE c.d BETWEEN DATE '2024-01-29' AND DATE '2025-01-07'
GROUP BY 1, 2, 3
"""


def trip_route_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid recent trip beside the typical duration and fare of its route, to find detours and overcharging."""
    return routes.trip_route_comparison(TripTables(spark, data_dir).trips())


def fastest_zone_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortest travel time between all zones, also by way of other zones."""
    return routes.fastest_ways(routes.route_seconds(TripTables(spark, data_dir).trips()))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected trips per zone and hour of 2024 and one week beyond, beside the actual ones."""
    return forecasts.zone_demand_forecast(TripTables(spark, data_dir).trips())


def trip_duration_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durations of the trips from October on, estimated from those before; what was learned is saved as a table."""
    trips = forecasts.timed_trips(TripTables(spark, data_dir).trips())
    learned = os.path.join(job_dir(spark, "trip_duration_estimates", data_dir), "learned")
    write_parquet(forecasts.learn_durations(trips.where(tm.pickup_month() < FIRST_ESTIMATED_MONTH)), learned)
    return forecasts.estimate_durations(trips.where(tm.pickup_month() >= FIRST_ESTIMATED_MONTH), spark.read.parquet(learned))
