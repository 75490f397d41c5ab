"""Fleet jobs: taxis under way, shared rides and pickup centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripframe.operators import fleet, hotspots
from tripframe.sources.tables import TripTables

TAXIS_UNDER_WAY_SQL = """
WITH once AS (SELECT DISTINCT * FROM taxi_trips WHERE NOT coalesce(total_amount < 0, false)),
spans AS (
  SELECT CAST(ceil(epoch(tpep_pickup_datetime) / 60) AS BIGINT) AS a, CAST(ceil(epoch(tpep_dropoff_datetime) / 60) AS BIGINT) AS b FROM once
)
SELECT TIMESTAMP '1970-01-01' + to_minutes(m) AS minute, COUNT(*) AS taxis
FROM (SELECT unnest(range(a, b)) AS m FROM spans WHERE a < b) GROUP BY m
"""

SHARED_RIDE_POTENTIAL_SQL = """
WITH once AS (
  SELECT DISTINCT * FROM taxi_trips WHERE NOT coalesce(total_amount < 0, false) AND tpep_dropoff_datetime > tpep_pickup_datetime
),
apart AS (
  SELECT *, coalesce(epoch(tpep_pickup_datetime) - epoch(lag(tpep_pickup_datetime) OVER w) > 600, true) AS new
  FROM once WINDOW w AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
),
runs AS (
  SELECT PULocationID, DOLocationID, SUM(CAST(new AS INTEGER)) OVER (
    PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime ROWS UNBOUNDED PRECEDING) AS run
  FROM apart
),
sizes AS (SELECT PULocationID, DOLocationID, run, COUNT(*) AS n FROM runs GROUP BY ALL)
SELECT PULocationID, DOLocationID, CAST(SUM(n) AS BIGINT) AS trips, CAST(SUM(n // 2) AS BIGINT) AS shared_rides,
       CAST(SUM(n - n // 2) AS BIGINT) AS taxis_needed
FROM sizes GROUP BY 1, 2
"""


def taxis_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of taxis carrying riders at every minute, to size the fleet and find its peaks."""
    return fleet.taxis_under_way(TripTables(spark, data_dir).trips())


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, how many taxis parties that leave within ten minutes of each other could save."""
    return fleet.shared_ride_potential(TripTables(spark, data_dir).trips())


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten centres of the older trips' pickups, to place taxi stands where riders are."""
    return hotspots.pickup_hotspots(TripTables(spark, data_dir).legacy_trips())
