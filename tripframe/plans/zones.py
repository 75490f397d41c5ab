"""Zone lookup jobs over a data folder, with reference SQL for each report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripframe.operators import zones
from tripframe.plans.mobility import DURATION_SQL_EXPR, MOVING_SQL
from tripframe.sources.tables import TripTables

# Lookup rows with an integer id (trimmed text that reads as an integer), in DuckDB SQL.
LOOKUP_ROWS_CTE = """
lookup AS (
  SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(LocationID) AS INTEGER) END AS zone_id,
         Borough, Zone, service_zone
  FROM taxi_zones
),
lookup_rows AS (SELECT * FROM lookup WHERE zone_id IS NOT NULL),
names AS (SELECT zone_id, MIN(Zone) AS Zone FROM lookup_rows GROUP BY zone_id)"""

ZONE_LOOKUP_CLEAN_SQL = f"""
WITH {LOOKUP_ROWS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY zone_id
           ORDER BY Borough ASC NULLS LAST, Zone ASC NULLS LAST, service_zone ASC NULLS LAST) AS rn
  FROM lookup_rows
)
SELECT zone_id AS LocationID, Borough, Zone, service_zone FROM ranked WHERE rn = 1
"""

LOOKUP_COVERAGE_SQL = f"""
WITH {LOOKUP_ROWS_CTE}
SELECT COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE PULocationID IN (SELECT zone_id FROM lookup_rows)) AS matched_rows,
       (100.0 * COUNT(*) FILTER (WHERE PULocationID IN (SELECT zone_id FROM lookup_rows)) / NULLIF(COUNT(*), 0))
         AS joinability_percentage
FROM taxi_trips
"""

TOP_PICKUP_ZONES_SQL = f"""
WITH {LOOKUP_ROWS_CTE}
SELECT t.PULocationID, n.Zone, COUNT(*) AS count
FROM taxi_trips t JOIN names n ON t.PULocationID = n.zone_id
GROUP BY t.PULocationID, n.Zone
ORDER BY count DESC, t.PULocationID LIMIT 10
"""


def _trips_by_zone_sql(key: str) -> str:
    return f"""
WITH {LOOKUP_ROWS_CTE}
SELECT l.Zone, COUNT(*) AS count
FROM taxi_trips t JOIN lookup_rows l ON t.{key} = l.zone_id
WHERE t.trip_distance > 0 AND t.fare_amount > 0
GROUP BY l.Zone
"""


TRIPS_BY_ZONE_SHUFFLE_JOIN_SQL = _trips_by_zone_sql("RatecodeID")
TRIPS_BY_PICKUP_ZONE_SQL = _trips_by_zone_sql("PULocationID")

TOP_ROUTES_SQL = """
SELECT PULocationID, DOLocationID, COUNT(*) AS count FROM taxi_trips
GROUP BY PULocationID, DOLocationID
ORDER BY count DESC, PULocationID ASC NULLS LAST, DOLocationID ASC NULLS LAST LIMIT 3
"""

TOP_ROUTES_NAMED_SQL = f"""
WITH {LOOKUP_ROWS_CTE},
top AS ({TOP_ROUTES_SQL})
SELECT top.PULocationID, top.DOLocationID, p.Zone AS pickup_zone, d.Zone AS dropoff_zone, top.count
FROM top LEFT JOIN names p ON top.PULocationID = p.zone_id
         LEFT JOIN names d ON top.DOLocationID = d.zone_id
"""

CONGESTION_BY_PICKUP_ZONE_SQL = f"""
WITH {LOOKUP_ROWS_CTE},
speeds AS (
  SELECT PULocationID, trip_distance * 1.60934 AS km, {DURATION_SQL_EXPR} / 60 AS hours
  FROM taxi_trips WHERE {MOVING_SQL}
)
SELECT s.PULocationID, ANY_VALUE(n.Zone) AS Zone, COUNT(*) AS trips,
       (SUM(km) / SUM(hours)) AS agg_speed_kmh,
       AVG(CASE WHEN km / hours < 10 AND km >= 1 THEN 1 ELSE 0 END) AS congestion_candidate_share
FROM speeds s LEFT JOIN names n ON s.PULocationID = n.zone_id
GROUP BY s.PULocationID
"""

ZONE_FLOW_BALANCE_SQL = """
WITH ends AS (
  SELECT PULocationID AS zone_id, tpep_pickup_datetime AS moment, 1 AS departure, 0 AS arrival FROM taxi_trips
  UNION ALL
  SELECT DOLocationID, tpep_dropoff_datetime, 0, 1 FROM taxi_trips
), flows AS (
  SELECT zone_id, CAST(moment AS DATE) AS flow_date, CAST(hour(moment) AS INTEGER) AS flow_hour,
         CAST(SUM(departure) AS BIGINT) AS departures, CAST(SUM(arrival) AS BIGINT) AS arrivals
  FROM ends GROUP BY ALL
)
SELECT *, arrivals - departures AS net,
       CAST(SUM(arrivals - departures) OVER (PARTITION BY zone_id, flow_date ORDER BY flow_hour) AS BIGINT) AS day_balance
FROM flows
"""


def _tables(spark: SparkSession, data_dir: str) -> TripTables:
    return TripTables(spark, data_dir)


def zone_lookup_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with integer ids, one row per id."""
    return zones.zone_lookup_clean(_tables(spark, data_dir).zones())


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of recent trips whose pickup zone id the lookup knows."""
    t = _tables(spark, data_dir)
    return zones.lookup_coverage(t.trips(), t.zones())


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup zones with most trips among ids the lookup knows, with names."""
    t = _tables(spark, data_dir)
    return zones.top_pickup_zones(t.trips(), t.zones())


def trips_by_zone_shuffle_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid trips joined on rate code against zone id with a sort-merge join."""
    t = _tables(spark, data_dir)
    return zones.trips_by_zone(t.trips(), t.zones(), key="RatecodeID", strategy="merge")


def trips_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid trips paired with matching lookup rows on pickup zone id, per zone name."""
    t = _tables(spark, data_dir)
    return zones.trips_by_zone(t.trips(), t.zones(), key="PULocationID")


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent directed pickup-to-dropoff zone pairs."""
    return zones.top_routes(_tables(spark, data_dir).trips())


def top_routes_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent directed zone pairs with both zone names."""
    t = _tables(spark, data_dir)
    return zones.top_routes_named(t.trips(), t.zones())


def congestion_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: moving trips, aggregate speed and congested share, with name."""
    t = _tables(spark, data_dir)
    return zones.congestion_by_pickup_zone(t.trips(), t.zones())


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals against departures per zone and hour, to see where free taxis gather or run short."""
    return zones.zone_flow_balance(_tables(spark, data_dir).trips())
