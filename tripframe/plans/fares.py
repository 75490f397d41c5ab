"""Fare jobs over a data folder, with reference SQL for each report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripframe.operators import fares
from tripframe.sources.tables import TripTables

RATE_CODE_COUNTS_SQL = """
SELECT RatecodeID, COUNT(*) AS trips FROM taxi_trips
WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY RatecodeID
"""

RATE_CODE_SHARE_BY_ERA_SQL = """
WITH c AS (
  SELECT '2024' AS dataset, RatecodeID, COUNT(*) AS trips FROM taxi_trips
  WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY RatecodeID
  UNION ALL
  SELECT '2015', RateCodeID, COUNT(*) FROM taxi_trips_legacy
  WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY RateCodeID
)
SELECT dataset, RatecodeID, trips,
       (100.0 * trips / SUM(trips) OVER (PARTITION BY dataset)) AS share_percentage
FROM c
"""

AVG_TIP_BY_VENDOR_SQL = """
SELECT * FROM (
  SELECT '2024' AS dataset, VendorID, AVG(tip_amount) AS avg_tip_amount FROM taxi_trips GROUP BY VendorID
  UNION ALL
  SELECT '2015', VendorID, AVG(tip_amount) FROM taxi_trips_legacy GROUP BY VendorID
) ORDER BY dataset, VendorID NULLS LAST
"""

AVG_TIP_BY_VENDOR_BAND_SQL = """
SELECT VendorID,
       CASE WHEN hour(tpep_pickup_datetime) BETWEEN 0 AND 5 THEN 'Night'
            WHEN hour(tpep_pickup_datetime) BETWEEN 6 AND 11 THEN 'Morning'
            WHEN hour(tpep_pickup_datetime) BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN hour(tpep_pickup_datetime) BETWEEN 17 AND 21 THEN 'Evening'
            ELSE 'Late' END AS time_band,
       COUNT(*) AS trips, AVG(tip_amount) AS avg_tip_amount,
       COUNT(*) FILTER (WHERE payment_type = 1) AS card_trips
FROM taxi_trips GROUP BY 1, 2
"""


PAYMENT_TYPE_TIPS_SQL = """
SELECT '2024' AS dataset, payment_type, COUNT(*) AS trips, AVG(tip_amount) AS avg_tip_amount,
       (SUM(tip_amount) FILTER (WHERE fare_amount > 0)
             / NULLIF(SUM(fare_amount) FILTER (WHERE fare_amount > 0), 0)) AS tip_share_of_fare
FROM taxi_trips GROUP BY payment_type
UNION ALL
SELECT '2015', payment_type, COUNT(*), AVG(tip_amount),
       (SUM(tip_amount) FILTER (WHERE fare_amount > 0)
             / NULLIF(SUM(fare_amount) FILTER (WHERE fare_amount > 0), 0))
FROM taxi_trips_legacy GROUP BY payment_type
"""


def _correlation_sql(fill: bool) -> str:
    def r(table: str, a: str, b: str) -> str:
        if fill:
            x, y = f"coalesce({a}, 0)", f"coalesce({b}, 0)"
            src = table
        else:
            x, y = a, b
            src = f"(SELECT * FROM {table} WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
        return (
            f"(SELECT (covar_samp({x}, {y}) / NULLIF(stddev_samp({x}) * stddev_samp({y}), 0)) FROM {src})"
        )

    parts = []
    for label, table in (("2024", "taxi_trips"), ("2015", "taxi_trips_legacy")):
        for a, b in fares.CORRELATION_PAIRS:
            parts.append(f"SELECT '{label}' AS dataset, '{a}' AS column_a, '{b}' AS column_b, {r(table, a, b)} AS pearson_r")
    return "\nUNION ALL\n".join(parts)


FARE_CORRELATIONS_SQL = _correlation_sql(fill=True)
FARE_CORRELATIONS_DROP_NULLS_SQL = _correlation_sql(fill=False)


def _tables(spark: SparkSession, data_dir: str) -> TripTables:
    return TripTables(spark, data_dir)


def rate_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid recent trips per rate code."""
    return fares.rate_code_counts(_tables(spark, data_dir).trips())


def rate_code_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid recent trips per rate code, in Spark SQL."""
    return fares.rate_code_counts_sql(spark, _tables(spark, data_dir).trips())


def rate_code_share_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid trips per rate code in each table with each code's share of the table."""
    return fares.rate_code_share_by_era(_tables(spark, data_dir).both_eras())


def avg_tip_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip per vendor in each trip table, unfiltered."""
    return fares.avg_tip_by_vendor(_tables(spark, data_dir).both_eras())


def avg_tip_by_vendor_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean tip and card trips per vendor and time-of-day band of recent trips."""
    return fares.avg_tip_by_vendor_band(_tables(spark, data_dir).trips())


def fare_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of distance, fare and tip per table, NULLs counted as zero."""
    return fares.fare_correlations(_tables(spark, data_dir).both_eras(), nulls="zero")


def fare_correlations_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of distance, fare and tip per table, leaving out NULL pairs."""
    return fares.fare_correlations(_tables(spark, data_dir).both_eras(), nulls="drop")


def payment_type_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean tip and tip share of fare per payment type in each trip table."""
    return fares.payment_type_tips(_tables(spark, data_dir).both_eras())
