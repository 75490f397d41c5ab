"""Profiling jobs over a data folder, with reference SQL for each report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripframe.operators import profile
from tripframe.plans.mobility import DURATION_SQL_EXPR
from tripframe.plans.workspace import job_dir
from tripframe.plans.zones import LOOKUP_ROWS_CTE
from tripframe.schemas import COORDINATE_LAYOUT, ZONE_LAYOUT, ZONE_TRAILING
from tripframe.sources.tables import TripTables

_TABLE_COLUMNS = {
    "taxi_trips": list(ZONE_LAYOUT) + list(ZONE_TRAILING),
    "taxi_trips_legacy": list(COORDINATE_LAYOUT),
}
_LABELS = (("2024", "taxi_trips"), ("2015", "taxi_trips_legacy"))


def _null_rows_sql(label: str, table: str, columns) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{label}' AS dataset, '{name}' AS column_name, '{type_name}' AS data_type, "
        f"COUNT(*) FILTER (WHERE {name} IS NULL) AS null_count, "
        f"(100.0 * COUNT(*) FILTER (WHERE {name} IS NULL) / NULLIF(COUNT(*), 0)) AS null_percentage, "
        f"{pos} AS position FROM {table}"
        for pos, (name, type_name) in enumerate(columns)
    )


NULL_PROFILE_SQL = (
    "SELECT dataset, column_name, data_type, null_count, null_percentage FROM ("
    + "\nUNION ALL\n".join(_null_rows_sql(lbl, t, _TABLE_COLUMNS[t]) for lbl, t in _LABELS)
    + ") ORDER BY dataset, null_percentage DESC NULLS LAST, position"
)

HOUR_DISTRIBUTION_SQL = """
SELECT * FROM (
  SELECT '2024' AS dataset, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS count
  FROM taxi_trips GROUP BY 2
  UNION ALL
  SELECT '2015', CAST(hour(tpep_pickup_datetime) AS INTEGER), COUNT(*) FROM taxi_trips_legacy GROUP BY 2
) ORDER BY dataset, pickup_hour NULLS FIRST
"""

DAY_DISTRIBUTION_SQL = """
SELECT CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day, COUNT(*) AS count
FROM taxi_trips GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

NEGATIVE_AMOUNT_COUNT_SQL = """
SELECT '2024' AS dataset, COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total_amount FROM taxi_trips
UNION ALL
SELECT '2015', COUNT(*) FILTER (WHERE total_amount < 0) FROM taxi_trips_legacy
"""


def _anomaly_sql(order: str, where: str = "") -> str:
    parts = []
    for label, table in _LABELS:
        parts.append(
            f"""SELECT * FROM (SELECT '{label}' AS dataset, trip_distance,
                   ({DURATION_SQL_EXPR}) AS duration_minutes, total_amount
            FROM {table} {where} ORDER BY {order} LIMIT 5)"""
        )
    return "\nUNION ALL\n".join(parts)


LONGEST_DISTANCE_TRIPS_SQL = _anomaly_sql(
    "trip_distance DESC NULLS LAST, duration_minutes ASC NULLS LAST, total_amount ASC NULLS LAST"
)
LONGEST_DURATION_TRIPS_SQL = _anomaly_sql(
    "duration_minutes DESC NULLS LAST, trip_distance ASC NULLS LAST, total_amount ASC NULLS LAST"
)
NEGATIVE_AMOUNT_SAMPLE_SQL = _anomaly_sql(
    "total_amount ASC NULLS LAST, trip_distance ASC NULLS LAST, duration_minutes ASC NULLS LAST",
    where="WHERE total_amount < 0",
)

HOURLY_SHARE_COMPARISON_SQL = """
WITH hours AS (SELECT CAST(range AS INTEGER) AS pickup_hour FROM range(24)),
o AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS n
      FROM taxi_trips_legacy WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS n
      FROM taxi_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1),
s AS (
  SELECT h.pickup_hour,
         100.0 * coalesce(o.n, 0) / NULLIF((SELECT SUM(n) FROM o), 0) AS share_2015,
         100.0 * coalesce(r.n, 0) / NULLIF((SELECT SUM(n) FROM r), 0) AS share_2024
  FROM hours h LEFT JOIN o ON h.pickup_hour = o.pickup_hour LEFT JOIN r ON h.pickup_hour = r.pickup_hour
)
SELECT pickup_hour, share_2015, share_2024,
       (share_2024 - share_2015) AS share_change
FROM s ORDER BY pickup_hour
"""


def report_rows_sql(label: str, table: str, columns, hour_expr: str, day_expr: str | None, with_zones: bool) -> str:
    """DuckDB SQL of one table's profile rows (needs the ``lookup_rows`` CTE when ``with_zones``)."""
    parts = [
        f"SELECT '{label}' AS dataset, 'null_percentage' AS metric, '{name}' AS key, "
        f"100.0 * COUNT(*) FILTER (WHERE {name} IS NULL) / NULLIF(COUNT(*), 0) AS value FROM {table}"
        for name, _ in columns
    ]
    parts.append(
        f"SELECT '{label}', 'hour_trips', CAST({hour_expr} AS VARCHAR), COUNT(*) FROM {table} GROUP BY {hour_expr}"
    )
    if day_expr:
        parts.append(
            f"SELECT '{label}', 'day_trips', CAST({day_expr} AS VARCHAR), COUNT(*) FROM {table} GROUP BY {day_expr}"
        )
    parts.append(
        f"SELECT '{label}', 'negative_total_amount', NULL, COUNT(*) FILTER (WHERE total_amount < 0) FROM {table}"
    )
    if with_zones:
        parts.append(
            f"SELECT '{label}', 'joinability_percentage', NULL, "
            f"100.0 * COUNT(*) FILTER (WHERE PULocationID IN (SELECT zone_id FROM lookup_rows)) / NULLIF(COUNT(*), 0) "
            f"FROM {table}"
        )
        parts.append(
            f"SELECT * FROM (SELECT '{label}', 'top_pickup_zone', CAST(PULocationID AS VARCHAR), COUNT(*) AS c "
            f"FROM {table} WHERE PULocationID IN (SELECT zone_id FROM lookup_rows) "
            f"GROUP BY PULocationID ORDER BY c DESC, PULocationID LIMIT 10)"
        )
    return "\nUNION ALL\n".join(parts)


TRIP_PROFILE_REPORT_SQL = f"""
WITH {LOOKUP_ROWS_CTE},
report AS (
{report_rows_sql("2024", "taxi_trips", _TABLE_COLUMNS["taxi_trips"], "hour(tpep_pickup_datetime)", "day(tpep_pickup_datetime)", True)}
UNION ALL
{report_rows_sql("2015", "taxi_trips_legacy", _TABLE_COLUMNS["taxi_trips_legacy"], "hour(tpep_pickup_datetime)", None, False)}
)
SELECT dataset, metric, key, CAST(value AS DOUBLE) AS value FROM report
"""

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def save_report(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write a ``dataset, metric, key, value`` report as JSON, replacing any
    earlier report at ``path``, and return the saved report read back."""
    report.write.mode("overwrite").json(path)
    return spark.read.schema(REPORT_SCHEMA).json(path)


def _tables(spark: SparkSession, data_dir: str) -> TripTables:
    return TripTables(spark, data_dir)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, NULL count and NULL percentage of every column of both trip tables."""
    return profile.null_profile(_tables(spark, data_dir).both_eras())


def hour_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour in each trip table."""
    return profile.hour_distribution(_tables(spark, data_dir).both_eras())


def day_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent trips per day of the month, all months pooled."""
    return profile.day_distribution(_tables(spark, data_dir).trips())


def negative_amount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a negative total in each trip table."""
    return profile.negative_amount_count(_tables(spark, data_dir).both_eras())


def longest_distance_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five longest metered distances of each table, with duration and total."""
    return profile.longest_distance_trips(_tables(spark, data_dir).both_eras())


def longest_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five longest durations of each table, with distance and total."""
    return profile.longest_duration_trips(_tables(spark, data_dir).both_eras())


def negative_amount_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most negative totals of each table."""
    return profile.negative_amount_sample(_tables(spark, data_dir).both_eras())


def hourly_share_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each table's trips per pickup hour and the change between eras."""
    t = _tables(spark, data_dir)
    return profile.hourly_share_comparison(spark, t.legacy_trips(), t.trips())


def trip_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both trip tables and save the report as JSON."""
    t = _tables(spark, data_dir)
    zones = t.zones()
    report = profile.profile_report(
        {
            "2024": profile.profile_measures(t.trips(), zones, with_days=True),
            "2015": profile.profile_measures(t.legacy_trips()),
        }
    )
    saved = save_report(spark, report, os.path.join(job_dir(spark, "trip_profile_report", data_dir), "report.json"))
    return saved
