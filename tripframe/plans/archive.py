"""Jobs that keep all trips: one archive of every delivered file, and a table stored by location."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripframe.plans.feed import fields_by_header_cte
from tripframe.plans.workspace import job_dir
from tripframe.sources.archive import ARCHIVE_COLUMNS, SHARED_NAMES, distinct_trips, read_by_header
from tripframe.sources.placed import store_by_location, stored_files
from tripframe.sources.tables import TripTables

_NAMES = ", ".join(n for n, _ in ARCHIVE_COLUMNS)

TRIP_ARCHIVE_SQL = f"""
WITH {fields_by_header_cte(ARCHIVE_COLUMNS, SHARED_NAMES)}
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, {_NAMES}, COUNT(*) AS copies FROM by_header GROUP BY {_NAMES}
"""


def save_archive(lines: DataFrame, path: str) -> DataFrame:
    """Write the distinct trips of all files to ``path``, split by pickup month, replacing what was there."""
    read = read_by_header(lines)
    read.rejected.write.mode("overwrite").json(os.path.join(path, "rejected_files"))
    trips = distinct_trips(read.rows)
    table = os.path.join(path, "trips")
    trips.hint("rebalance", "pickup_month").write.mode("overwrite").partitionBy("pickup_month").parquet(table)
    return lines.sparkSession.read.schema(trips.schema).parquet(table).select(trips.columns)


def trip_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered file of both years, re-sent ones included, as one table of distinct trips by month."""
    return save_archive(TripTables(spark, data_dir).feed_lines(), job_dir(spark, "trip_archive", data_dir))


def trips_stored_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """All older trips stored so that pickups close together share files, and the list of these files."""
    path = os.path.join(job_dir(spark, "trips_stored_by_location", data_dir), "trips")
    store_by_location(TripTables(spark, data_dir).legacy_trips(), path)
    return stored_files(spark, path)
