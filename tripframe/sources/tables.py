"""The Parquet tables of a trip data folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``taxi_trips`` -- recent trips, zone layout plus two trailing charges;
* ``taxi_trips_legacy`` -- older trips, coordinate layout;
* ``taxi_zones`` -- the zone lookup, id stored as text;
* ``trip_feed_lines`` -- raw delivered CSV files, one row per line;
* ``trip_feed_deliveries`` -- when each of these files had landed.

Reads are lazy: Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TRIPS = "taxi_trips"
LEGACY_TRIPS = "taxi_trips_legacy"
ZONES = "taxi_zones"
FEED_LINES = "trip_feed_lines"
DELIVERIES = "trip_feed_deliveries"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan any Parquet dataset."""
    return spark.read.parquet(path)


class TripTables:
    """Lazy handles on the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def trips(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, TRIPS)

    def legacy_trips(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, LEGACY_TRIPS)

    def zones(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, ZONES)

    def feed_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, FEED_LINES)

    def both_eras(self) -> dict[str, DataFrame]:
        """The two trip tables labelled by the year their records come from."""
        return {"2024": self.trips(), "2015": self.legacy_trips()}
