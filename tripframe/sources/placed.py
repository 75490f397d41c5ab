"""Trips stored by pickup location, so that a query for a small area reads few files."""

from __future__ import annotations

from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Files of a stored table, unless it has more rows than they should hold.
FILES = 225
ROWS_PER_FILE = 5_000_000


def store_by_location(trips: DataFrame, path: str, latitude: str = "pickup_latitude", longitude: str = "pickup_longitude", most_share: float = 0.02) -> None:
    """Write ``trips`` to ``path`` in files of about equal size, each of a small area, replacing earlier output.

    The area is cut into strips of latitude with equally many pickups, and each
    strip into files by longitude.  Pickups at one place may take several files.
    No file holds more than ``most_share`` of the trips, rounded up.
    """
    rows = trips.count()
    files = max(FILES, ceil(rows / ROWS_PER_FILE))
    strips = isqrt(files)
    cuts = trips.agg(F.percentile_approx(latitude, [i / strips for i in range(1, strips)], 100_000)).first()[0] or []
    strip = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(latitude))) if cuts else F.lit(0)
    order = ["_strip", longitude, latitude, "_place"]
    placed = trips.withColumns({"_strip": strip, "_place": F.monotonically_increasing_id()}).repartitionByRange(files, *order).sortWithinPartitions(*order)
    limited = placed.drop("_strip", "_place").write.option("maxRecordsPerFile", max(1, ceil(rows * most_share)))
    limited.mode("overwrite").parquet(path)


def stored_files(spark: SparkSession, path: str, latitude: str = "pickup_latitude", longitude: str = "pickup_longitude") -> DataFrame:
    """The files of a stored table with their number of trips and range of pickups."""
    ranges = [f(c).alias(f"{name}_{side}") for c, side in ((latitude, "latitude"), (longitude, "longitude")) for name, f in (("min", F.min), ("max", F.max))]
    return spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.count("*").alias("trips"), *ranges)
