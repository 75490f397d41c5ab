"""Centres of pickups, to place taxi stands where riders are."""

from __future__ import annotations

from math import hypot

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.functions.geo import in_box

#: Kilometres per degree of latitude and longitude in the service area, taken as a plane.
KM_PER_LATITUDE, KM_PER_LONGITUDE = 111.2, 84.3
#: Width of the cells (km) that stand for their pickups while centres are searched.
CELL_KM = 0.05


def _with_centre(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """``points`` with the number of the nearest centre and the distance to it."""
    ways = [F.struct(F.hypot(F.col("x") - x, F.col("y") - y).alias("km"), F.lit(i).alias("centre")) for i, (x, y) in enumerate(centres)]
    return points.withColumn("near", F.array_min(F.array(*ways))).select("x", "y", "near.*")


def _first_centres(points: DataFrame, k: int) -> list[tuple[float, float]]:
    """Centres that k-means finds among cells, of which there can be no more than the area holds."""
    cell = [F.floor(F.col(c) / CELL_KM) for c in ("x", "y")]
    cells = points.groupBy(cell[0].alias("cx"), cell[1].alias("cy")).agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").cast("double").alias("trips"))
    cells = cells.select(array_to_vector(F.array("x", "y")).alias("features"), "trips").persist()
    try:
        model = KMeans(k=k, seed=7, maxIter=200, tol=0.01, weightCol="trips").fit(cells)
        return [tuple(map(float, c)) for c in model.clusterCenters()]
    finally:
        cells.unpersist()


def pickup_hotspots(trips: DataFrame, k: int = 10, settled_km: float = 0.05) -> DataFrame:
    """``k`` centres, each within ``settled_km`` of the mean position of the pickups nearest to it.

    Only pickups inside the service area count, repeated ones each time.  With
    fewer than ``k`` positions there is one centre per position.  A centre that
    no pickup is nearest to moves to the pickup farthest from its own centre.
    """
    points = trips.where(in_box("pickup_latitude", "pickup_longitude")).select(
        (F.col("pickup_longitude") * KM_PER_LONGITUDE).alias("x"), (F.col("pickup_latitude") * KM_PER_LATITUDE).alias("y")
    )
    places = points.distinct().limit(k + 1).collect()
    centres = [tuple(p) for p in places] if len(places) <= k else _first_centres(points, k)
    wanted = min(k, len(places))
    while centres:
        found = {
            row.centre: row
            for row in _with_centre(points, centres)
            .groupBy("centre")
            .agg(F.count("*").alias("trips"), F.avg("x").alias("x"), F.avg("y").alias("y"), F.avg("km").alias("km"), F.max(F.struct("km", "x", "y")).alias("far"))
            .collect()
        }
        if len(found) == wanted and all(hypot(found[i].x - x, found[i].y - y) <= settled_km / 2 for i, (x, y) in enumerate(centres)):
            break
        farthest = sorted((row.far for row in found.values()), reverse=True)[: wanted - len(found)]
        centres = [(row.x, row.y) for row in found.values()] + [(far.x, far.y) for far in farthest]
    rows = sorted(((found[i].trips, y / KM_PER_LATITUDE, x / KM_PER_LONGITUDE, found[i].km) for i, (x, y) in enumerate(centres)), reverse=True)
    return trips.sparkSession.createDataFrame(
        [(n, latitude, longitude, count, km) for n, (count, latitude, longitude, km) in enumerate(rows, 1)],
        "hotspot int, latitude double, longitude double, trips long, mean_distance_km double",
    )
