"""Routes between zones: typical trips, and the fastest ways over other zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions import temporal as tm
from tripframe.operators.joins import spread_join
from tripframe.schemas import DROPOFF, PICKUP
from tripframe.storage import checkpoint_dir

ROUTE = ("PULocationID", "DOLocationID")
#: Zone ids that stand for trips of unknown or outside zones.
CATCH_ALL_ZONES = (264, 265)
#: More than the number of ways from one zone.
RANKS = 1 << 31


def _ridden(trips: DataFrame) -> DataFrame:
    """Trips with positive duration, distance and fare, and their ``duration_minutes``."""
    timed = trips.withColumn("duration_minutes", tm.duration_minutes())
    return timed.where("duration_minutes > 0 AND trip_distance > 0 AND fare_amount > 0")


def _lower_median(column: str):
    """The value at rank ceil(n / 2); tasks count equal values before they meet."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")


def trip_route_comparison(trips: DataFrame) -> DataFrame:
    """Every trip beside the median duration and fare of its route, all trips of the route included."""
    ridden = _ridden(trips)
    routes = ridden.groupBy(*ROUTE).agg(
        F.count("*").alias("route_trips"),
        _lower_median("duration_minutes").alias("median_duration_minutes"),
        _lower_median("fare_amount").alias("median_fare_amount"),
    )
    own = ["VendorID", PICKUP, DROPOFF, *ROUTE, "RatecodeID", "trip_distance", "fare_amount", "duration_minutes"]
    return spread_join(ridden.select(*own), routes, ROUTE).select(
        *own,
        "route_trips",
        "median_duration_minutes",
        "median_fare_amount",
        (F.col("duration_minutes") / F.col("median_duration_minutes")).alias("duration_ratio"),
        (F.col("fare_amount") / F.col("median_fare_amount")).alias("fare_ratio"),
    )


def route_seconds(trips: DataFrame) -> DataFrame:
    """Median seconds of every route between two different known zones: ``from_zone, to_zone, direct_seconds``."""
    between = _ridden(trips).where((F.col(ROUTE[0]) != F.col(ROUTE[1])) & ~F.col(ROUTE[0]).isin(*CATCH_ALL_ZONES) & ~F.col(ROUTE[1]).isin(*CATCH_ALL_ZONES))
    timed = between.select(F.col(ROUTE[0]).alias("from_zone"), F.col(ROUTE[1]).alias("to_zone"), F.round(F.col("duration_minutes") * 60).cast("long").alias("seconds"))
    return timed.groupBy("from_zone", "to_zone").agg(_lower_median("seconds").cast("long").alias("direct_seconds"))


def longer_ways(ways: DataFrame, steps: DataFrame) -> DataFrame:
    """The fastest of ``ways`` with one of ``steps`` added, as ``from_zone, to_zone, found``; all ways have as many rides.

    There are as many candidates as triples of zones.  So each is one number, its
    seconds followed by the rank of its way, of which tasks keep the smallest per
    pair of zones; whole ways would have to be sorted first.
    """
    rank = F.row_number().over(Window.partitionBy("from_zone").orderBy("best.zones"))
    ranked = ways.withColumn("rank", rank)
    scale = F.lit(RANKS).cast("decimal(10,0)")
    starts = ranked.select("from_zone", F.col("to_zone").alias("via"), (F.col("best.seconds").cast("decimal(19,0)") * scale + F.col("rank")).alias("least"))
    onward = steps.select("via", "next", (F.col("more").cast("decimal(19,0)") * scale).alias("more"))
    least = starts.join(onward, "via").where("from_zone <> next").groupBy("from_zone", "next").agg(F.min(F.col("least") + F.col("more")).alias("least"))
    least = least.select("from_zone", "next", F.expr(f"least div {RANKS}").alias("seconds"), (F.col("least") % scale).cast("int").alias("rank"))
    way = F.struct("seconds", (F.col("best.rides") + 1).alias("rides"), F.concat("best.zones", F.array("next")).alias("zones"))
    return least.join(ranked.drop("to_zone"), ["from_zone", "rank"]).select("from_zone", F.col("next").alias("to_zone"), way.alias("found"))


def fastest_ways(routes: DataFrame) -> DataFrame:
    """The fastest way between any two zones that routes join, also over other zones.

    Takes ``from_zone, to_zone, direct_seconds`` and adds ``fastest_seconds``,
    ``rides`` (the fewest of any way that fast) and the ``way`` itself.

    Each turn adds one ride to the ways that the last turn improved, and ends
    when none gets faster.  A route that a detour beats is part of no fastest
    way, so it is left out as soon as that is known.
    """
    checkpoint_dir(routes.sparkSession)
    routes = routes.checkpoint()
    ends = ["from_zone", "to_zone"]
    way = F.struct(F.col("direct_seconds").alias("seconds"), F.lit(1).alias("rides"), F.array(*ends).alias("zones"))
    best = routes.select(*ends, way.alias("best"))
    new, steps = best, routes.select(F.col("from_zone").alias("via"), F.col("to_zone").alias("next"), F.col("direct_seconds").alias("more"))
    while True:
        found = longer_ways(new, steps)
        faster = F.col("best").isNull() | (F.col("found.seconds") < F.col("best.seconds"))
        merged = best.join(found, ends, "full").select(*ends, F.when(faster, F.col("found")).otherwise(F.col("best")).alias("best"), F.coalesce(faster, F.lit(False)).alias("new"))
        merged = merged.checkpoint()
        best, new = merged.drop("new"), merged.where("new").drop("new")
        if new.isEmpty():
            break
        steps = best.where("best.rides = 1").select(F.col("from_zone").alias("via"), F.col("to_zone").alias("next"), F.col("best.seconds").alias("more"))
    return best.join(routes, ends, "left").select(
        *ends, "direct_seconds", F.col("best.seconds").alias("fastest_seconds"), F.col("best.rides").alias("rides"), F.col("best.zones").alias("way")
    )
