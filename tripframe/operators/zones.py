"""Zone lookup reports: coverage, names, top zones and per-zone counts.

The lookup stores its key as text.  A lookup row matches an integer zone id
when its text, trimmed of blanks, reads as that integer; other text matches
nothing.  A lookup may hold the same id twice.

Every report here aggregates the trips by zone id *before* touching the
lookup, so the join sees at most one row per id on the trip side.  A zone
that holds a third of all trips is then one partial-aggregate row per map
task, and the join itself is between two tables of a few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions.parsing import lookup_id
from tripframe.operators import filters, mobility
from tripframe.operators.joins import bounded_broadcast


def lookup_rows(zones: DataFrame) -> DataFrame:
    """Lookup rows with a usable integer id (``zone_id``); copies are kept."""
    return zones.select(lookup_id("LocationID").alias("zone_id"), "Borough", "Zone", "service_zone").where(
        F.col("zone_id").isNotNull()
    )


def zone_lookup_clean(zones: DataFrame) -> DataFrame:
    """One row per integer id.

    When several rows give an id, the one with the smallest (Borough, Zone,
    service_zone) wins, NULLs last, so exact copies collapse.  Text is kept as
    stored.
    """
    def nulls_last(c):
        return [F.col(c).isNull(), F.col(c)]

    best = F.min(F.struct(*nulls_last("Borough"), *nulls_last("Zone"), *nulls_last("service_zone")))
    return (
        lookup_rows(zones)
        .groupBy("zone_id")
        .agg(best.alias("_best"))
        .select(
            F.col("zone_id").alias("LocationID"),
            F.col("_best").getField("Borough").alias("Borough"),
            F.col("_best").getField("Zone").alias("Zone"),
            F.col("_best").getField("service_zone").alias("service_zone"),
        )
    )


def zone_names(zones: DataFrame) -> DataFrame:
    """``zone_id, Zone``: one name per id, the smallest when rows disagree
    (NULL only if every matching row has a NULL name)."""
    return lookup_rows(zones).groupBy("zone_id").agg(F.min("Zone").alias("Zone"))


def _trips_per_id(trips: DataFrame, key: str) -> DataFrame:
    return trips.groupBy(F.col(key).alias("zone_id")).agg(F.count(F.lit(1)).alias("n"))


def lookup_coverage(trips: DataFrame, zones: DataFrame, key: str = "PULocationID") -> DataFrame:
    """Share of trips whose ``key`` some lookup row matches.

    Each trip counts once however many lookup rows match it; a NULL id never
    matches.  The percentage is NULL for an empty trip table.
    """
    ids = lookup_rows(zones).select("zone_id").distinct().withColumn("_hit", F.lit(True))
    per_id = _trips_per_id(trips, key).join(bounded_broadcast(ids), "zone_id", "left")
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched_rows"),
    ).withColumn(
        "joinability_percentage",
        F.try_divide(F.col("matched_rows") * F.lit(100.0), F.col("total_rows")),
    )


def pickup_zone_counts(trips: DataFrame) -> DataFrame:
    """``PULocationID, count`` over all trips."""
    return trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("count"))


def top_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zone ids with most trips among ids found in the lookup.

    Unknown ids are dropped before ranking, so they never take a place; ties
    go to the smaller id.
    """
    names = zone_names(zones).withColumnRenamed("zone_id", "PULocationID")
    counted = pickup_zone_counts(trips).join(bounded_broadcast(names), "PULocationID", "inner")
    return (
        counted.select("PULocationID", "Zone", "count")
        .orderBy(F.desc("count"), F.asc("PULocationID"))
        .limit(int(k))
    )


def trips_by_zone(trips: DataFrame, zones: DataFrame, key: str = "PULocationID", strategy: str = "broadcast") -> DataFrame:
    """Paid trips paired with every lookup row matching ``key``, counted per Zone.

    A lookup row stored twice counts its trips twice; trips without a match
    drop out; two ids sharing a name share a row.  The paid trips are counted
    per id first and the counts are joined, which gives the same pair count
    as joining trip by trip.  ``strategy="merge"`` forces a sort-merge join
    (no broadcast) for the join step.
    """
    per_id = _trips_per_id(filters.paid_trips(trips), key)
    rows = lookup_rows(zones).select("zone_id", "Zone")
    if strategy == "merge":
        joined = per_id.join(rows.hint("merge"), "zone_id", "inner")
    elif strategy == "broadcast":
        joined = per_id.join(bounded_broadcast(rows), "zone_id", "inner")
    else:
        raise ValueError("strategy must be 'broadcast' or 'merge'")
    return joined.groupBy("Zone").agg(F.sum("n").cast("bigint").alias("count"))


def top_routes(trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent directed (pickup, dropoff) zone pairs.

    Same-zone pairs count and a NULL id is a value of its own; ties go to the
    smaller pickup id, then the smaller dropoff id, NULLs last.
    """
    return (
        trips.groupBy("PULocationID", "DOLocationID")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.col("PULocationID").asc_nulls_last(), F.col("DOLocationID").asc_nulls_last())
        .limit(int(k))
    )


def top_routes_named(trips: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """:func:`top_routes` with the names of both zones (NULL when unknown)."""
    names = bounded_broadcast(zone_names(zones))
    pu = names.select(F.col("zone_id").alias("PULocationID"), F.col("Zone").alias("pickup_zone"))
    do = names.select(F.col("zone_id").alias("DOLocationID"), F.col("Zone").alias("dropoff_zone"))
    return (
        top_routes(trips, k)
        .join(pu, "PULocationID", "left")
        .join(do, "DOLocationID", "left")
        .select("PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "count")
    )


def congestion_by_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone id: moving trips, aggregate speed, congested share, name."""
    per_zone = (
        mobility.zone_speed_inputs(trips)
        .groupBy("PULocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.try_divide(F.sum("trip_distance_km"), F.sum("duration_hours")).alias("agg_speed_kmh"),
            F.avg("congestion_candidate").alias("congestion_candidate_share"),
        )
    )
    names = zone_names(zones).withColumnRenamed("zone_id", "PULocationID")
    return per_zone.join(bounded_broadcast(names), "PULocationID", "left").select(
        "PULocationID", "Zone", "trips", "agg_speed_kmh", "congestion_candidate_share"
    )


def zone_flow_balance(trips: DataFrame) -> DataFrame:
    """Per zone, date and hour: trips departing and arriving, and the day's running balance.

    A trip departs at its pickup and arrives at its dropoff, each in its own
    zone and hour.  Every trip counts, whatever its duration, year or zone id.
    """

    def end(zone: str, at: str, leaves: int):
        return F.struct(F.col(zone).alias("zone_id"), F.col(at).alias("at"), F.lit(leaves).alias("leaves"))

    ends = F.array(end("PULocationID", "tpep_pickup_datetime", 1), end("DOLocationID", "tpep_dropoff_datetime", 0))
    flows = (
        trips.select(F.inline(ends))
        .groupBy("zone_id", F.to_date("at").alias("flow_date"), F.hour("at").alias("flow_hour"))
        .agg(F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals"))
    )
    day = Window.partitionBy("zone_id", "flow_date").orderBy("flow_hour")
    return flows.withColumn("net", F.col("arrivals") - F.col("departures")).withColumn("day_balance", F.sum("net").over(day))
