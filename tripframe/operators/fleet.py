"""How many taxis are needed: at every minute, and if parties shared rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.schemas import DROPOFF, PICKUP

SHARING_MINUTES = 10


def _metered_once(trips: DataFrame) -> DataFrame:
    """Trips without refunds; equal rows are one trip, as a repeated record is no second taxi."""
    return trips.where(~F.coalesce(F.col("total_amount") < 0, F.lit(False))).distinct()


def _minute_at_or_after(ts: str) -> Column:
    """The first whole minute that isn't before ``ts``, in minutes since 1970."""
    fraction = (F.extract(F.lit("SECOND"), F.col(ts)) % 1 > 0).cast("int")
    return F.ceil((F.unix_timestamp(ts) + fraction) / 60)


def taxis_under_way(trips: DataFrame) -> DataFrame:
    """Number of trips under way at every minute with any: ``minute, taxis``.

    A trip is under way from its pickup to just before its dropoff, however many
    days that takes.  Trips become a rise and a fall; running totals are taken
    within each day, and every day starts from the total of the days before.
    """
    begin, end = F.col("begin"), F.col("end")
    spans = _metered_once(trips).select(_minute_at_or_after(PICKUP).alias("begin"), _minute_at_or_after(DROPOFF).alias("end")).where(begin < end)
    changes = spans.select(F.inline(F.array(F.struct(begin.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))))
    changes = changes.groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", F.floor(F.col("at") / 1440))
    # One row per day with any change.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("day").agg(F.sum("change").alias("total"), F.min("at").alias("first"))
    days = days.select("day", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"), F.lead("first").over(Window.orderBy("day")).alias("next_day"))
    own = Window.partitionBy("day").orderBy("at")
    running = changes.join(days, "day").select(
        "at", (F.col("carried") + F.sum("change").over(own)).alias("taxis"), F.coalesce(F.lead("at").over(own), F.col("next_day")).alias("until")
    )
    minutes = running.where("taxis > 0").select(F.explode(F.sequence("at", F.col("until") - 1)).alias("at"), "taxis")
    return minutes.select(F.expr("timestampadd(MINUTE, at, timestamp_ntz'1970-01-01')").alias("minute"), "taxis")


def shared_ride_potential(trips: DataFrame, minutes: int = SHARING_MINUTES) -> DataFrame:
    """Per route, the most pairs of trips that could share a taxi, each leaving within ``minutes`` of the other.

    Returns ``PULocationID, DOLocationID, trips, shared_rides, taxis_needed``.
    Trips whose neighbours in time are close enough form a run, in which every
    second trip joins the one before it.  Runs are found over counts per
    second, so a busy route is as many rows as it has seconds with pickups.
    """
    route = ["PULocationID", "DOLocationID"]
    rides = _metered_once(trips).where(F.col(DROPOFF) > F.col(PICKUP))
    pickups = rides.groupBy(*route, F.unix_timestamp(PICKUP).alias("at")).agg(F.count("*").alias("trips"))
    ordered = Window.partitionBy(*route).orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(ordered) > 60 * minutes, F.lit(True))
    runs = pickups.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(ordered))
    runs = runs.groupBy(*route, "run").agg(F.sum("trips").alias("trips"))
    shared = F.sum(F.floor(F.col("trips") / 2)).alias("shared_rides")
    return runs.groupBy(*route).agg(F.sum("trips").alias("trips"), shared).withColumn("taxis_needed", F.col("trips") - F.col("shared_rides"))
