"""What to expect of trips to come: how many there will be, and how long they take."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.functions import temporal as tm
from tripframe.operators.joins import bounded_broadcast
from tripframe.schemas import DROPOFF, PICKUP

LOOK_BACK_WEEKS = 4


def zone_demand_forecast(trips: DataFrame, year: int = 2024, weeks: int = LOOK_BACK_WEEKS) -> DataFrame:
    """Expected trips per zone, date and hour: the mean of the same hour ``weeks`` weeks in a row before.

    Forecasts begin when a full look-back lies in ``year``, and end a week after
    it, where ``trips`` is NULL as these hours are still to come.  Hours with
    neither trips nor expected ones are left out.

    Every count is sent forward to the dates that look back at it, so hours
    without trips need no rows of their own.
    """
    zone = "PULocationID"
    counts = trips.where(tm.pickup_year() == year).groupBy(zone, tm.pickup_date().alias("pickup_date"), tm.pickup_hour().alias("pickup_hour")).agg(F.count("*").alias("n"))
    ahead = F.posexplode(F.array(*[F.date_add("pickup_date", 7 * week) for week in range(weeks + 1)])).alias("week", "on")
    spread = counts.select(zone, "pickup_hour", "n", ahead).groupBy(zone, F.col("on").alias("pickup_date"), "pickup_hour")
    sums = spread.agg(F.sum(F.when(F.col("week") == 0, F.col("n"))).alias("actual"), F.sum(F.when(F.col("week") > 0, F.col("n"))).alias("before"))
    first, end = datetime.date(year, 1, 1) + datetime.timedelta(weeks=weeks), datetime.date(year + 1, 1, 7)
    actual = F.when(F.year("pickup_date") == year, F.coalesce("actual", F.lit(0))).alias("trips")
    expected = (F.coalesce("before", F.lit(0)) / weeks).alias("expected_trips")
    return sums.where(F.col("pickup_date").between(F.lit(first), F.lit(end))).select(zone, "pickup_date", "pickup_hour", actual, expected)


def _distance_step(distance: str = "trip_distance") -> Column:
    """Distances that differ by about a tenth share a step."""
    return F.floor(F.log(F.col(distance)) * 10).cast("int")


def _median(values: Column) -> Column:
    return F.percentile_approx(values, 0.5, 10_000)


def learn_durations(rides: DataFrame) -> DataFrame:
    """Typical durations of ``rides``, which have ``duration_minutes`` above 0.

    One row per distance step with its median ``minutes``, and one per hour of
    the weekend or working day with the median ``factor`` between its rides and
    those of the same distance.  A row without step and hour holds the median of all rides.
    """
    rides = rides.select(_distance_step().alias("step"), tm.is_weekend().alias("weekend"), tm.pickup_hour().alias("hour"), "trip_distance", "duration_minutes")
    steps = rides.groupBy("step").agg(_median("duration_minutes").alias("minutes"))
    hours = rides.join(F.broadcast(steps), "step").groupBy("weekend", "hour").agg(_median(F.col("duration_minutes") / F.col("minutes")).alias("factor"))
    every = rides.agg(_median("duration_minutes").alias("minutes")).where("minutes IS NOT NULL")
    return steps.unionByName(hours, allowMissingColumns=True).unionByName(every, allowMissingColumns=True)


def estimate_durations(trips: DataFrame, learned: DataFrame) -> DataFrame:
    """``trips`` with ``estimated_minutes``, from the planned distance and the pickup time alone.

    Distances never seen take the nearest step that was; without a distance or
    anything learned for it, the median of all rides answers.
    """
    steps = learned.where("step IS NOT NULL").select("step", "minutes")
    bounds = steps.agg(F.min("step").alias("low"), F.max("step").alias("high"))
    # Steps without rides take the minutes of the longest distance below them.
    filled = bounds.select(F.explode(F.sequence("low", "high")).alias("at")).join(steps, F.col("step") <= F.col("at")).groupBy("at").agg(F.max_by("minutes", "step").alias("minutes"))
    hours = learned.where("hour IS NOT NULL").select("weekend", "hour", "factor")
    every = learned.where("step IS NULL AND hour IS NULL").select(F.col("minutes").alias("typical"))
    limits = bounds.first()
    step = F.greatest(F.least(_distance_step(), F.lit(limits.high)), F.lit(limits.low)) if limits.low is not None else F.lit(None).cast("int")
    typical = every.first()
    known = trips.withColumns({"at": step, "weekend": tm.is_weekend(), "hour": tm.pickup_hour()})
    known = known.join(bounded_broadcast(filled), "at", "left").join(F.broadcast(hours), ["weekend", "hour"], "left")
    minutes = F.coalesce(F.col("minutes"), F.lit(typical.typical if typical else 1.0)) * F.coalesce("factor", F.lit(1.0))
    return known.select(*trips.columns, minutes.alias("estimated_minutes"))


def timed_trips(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Trips of ``year`` with positive distance and duration, and their ``duration_minutes``."""
    timed = trips.where(tm.pickup_year() == year).withColumn("duration_minutes", tm.duration_minutes())
    columns = ["VendorID", PICKUP, DROPOFF, "passenger_count", "trip_distance", "PULocationID", "DOLocationID", "duration_minutes"]
    return timed.where("duration_minutes > 0 AND trip_distance > 0").select(*columns)
