"""Demand reports: when trips start, how many, and what they earn.

Every report aggregates on small keys (date, hour, band, zone), so Spark
combines rows map-side before the shuffle and only the partial aggregates
move.  A hot key costs one slightly larger partial row, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.functions import temporal as tm
from tripframe.operators import filters

HOURLY_DEMAND_COLUMNS = [
    "pickup_date",
    "pickup_hour",
    "time_band",
    "trips",
    "unique_pickup_zones",
    "avg_passenger_count",
    "avg_duration_minutes",
    "avg_trip_distance",
    "avg_total_amount",
    "total_revenue",
    "trip_share_in_personal_window",
]


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``total_rows``: the number of rows (repeats included)."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def distinct_pickup_zones(trips: DataFrame, keys: Sequence) -> DataFrame:
    """Exact number of distinct non-NULL pickup zones per group of ``keys``."""
    return trips.groupBy(*keys).agg(F.count_distinct("PULocationID").alias("unique_pickup_zones"))


def trip_share(trips: DataFrame, keys: Sequence) -> DataFrame:
    """Per group: trips with a vendor, and their percentage of *all* rows.

    The denominator counts every row, so shares add up to less than 100
    when vendors are missing.  ``keys`` may have any number of groups, so the
    denominator is a scalar subquery (one aggregate row) rather than a window
    that would gather every group into one task.
    """
    total = trips.select(F.count(F.lit(1))).scalar()
    grouped = trips.groupBy(*keys).agg(F.count("VendorID").alias("trips"))
    return grouped.withColumn(
        "trip_share_in_personal_window", F.try_divide(F.col("trips") * F.lit(100.0), total)
    )


def trip_calendar_enrichment(trips: DataFrame) -> DataFrame:
    """Every trip with its pickup calendar parts, weekday, band and duration."""
    minutes = tm.duration_minutes()
    cols = tm.calendar_columns()
    cols["duration_minutes"] = minutes
    cols["duration_hours"] = minutes / F.lit(60.0)
    return trips.withColumns(cols)


def hourly_demand(
    trips: DataFrame,
    days: Sequence[int] = filters.DEMAND_DAYS,
    day_col: str | None = None,
    hour_col: str | None = None,
) -> DataFrame:
    """Per pickup date and hour of valid trips on ``days``.

    ``trips`` counts rows with a vendor; the share divides it by *all*
    qualifying rows, so shares add up to less than 100 when vendors are
    missing.  The band is a function of the hour and is attached after the
    aggregation.  The share's denominator is a window over the aggregated
    rows (one per date-hour), never over trips.
    """
    valid = filters.valid_demand_trips(trips, days, day_col=day_col)
    hour = F.col(hour_col) if hour_col else tm.pickup_hour()
    agg = (
        valid.groupBy(tm.pickup_date().alias("pickup_date"), hour.alias("pickup_hour"))
        .agg(
            F.count("VendorID").alias("trips"),
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct("PULocationID").alias("unique_pickup_zones"),
            F.avg("passenger_count").alias("avg_passenger_count"),
            F.avg(tm.duration_minutes()).alias("avg_duration_minutes"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.avg("total_amount").alias("avg_total_amount"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )
    everything = Window.partitionBy()
    return agg.withColumns(
        {
            "time_band": tm.time_band("pickup_hour"),
            "trip_share_in_personal_window": F.try_divide(
                F.col("trips") * F.lit(100.0), F.sum("_rows").over(everything)
            ),
        }
    ).select(HOURLY_DEMAND_COLUMNS)


def busiest_hours(
    trips: DataFrame,
    days: Sequence[int] = filters.DEMAND_DAYS,
    k: int = 10,
    day_col: str | None = None,
    hour_col: str | None = None,
) -> DataFrame:
    """The ``k`` busiest date-hours of :func:`hourly_demand`.

    Ordered by trips, then revenue (both descending), then date and hour.
    Sort plus limit plans as a per-partition top-k merged on one task.
    """
    return hourly_demand(trips, days, day_col=day_col, hour_col=hour_col).orderBy(
        F.desc("trips"), F.desc("total_revenue"), F.asc("pickup_date"), F.asc("pickup_hour")
    ).limit(int(k))


# Spark SQL form of the busiest-hours report.  It counts every qualifying row
# (vendor or not) and has no band or share column.
BUSIEST_HOURS_SPARK_SQL = """
SELECT to_date(tpep_pickup_datetime) AS pickup_date,
       hour(tpep_pickup_datetime) AS pickup_hour,
       COUNT(*) AS trips,
       COUNT(DISTINCT PULocationID) AS unique_pickup_zones,
       AVG(passenger_count) AS avg_passenger_count,
       AVG((unix_timestamp(tpep_dropoff_datetime) - unix_timestamp(tpep_pickup_datetime)) / 60.0D) AS avg_duration_minutes,
       AVG(trip_distance) AS avg_trip_distance,
       AVG(total_amount) AS avg_total_amount,
       SUM(total_amount) AS total_revenue
FROM {trips}
WHERE tpep_pickup_datetime IS NOT NULL
  AND tpep_dropoff_datetime IS NOT NULL
  AND (unix_timestamp(tpep_dropoff_datetime) - unix_timestamp(tpep_pickup_datetime)) / 60.0D > 0
  AND trip_distance > 0
  AND total_amount > 0
  AND dayofmonth(tpep_pickup_datetime) IN ({days})
GROUP BY to_date(tpep_pickup_datetime), hour(tpep_pickup_datetime)
ORDER BY trips DESC, total_revenue DESC, pickup_date ASC, pickup_hour ASC
LIMIT {k}
"""


def busiest_hours_sql(spark: SparkSession, trips: DataFrame, days: Sequence[int] = filters.DEMAND_DAYS, k: int = 10) -> DataFrame:
    """The busiest-hours report written in Spark SQL over ``trips``."""
    text = BUSIEST_HOURS_SPARK_SQL.replace("{days}", ", ".join(str(int(d)) for d in days)).replace("{k}", str(int(k)))
    return spark.sql(text, trips=trips)


def _band_aggregates():
    return [
        F.count("VendorID").alias("trips"),
        F.avg(tm.duration_minutes()).alias("avg_duration"),
        F.avg("trip_distance").alias("avg_distance"),
        F.sum("total_amount").alias("total_revenue"),
    ]


def time_band_summary(trips: DataFrame, days: Sequence[int] = filters.DEMAND_DAYS) -> DataFrame:
    """Valid demand trips per time-of-day band."""
    valid = filters.valid_demand_trips(trips, days)
    return valid.groupBy(tm.time_band(tm.pickup_hour()).alias("time_band")).agg(*_band_aggregates())


def weekend_band_summary(trips: DataFrame, days: Sequence[int] = filters.DEMAND_DAYS) -> DataFrame:
    """Valid demand trips per weekday/weekend flag and time-of-day band."""
    valid = filters.valid_demand_trips(trips, days)
    return valid.groupBy(
        tm.is_weekend().alias("is_weekend"), tm.time_band(tm.pickup_hour()).alias("time_band")
    ).agg(*_band_aggregates())


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Trips and revenue per weekday and pickup hour over all rows."""
    agg = trips.groupBy(tm.weekday().alias("weekday"), tm.pickup_hour().alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_total_amount"),
    )
    is_weekend = (
        F.when(F.col("weekday").isNull(), F.lit(None).cast("int"))
        .when(F.col("weekday").isin("Sat", "Sun"), F.lit(1))
        .otherwise(F.lit(0))
    )
    return agg.select("weekday", "pickup_hour", is_weekend.alias("is_weekend"), "trips", "total_revenue", "avg_total_amount")


def monthly_trip_summary(trips: DataFrame) -> DataFrame:
    """Trips, revenue, mean distance and refunds per pickup year and month."""
    return trips.groupBy(tm.pickup_year().alias("pickup_year"), tm.pickup_month().alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.count_if(F.col("total_amount") < 0).alias("refunds"),
    )


def zone_daily_demand(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone id and pickup date."""
    return trips.groupBy("PULocationID", tm.pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )
