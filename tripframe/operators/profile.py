"""Data-quality profile of trip tables.

Each measure is one aggregation pass over the columns it needs: the NULL
profile and the negative-total count share a single global aggregate, the
hour and day distributions are small group-bys, and the lookup measures
reuse one count per pickup zone.  Results are long-form DataFrames, so a
report is written by Spark rather than assembled on the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.functions import temporal as tm
from tripframe.operators import zones as zone_ops
from tripframe.operators.fares import union_datasets
from tripframe.operators.joins import bounded_broadcast
from tripframe.schemas import PICKUP


def null_profile_of(df: DataFrame) -> DataFrame:
    """``column_name, data_type, null_count, null_percentage, position``.

    NaN is not NULL.  The percentage is NULL for an empty table.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)
    ]
    types = dict(df.dtypes)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
                F.lit(i).alias("position"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return (
        df.agg(*aggs)
        .select("_rows", F.inline(entries))
        .withColumn("null_percentage", F.try_divide(F.col("null_count") * F.lit(100.0), F.col("_rows")))
        .select("column_name", "data_type", "null_count", "null_percentage", "position")
    )


def null_profile(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count and percentage of every column of every table, highest first."""
    out = union_datasets({label: null_profile_of(df) for label, df in datasets.items()})
    return out.orderBy("dataset", F.col("null_percentage").desc_nulls_last(), "position").drop("position")


def hour_distribution(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Trips per pickup hour in each table; a NULL pickup has a NULL hour."""
    parts = {
        label: df.groupBy(tm.pickup_hour().alias("pickup_hour")).agg(F.count(F.lit(1)).alias("count"))
        for label, df in datasets.items()
    }
    return union_datasets(parts).orderBy("dataset", F.col("pickup_hour").asc_nulls_first())


def day_distribution(trips: DataFrame) -> DataFrame:
    """Trips per day of the month, all months pooled."""
    return (
        trips.groupBy(tm.pickup_day().alias("pickup_day"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("pickup_day").asc_nulls_first())
    )


def negative_amount_count(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Rows with a total below zero, one row per table even when 0."""
    parts = {
        label: df.agg(F.count_if(F.col("total_amount") < 0).alias("negative_total_amount"))
        for label, df in datasets.items()
    }
    return union_datasets(parts)


def _anomalies(df: DataFrame) -> DataFrame:
    return df.select("trip_distance", tm.duration_minutes().alias("duration_minutes"), "total_amount")


def _top(df: DataFrame, first, rest: list[str], k: int) -> DataFrame:
    return df.orderBy(first, *[F.col(c).asc_nulls_last() for c in rest]).limit(int(k))


def longest_distance_trips(datasets: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """The ``k`` largest metered distances of each table, unfiltered."""
    return union_datasets(
        {
            label: _top(_anomalies(df), F.col("trip_distance").desc_nulls_last(), ["duration_minutes", "total_amount"], k)
            for label, df in datasets.items()
        }
    )


def longest_duration_trips(datasets: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """The ``k`` largest durations of each table; NULL durations rank last."""
    return union_datasets(
        {
            label: _top(_anomalies(df), F.col("duration_minutes").desc_nulls_last(), ["trip_distance", "total_amount"], k)
            for label, df in datasets.items()
        }
    )


def negative_amount_sample(datasets: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """The ``k`` most negative totals of each table."""
    return union_datasets(
        {
            label: _top(
                _anomalies(df.where(F.col("total_amount") < 0)),
                F.col("total_amount").asc_nulls_last(),
                ["trip_distance", "duration_minutes"],
                k,
            )
            for label, df in datasets.items()
        }
    )


def hourly_share_comparison(spark: SparkSession, older: DataFrame, newer: DataFrame) -> DataFrame:
    """Share of each table's trips per pickup hour (all 24 hours) and the change.

    One group-by per table gives at most 25 rows each; the 24-hour frame
    they are joined to is fixed in size.
    """
    def shares(df: DataFrame, name: str) -> DataFrame:
        counted = df.where(F.col(PICKUP).isNotNull()).groupBy(tm.pickup_hour().alias("pickup_hour")).agg(
            F.count(F.lit(1)).alias("n")
        )
        return counted.select("pickup_hour", F.col("n").alias(name))

    hours = spark.range(24).select(F.col("id").cast("int").alias("pickup_hour"))
    joined = (
        hours.join(F.broadcast(shares(older, "_old")), "pickup_hour", "left")
        .join(F.broadcast(shares(newer, "_new")), "pickup_hour", "left")
    )
    everything = Window.partitionBy()

    def share(c):
        total = F.sum(c).over(everything)
        return F.try_divide(F.coalesce(F.col(c), F.lit(0)) * F.lit(100.0), total)

    out = joined.select("pickup_hour", share("_old").alias("share_2015"), share("_new").alias("share_2024"))
    return out.withColumn("share_change", F.col("share_2024") - F.col("share_2015")).orderBy("pickup_hour")


REPORT_COLUMNS = ["dataset", "metric", "key", "value"]


def _metric(df: DataFrame, metric: str, key, value) -> DataFrame:
    return df.select(
        F.lit(metric).alias("metric"),
        (key.cast("string") if key is not None else F.lit(None).cast("string")).alias("key"),
        value.cast("double").alias("value"),
    )


def _column_measures(trips: DataFrame) -> DataFrame:
    """``null_percentage`` per column and ``negative_total_amount``, from one aggregate row."""
    cols = trips.columns
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("total_amount") < 0).alias("_neg")] + [
        F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)
    ]

    def entry(metric: str, key, value):
        return F.struct(
            F.lit(metric).alias("metric"),
            (F.lit(key) if key is not None else F.lit(None)).cast("string").alias("key"),
            value.cast("double").alias("value"),
        )

    entries = [
        entry("null_percentage", c, F.try_divide(F.col(f"_n{i}") * F.lit(100.0), F.col("_rows")))
        for i, c in enumerate(cols)
    ]
    entries.append(entry("negative_total_amount", None, F.col("_neg")))
    return trips.agg(*aggs).select(F.inline(F.array(*entries)))


def _time_measures(trips: DataFrame, hour, day) -> DataFrame:
    """``hour_trips`` (and ``day_trips`` when ``day`` is given) from one pass.

    With days, one GROUPING SETS aggregation counts per hour and per day in
    the same scan and the same shuffle; ``grouping_id`` tells the two apart
    (it is 1 for the per-hour rows, where the day is rolled up).
    """
    if day is None:
        hours = trips.groupBy(hour.alias("h")).agg(F.count(F.lit(1)).alias("n"))
        return _metric(hours, "hour_trips", F.col("h"), F.col("n"))
    counted = (
        trips.select(hour.alias("h"), day.alias("d"))
        .groupingSets([["h"], ["d"]], "h", "d")
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    )
    per_hour = F.col("gid") == 1
    return counted.select(
        F.when(per_hour, F.lit("hour_trips")).otherwise(F.lit("day_trips")).alias("metric"),
        F.when(per_hour, F.col("h")).otherwise(F.col("d")).cast("string").alias("key"),
        F.col("n").cast("double").alias("value"),
    )


def profile_measures(
    trips: DataFrame,
    zones: DataFrame | None = None,
    with_days: bool = False,
    hour_col: str | None = None,
    day_col: str | None = None,
    top_k: int = 10,
) -> DataFrame:
    """The profile of one table as ``metric, key, value`` rows.

    ``null_percentage`` per column, ``hour_trips`` per pickup hour,
    ``day_trips`` per day of month (``with_days``), ``negative_total_amount``
    and, given a lookup, ``joinability_percentage`` and the ``top_k``
    ``top_pickup_zone`` counts.  Stored ``hour_col``/``day_col`` columns are
    used when the table has them.

    One global aggregate gives all NULL counts and the negative count; one
    aggregate per (hour, day) cell gives both distributions; one count per
    pickup zone feeds the lookup measures.
    """
    hour = F.col(hour_col) if hour_col else tm.pickup_hour()
    day = (F.col(day_col) if day_col else tm.pickup_day()) if with_days else None
    parts = [_column_measures(trips), _time_measures(trips, hour, day)]
    if zones is not None:
        per_zone = zone_ops.pickup_zone_counts(trips)
        ids = zone_ops.lookup_rows(zones).select(F.col("zone_id").alias("PULocationID")).distinct()
        known = per_zone.join(bounded_broadcast(ids.withColumn("_hit", F.lit(True))), "PULocationID", "left")
        cover = known.agg(
            F.try_divide(
                F.coalesce(F.sum(F.when(F.col("_hit"), F.col("count"))), F.lit(0)) * F.lit(100.0),
                F.sum("count"),
            ).alias("v")
        )
        parts.append(_metric(cover, "joinability_percentage", None, F.col("v")))
        top = (
            known.where(F.col("_hit"))
            .orderBy(F.desc("count"), F.asc("PULocationID"))
            .limit(int(top_k))
        )
        parts.append(_metric(top, "top_pickup_zone", F.col("PULocationID"), F.col("count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_report(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table :func:`profile_measures` into ``dataset, metric, key, value``."""
    return union_datasets(dict(profiles)).select(REPORT_COLUMNS)
