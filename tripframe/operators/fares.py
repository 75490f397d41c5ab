"""Fare reports: rate codes, tips and fare correlations.

Reports that cover several trip tables take a mapping ``{label: DataFrame}``
and return one result with a ``dataset`` column.  Each table is aggregated on
its own and only the small results are unioned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.functions import temporal as tm
from tripframe.operators import filters
from tripframe.schemas import rate_code_column


def union_datasets(parts: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for label, df in parts.items():
        tagged = df.select(F.lit(label).alias("dataset"), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("no datasets given")
    return out


def rate_code_counts(trips: DataFrame) -> DataFrame:
    """Paid trips per rate code; NULL is a group of its own."""
    code = rate_code_column(trips)
    return filters.paid_trips(trips).groupBy(F.col(code).alias("RatecodeID")).agg(F.count(F.lit(1)).alias("trips"))


# Spark SQL form of the paid-trip count per rate code.
RATE_CODE_COUNTS_SPARK_SQL = """
SELECT {code} AS RatecodeID, COUNT(*) AS trips
FROM {trips}
WHERE trip_distance > 0 AND fare_amount > 0
GROUP BY {code}
"""


def rate_code_counts_sql(spark: SparkSession, trips: DataFrame) -> DataFrame:
    code = rate_code_column(trips)
    return spark.sql(RATE_CODE_COUNTS_SPARK_SQL.replace("{code}", f"`{code}`"), trips=trips)


def rate_code_counts_named(trips: DataFrame, count_name: str = "count") -> DataFrame:
    """Paid trips per rate code with the count under ``count_name``."""
    return rate_code_counts(trips).withColumnRenamed("trips", count_name)


def rate_code_share_by_era(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Paid trips per rate code in each table with its share of that table."""
    counts = union_datasets({label: rate_code_counts(df) for label, df in datasets.items()})
    per_dataset = Window.partitionBy("dataset")
    return counts.withColumn(
        "share_percentage", F.try_divide(F.col("trips") * F.lit(100.0), F.sum("trips").over(per_dataset))
    )


def avg_tip_by_vendor(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Mean tip per vendor in each table, unfiltered; NULL vendor is a group."""
    parts = {
        label: df.groupBy("VendorID").agg(F.avg("tip_amount").alias("avg_tip_amount"))
        for label, df in datasets.items()
    }
    return union_datasets(parts).orderBy("dataset", F.col("VendorID").asc_nulls_last())


def avg_tip_by_vendor_band(trips: DataFrame) -> DataFrame:
    """Trips, mean tip and card trips per vendor and time-of-day band."""
    return trips.groupBy("VendorID", tm.time_band(tm.pickup_hour()).alias("time_band")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.count_if(F.col("payment_type") == 1).alias("card_trips"),
    )


def payment_type_tips(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and payment type: trips, mean tip and tip share of fare.

    ``tip_share_of_fare`` is total tip over total fare among rows with a
    positive fare (NULL when there is none); tips skip NULLs.
    """
    parts = {}
    for label, df in datasets.items():
        positive = F.col("fare_amount") > 0
        parts[label] = df.groupBy("payment_type").agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("tip_amount").alias("avg_tip_amount"),
            F.try_divide(
                F.sum(F.when(positive, F.col("tip_amount"))), F.sum(F.when(positive, F.col("fare_amount")))
            ).alias("tip_share_of_fare"),
        )
    return union_datasets(parts)


# Column pairs whose correlation the fare report gives, in report order.
CORRELATION_PAIRS = (
    ("trip_distance", "fare_amount"),
    ("trip_distance", "tip_amount"),
    ("fare_amount", "tip_amount"),
)


def _pearson(a, b):
    """Sample covariance over the product of sample deviations.

    NULL for fewer than two rows or a constant column, where the built-in
    ``corr`` would divide by zero.
    """
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def correlations(trips: DataFrame, pairs=CORRELATION_PAIRS, nulls: str = "zero") -> DataFrame:
    """Pearson r for each pair in one pass: ``column_a, column_b, pearson_r``.

    ``nulls="zero"`` counts a NULL value as 0 (the row stays);
    ``nulls="drop"`` leaves out rows where either value of the pair is NULL.
    """
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ca, cb = F.col(a).cast("double"), F.col(b).cast("double")
        if nulls == "zero":
            ca, cb = F.coalesce(ca, F.lit(0.0)), F.coalesce(cb, F.lit(0.0))
        elif nulls == "drop":
            ca, cb = F.when(cb.isNotNull(), ca), F.when(ca.isNotNull(), cb)
        else:
            raise ValueError("nulls must be 'zero' or 'drop'")
        aggs.append(_pearson(ca, cb).alias(f"r{i}"))
    one_row = trips.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"r{i}").alias("pearson_r"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return one_row.select(F.inline(rows))


def fare_correlations(datasets: Mapping[str, DataFrame], nulls: str = "zero") -> DataFrame:
    return union_datasets({label: correlations(df, nulls=nulls) for label, df in datasets.items()})
