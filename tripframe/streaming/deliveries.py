"""Reports that follow raw trip files as they land.

The stream carries delivery notices (``source_file, landed_at``), appended to
their table in landing order.  A micro-batch reads the lines of the files it
names; files with one landing time are one delivery, and their notices arrive
together.  What a micro-batch finds is stored in folders named after it, and it
takes over only what earlier ones stored.  So a batch repeated after a failure
replaces its own results, and a stopped stream goes on where it was.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripframe.schemas import COORDINATE_LAYOUT, PICKUP, ZONE_LAYOUT
from tripframe.sources import feed

LATE_HOURS = 24


def _start(notices: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    return notices.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _earlier(like: DataFrame, path: str, batch_id: int) -> DataFrame:
    """What the micro-batches before ``batch_id`` stored at ``path``."""
    if batch_id == 0:
        return like.limit(0).withColumn("batch_id", F.lit(0))
    return like.sparkSession.read.schema(f"{like._jdf.schema().toDDL()}, batch_id INT").parquet(path).where(F.col("batch_id") < batch_id)


def _landed(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` with the landing time of their file; a micro-batch names few files."""
    return rows.join(F.broadcast(files), "source_file")


def start_late_trip_audit(notices: DataFrame, lines: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Per delivery, its recent trips and how many were picked up over a day before the newest pickup of all earlier deliveries.

    ``out_path`` gets ``landed_at, trips, late_trips, newest_pickup`` for every
    delivery with trips, and ``own_newest``, which later deliveries build on.
    """

    def audit(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("source_file", "landed_at").distinct()
        own = feed.lines_of_files(lines, files.select("source_file"))
        trips = feed.materialized(_landed(feed.read_recent_feed(own).rows.select("source_file", PICKUP), files).select("landed_at", PICKUP))
        deliveries = trips.groupBy("landed_at").agg(F.count("*").alias("trips"), F.max(PICKUP).alias("own_newest"))
        stored = deliveries.select("landed_at", "trips", F.col("trips").alias("late_trips"), F.col("own_newest").alias("newest_pickup"), "own_newest")
        carried = _earlier(stored, out_path, batch_id).agg(F.max("own_newest").alias("carried"))
        # One row per delivery of the micro-batch.
        before = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        newest = F.greatest(F.max("own_newest").over(before), F.col("carried"))
        deliveries = deliveries.join(F.broadcast(carried)).select("landed_at", "own_newest", newest.alias("newest_pickup"))
        late = F.col(PICKUP) < F.col("newest_pickup") - F.make_dt_interval(hours=F.lit(LATE_HOURS))
        counted = trips.join(F.broadcast(deliveries), "landed_at").groupBy("landed_at", "newest_pickup", "own_newest")
        result = counted.agg(F.count("*").alias("trips"), F.count_if(late).alias("late_trips")).select(stored.columns)
        result.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return _start(notices, audit, checkpoint)


def clean_amounts(lines: DataFrame) -> DataFrame:
    """``source_file, pickup_month, total_amount`` of the good lines of both years' files."""
    parts = [feed.split_clean_and_bad(lines, *era)[0] for era in ((ZONE_LAYOUT, feed.RECENT_FILES), (COORDINATE_LAYOUT, feed.LEGACY_FILES))]
    month = F.date_format(PICKUP, "yyyy-MM").alias("pickup_month")
    return parts[0].select("source_file", month, "total_amount").union(parts[1].select("source_file", month, "total_amount"))


def start_monthly_revenue(notices: DataFrame, lines: DataFrame, updates: str, totals: str, checkpoint: str) -> StreamingQuery:
    """Keep trips and revenue per pickup month up to date, and list what each delivery changed.

    ``updates`` gets one row per delivery and month for which it brings rows;
    the newest micro-batch in ``totals`` holds every month's trips and revenue.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("source_file", "landed_at").distinct()
        rows = _landed(clean_amounts(feed.lines_of_files(lines, files.select("source_file"))), files)
        money = F.coalesce(F.sum("total_amount"), F.lit(0.0))
        new = feed.materialized(rows.groupBy("landed_at", "pickup_month").agg(F.count("*").alias("new_trips"), money.alias("new_revenue")))
        now = new.select("pickup_month", F.col("new_trips").alias("trips"), F.col("new_revenue").alias("revenue"))
        carried = _earlier(now, totals, batch_id).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        known = carried.select(F.col("pickup_month").alias("month"), F.col("trips").alias("old_trips"), F.col("revenue").alias("old_revenue"))
        so_far = Window.partitionBy("pickup_month").orderBy("landed_at")
        changes = new.join(known, F.col("pickup_month").eqNullSafe(F.col("month")), "left").select(
            "landed_at",
            "pickup_month",
            "new_trips",
            "new_revenue",
            (F.coalesce("old_trips", F.lit(0)) + F.sum("new_trips").over(so_far)).alias("trips"),
            (F.coalesce("old_revenue", F.lit(0.0)) + F.sum("new_revenue").over(so_far)).alias("revenue"),
        )
        changes.write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")
        every = carried.union(now).groupBy("pickup_month").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
        every.write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")

    return _start(notices, apply, checkpoint)


def output_paths(root: str) -> tuple[str, str, str]:
    return os.path.join(root, "updates"), os.path.join(root, "totals"), os.path.join(root, "checkpoint")
