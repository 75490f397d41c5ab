"""Streaming jobs over a data folder.

Each job streams a table of the folder to completion (available-now trigger)
into its own folder, resumes from the checkpoint
there, and returns the final result read back.  The
reference SQL states the batch equivalent each stream must reach.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripframe.plans.feed import feed_rows_cte, good_lines_sql
from tripframe.plans.workspace import job_dir
from tripframe.sources import tables
from tripframe.schemas import COORDINATE_LAYOUT, ZONE_LAYOUT
from tripframe.streaming import deliveries
from tripframe.streaming import feed as feed_stream
from tripframe.streaming import trips as trip_stream

STREAMING_HOURLY_DEMAND_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       COUNT(*) AS trips, SUM(total_amount) AS total_revenue
FROM taxi_trips GROUP BY 1, 2
"""

STREAMING_ZONE_COUNTS_SQL = """
SELECT PULocationID, COUNT(*) AS trips, SUM(total_amount) AS total_revenue
FROM taxi_trips GROUP BY 1
"""

STREAMING_NEGATIVE_AMOUNT_ALERTS_SQL = "SELECT * FROM taxi_trips WHERE total_amount < 0"

STREAMING_LATE_TRIP_AUDIT_SQL = f"""
WITH {feed_rows_cte(ZONE_LAYOUT, 'recent')},
landed AS (SELECT landed_at, tpep_pickup_datetime AS pickup FROM recent JOIN trip_feed_deliveries USING (source_file)),
deliveries AS (SELECT landed_at, MAX(pickup) AS own FROM landed GROUP BY 1),
newest AS (SELECT landed_at, MAX(own) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_pickup FROM deliveries)
SELECT landed_at, COUNT(*) AS trips, COUNT(*) FILTER (WHERE pickup < newest_pickup - INTERVAL 24 HOUR) AS late_trips, newest_pickup
FROM landed JOIN newest USING (landed_at) GROUP BY landed_at, newest_pickup
"""

MONTHLY_REVENUE_UPDATES_SQL = f"""
WITH {feed_rows_cte(ZONE_LAYOUT, 'recent')},
{feed_rows_cte(COORDINATE_LAYOUT, 'legacy')},
clean AS ({good_lines_sql(ZONE_LAYOUT, 'recent')} UNION ALL {good_lines_sql(COORDINATE_LAYOUT, 'legacy')}),
changes AS (
  SELECT landed_at, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS new_trips, coalesce(SUM(total_amount), 0) AS new_revenue
  FROM clean JOIN trip_feed_deliveries USING (source_file) GROUP BY 1, 2
)
SELECT *, CAST(SUM(new_trips) OVER w AS BIGINT) AS trips, SUM(new_revenue) OVER w AS revenue
FROM changes WINDOW w AS (PARTITION BY pickup_month ORDER BY landed_at)
"""


def _trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stream.read_table_stream(spark, tables.table_path(data_dir, tables.TRIPS))


def _snapshot(spark: SparkSession, name: str, data_dir: str, aggregate: DataFrame) -> DataFrame:
    out, checkpoint = trip_stream.stream_paths(job_dir(spark, name, data_dir))
    trip_stream.run_to_completion(trip_stream.start_snapshot(aggregate, out, checkpoint))
    return spark.read.parquet(out)


def streaming_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trips and revenue per pickup date-hour over the streamed trips."""
    totals = trip_stream.hourly_demand_totals(_trip_stream(spark, data_dir))
    return _snapshot(spark, "streaming_hourly_demand", data_dir, totals)


def streaming_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running trips and revenue per pickup zone over the streamed trips."""
    totals = trip_stream.zone_totals(_trip_stream(spark, data_dir))
    return _snapshot(spark, "streaming_zone_counts", data_dir, totals)


def streaming_negative_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every streamed trip with a negative total, emitted once."""
    out, checkpoint = trip_stream.stream_paths(job_dir(spark, "streaming_negative_amount_alerts", data_dir))
    alerts = trip_stream.negative_amount_alerts(_trip_stream(spark, data_dir))
    trip_stream.run_to_completion(trip_stream.start_append(alerts, out, checkpoint))
    return spark.read.parquet(out)


def streaming_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw recent files ingested as they arrive into a typed Parquet table."""
    root = job_dir(spark, "streaming_feed_ingest", data_dir)
    out, state, checkpoint = (os.path.join(root, p) for p in ("table", "state", "checkpoint"))
    lines = trip_stream.read_table_stream(spark, tables.table_path(data_dir, tables.FEED_LINES))
    trip_stream.run_to_completion(feed_stream.start_feed_ingest(lines, out, state, checkpoint))
    feed_stream.rejected_files(spark, state).write.mode("overwrite").json(os.path.join(root, "rejected_files"))
    return spark.read.parquet(out).drop("batch_id")


def _notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_stream.read_table_stream(spark, tables.table_path(data_dir, tables.DELIVERIES))


def streaming_late_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, the trips picked up over a day before the newest pickup seen until then, to size a watermark."""
    out, _, checkpoint = deliveries.output_paths(job_dir(spark, "streaming_late_trip_audit", data_dir))
    lines = tables.read_table(spark, data_dir, tables.FEED_LINES)
    trip_stream.run_to_completion(deliveries.start_late_trip_audit(_notices(spark, data_dir), lines, out, checkpoint))
    return spark.read.parquet(out).select("landed_at", "trips", "late_trips", "newest_pickup")


def monthly_revenue_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change that a delivery made to a month's trips and revenue, to see when a reported month is restated."""
    updates, totals, checkpoint = deliveries.output_paths(job_dir(spark, "monthly_revenue_updates", data_dir))
    lines = tables.read_table(spark, data_dir, tables.FEED_LINES)
    trip_stream.run_to_completion(deliveries.start_monthly_revenue(_notices(spark, data_dir), lines, updates, totals, checkpoint))
    return spark.read.parquet(updates).drop("batch_id")
