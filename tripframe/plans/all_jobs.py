"""One run of all jobs over the raw files, with every result below one folder.

The jobs share what they can: the older files are parsed once, and their slice,
the mobility report and the rate-code report all start from the stored copy.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripframe.functions import temporal as tm
from tripframe.operators import demand, fares, filters, mobility, profile
from tripframe.plans import feed as feed_jobs
from tripframe.plans.profile import save_report
from tripframe.plans.workspace import job_dir
from tripframe.schemas import COORDINATE_LAYOUT, ZONE_LAYOUT
from tripframe.sources import feed
from tripframe.sources.tables import TripTables

LEGACY_COPY, RATE_CODES = "parquet/yellow_tripdata_2015", "reports/q3"
LEGACY_SLICE, RECENT_SLICE = "data/parquet/yellow_tripdata_2015", "data/parquet/yellow_tripdata_2024"
PROFILE, BUSIEST_HOURS, MOBILITY = "data/parquet/metrics/eda_metrics.json", "reports/q1", "reports/q2"

_LEGACY_ROWS = f"WITH {feed_jobs.feed_rows_cte(COORDINATE_LAYOUT, 'legacy')} SELECT * FROM legacy"
_COUNTED = {
    LEGACY_COPY: _LEGACY_ROWS,
    LEGACY_SLICE: feed_jobs.PREPARE_LEGACY_SLICE_SQL,
    RECENT_SLICE: feed_jobs.PREPARE_RECENT_SLICE_SQL,
    PROFILE: feed_jobs.PROFILE_REPORT_FROM_SLICES_SQL,
    BUSIEST_HOURS: feed_jobs.BUSIEST_HOURS_FROM_FEED_SQL,
    MOBILITY: feed_jobs.HOURLY_MOBILITY_FROM_FEED_SQL,
    RATE_CODES: f"SELECT DISTINCT RateCodeID FROM ({_LEGACY_ROWS}) WHERE trip_distance > 0 AND fare_amount > 0",
}
RUN_ALL_JOBS_SQL = "\nUNION ALL\n".join(f"SELECT '{name}' AS dataset, COUNT(*) AS row_count FROM ({sql})" for name, sql in _COUNTED.items())


def save_all(lines: DataFrame, zones: DataFrame, folder: str) -> DataFrame:
    """Run every job over the raw files and save its result below ``folder``: ``dataset, row_count`` of each.

    Files whose header doesn't fit are listed in ``rejected_files``.  A later run
    replaces each result as a whole and leaves everything else in ``folder`` as it is.
    """
    spark = lines.sparkSession
    counts = []

    def save(name: str, df: DataFrame, write: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
        saved = (write or (lambda df, path: feed_jobs.write_slice(spark, df, path)))(df, os.path.join(folder, name))
        counts.append((name, saved.count()))
        return saved

    legacy, recent = feed.read_legacy_feed(lines), feed.read_recent_feed(lines)
    legacy.rejected.unionByName(recent.rejected).write.mode("overwrite").json(os.path.join(folder, "rejected_files"))

    trips = save(LEGACY_COPY, legacy.rows.select(*[n for n, _ in COORDINATE_LAYOUT]))
    start, length = feed_jobs.SLICE_HOURS
    legacy_slice = save(LEGACY_SLICE, filters.in_hour_window(trips.withColumn("pickup_hour", tm.pickup_hour()), 2015, start, length, hour_col="pickup_hour"))
    timed = recent.rows.select(*[n for n, _ in ZONE_LAYOUT], tm.pickup_hour().alias("pickup_hour"), tm.pickup_day().alias("pickup_day"))
    in_hours = filters.in_hour_window(timed, 2024, start, length, hour_col="pickup_hour")
    recent_slice = save(RECENT_SLICE, filters.in_day_window(in_hours, *feed_jobs.RECENT_SLICE_DAYS, day_col="pickup_day"))

    measures = {
        "2024": profile.profile_measures(recent_slice, zones, with_days=True, hour_col="pickup_hour", day_col="pickup_day"),
        "2015": profile.profile_measures(legacy_slice, hour_col="pickup_hour"),
    }
    save(PROFILE, profile.profile_report(measures), lambda df, path: save_report(spark, df, path))
    save(BUSIEST_HOURS, demand.busiest_hours(recent_slice, day_col="pickup_day", hour_col="pickup_hour"))
    save(MOBILITY, mobility.hourly_mobility(trips))
    save(RATE_CODES, fares.rate_code_counts_named(trips, "count"))
    return spark.createDataFrame(counts, "dataset string, row_count long")


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All jobs over the data folder's raw files, saved below the job's own folder."""
    t = TripTables(spark, data_dir)
    return save_all(t.feed_lines(), t.zones(), job_dir(spark, "run_all_jobs", data_dir))
