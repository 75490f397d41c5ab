import os

from pyspark.sql import functions as F

from helpers import same_rows
from tripframe.operators import filters
from tripframe.sources import feed
from tripframe.streaming import feed as feed_stream
from tripframe.streaming import trips as trip_stream


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files into ``folder``, one at a time."""
    ordered = df.withColumn("_part", F.monotonically_increasing_id() % parts)
    for p in range(parts):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_running_totals_resume_without_double_counting(spark, data_dir, scratch):
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    landing = os.path.join(scratch, "landing")
    first, second = trips.randomSplit([0.5, 0.5], seed=7)
    _land(first, landing, 2)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    stream = trip_stream.read_table_stream(spark, landing)
    trip_stream.run_to_completion(trip_stream.start_snapshot(trip_stream.zone_totals(stream), out, checkpoint))
    _land(second, landing, 2)  # more files arrive after a stop
    stream = trip_stream.read_table_stream(spark, landing)
    trip_stream.run_to_completion(trip_stream.start_snapshot(trip_stream.zone_totals(stream), out, checkpoint))
    expected = trip_stream.zone_totals(trips).collect()
    assert same_rows(spark.read.parquet(out).collect(), expected)


def test_alerts_are_emitted_once(spark, data_dir, scratch):
    trips = spark.read.parquet(f"{data_dir}/taxi_trips.parquet")
    landing = os.path.join(scratch, "landing")
    _land(trips, landing, 3)
    out, checkpoint = os.path.join(scratch, "alerts"), os.path.join(scratch, "ck")
    for _ in range(2):  # a rerun with the same checkpoint adds nothing
        stream = trip_stream.read_table_stream(spark, landing)
        trip_stream.run_to_completion(
            trip_stream.start_append(trip_stream.negative_amount_alerts(stream), out, checkpoint)
        )
    assert same_rows(spark.read.parquet(out).collect(), filters.negative_amount_trips(trips).collect())


def test_hourly_totals_match_batch(spark, data_dir, scratch):
    path = f"{data_dir}/taxi_trips.parquet"
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    stream = trip_stream.read_table_stream(spark, path)
    trip_stream.run_to_completion(trip_stream.start_snapshot(trip_stream.hourly_demand_totals(stream), out, checkpoint))
    expected = trip_stream.hourly_demand_totals(spark.read.parquet(path)).collect()
    assert same_rows(spark.read.parquet(out).collect(), expected)


def test_feed_ingest_once_per_file(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/trip_feed_lines.parquet")
    landing = os.path.join(scratch, "landing")
    names = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    first, second = names[::2], names[1::2]
    out, registry, checkpoint = (os.path.join(scratch, p) for p in ("table", "registry", "ck"))

    def run():
        stream = trip_stream.read_table_stream(spark, landing)
        query = feed_stream.start_feed_ingest(stream, out, registry, checkpoint)
        trip_stream.run_to_completion(query)
        return query.lastProgress["batchId"] if query.lastProgress else None

    # First delivery: whole files.  Second: the data lines land before the headers.
    lines.where(F.col("source_file").isin(first)).coalesce(1).write.mode("append").parquet(landing)
    run()
    later = lines.where(F.col("source_file").isin(second))
    later.where(F.col("line_number") > 1).coalesce(1).write.mode("append").parquet(landing)
    run()  # a stop before any of their headers is known
    later.where(F.col("line_number") == 1).coalesce(1).write.mode("append").parquet(landing)
    last = run()
    run()  # nothing new: no row is added twice
    got = spark.read.parquet(out).drop("batch_id").collect()
    assert same_rows(got, feed.read_recent_feed(lines).rows.collect())
    assert last == 2  # one batch per delivery
    rejected = {r.source_file for r in feed_stream.rejected_files(spark, registry).collect()}
    assert rejected == {r.source_file for r in feed.read_recent_feed(lines).rejected.collect()}
