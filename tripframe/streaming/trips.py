"""Trip reports kept up to date over a stream of arriving trip files.

Sources are Spark file streams, so each new Parquet file of a table is picked
up once and progress lives in the query's checkpoint: after a stop the query
resumes from the last committed micro-batch and counts no row twice.

Running totals use no watermark: late rows are never dropped, and the state
holds one row per key (date-hour or zone), which grows with the key domain,
not with the number of trips.  Totals are written with ``foreachBatch`` as a
complete snapshot that replaces the previous one, so a replayed batch
rewrites the same snapshot; alerts go to a Parquet file sink, whose commit
log makes each row land exactly once.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripframe.functions import temporal as tm
from tripframe.operators import filters


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a Parquet table, all that have arrived in one micro-batch.

    ``path`` may be a folder of Parquet files or a single file; a single file
    is streamed from its folder with a name filter.  ``max_files_per_trigger``
    makes micro-batches smaller.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    base = path.rstrip("/")
    place = spark._jvm.org.apache.hadoop.fs.Path(base)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        reader = reader.option("pathGlobFilter", posixpath.basename(base))
        base = posixpath.dirname(base) or "."
    return reader.parquet(base)


def hourly_demand_totals(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and hour (NULL pickup is a group)."""
    return trips.groupBy(tm.pickup_date().alias("pickup_date"), tm.pickup_hour().alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue")
    )


def zone_totals(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone id (unknown and NULL ids included)."""
    return trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue")
    )


def negative_amount_alerts(trips: DataFrame) -> DataFrame:
    """Every trip with a total below zero, unchanged."""
    return filters.negative_amount_trips(trips)


def start_snapshot(aggregate: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``out_path`` equal to the current totals of a streaming aggregate."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = aggregate.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_append(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream of rows to the Parquet table at ``out_path``, exactly once."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_paths(root: str) -> tuple[str, str]:
    return os.path.join(root, "output"), os.path.join(root, "checkpoint")
