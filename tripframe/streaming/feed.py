"""Ingest raw trip files as they arrive.

The stream carries feed lines (``source_file, line_number, line``) landed by
the delivery process, in any order and over any number of micro-batches.  Each
micro-batch stores, in folders named after it:

1. the header decision (layout check) of every file whose header it brings;
2. the data lines of files that no header has arrived for yet, which wait;
3. the typed rows of its lines of accepted files, and of the lines that waited
   for one of its headers.

A batch replayed after a failure rewrites its own folders and reads only those
of earlier batches, so no line is lost or written twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripframe.sources import feed


def start_feed_ingest(
    lines: DataFrame,
    out_path: str,
    state_path: str,
    checkpoint: str,
    layout=feed.ZONE_LAYOUT,
    name_pattern: str = feed.RECENT_FILES,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each accepted file's typed rows to ``out_path`` exactly once."""
    decided, waiting = (os.path.join(state_path, name) for name in ("decisions", "waiting"))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def save(df: DataFrame, path: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
            return spark.read.schema(df.schema).parquet(f"{path}/batch_id={batch_id}")

        def earlier(df: DataFrame, path: str) -> DataFrame:
            if batch_id == 0:
                return df.limit(0)
            return spark.read.schema(df.schema).parquet(path).where(F.col("batch_id") < batch_id).select(df.columns)

        new = save(feed.file_decisions(batch, layout, name_pattern), decided)
        known = new.unionByName(earlier(new, decided))
        data = batch.where((F.col("line_number") > 1) & F.col("source_file").rlike(name_pattern))
        early = save(data.join(known.select("source_file").distinct(), "source_file", "left_anti").select(batch.columns), waiting)
        ready = data.select(batch.columns)
        if batch_id > 0 and not new.isEmpty():
            released = earlier(early, waiting)
            ready = ready.unionByName(feed.lines_of_files(released, new.select("source_file").distinct()))
        read = feed.read_feed(ready, layout, name_pattern, decisions=known)
        read.rows.write.mode("overwrite").parquet(os.path.join(out_path, f"batch_id={batch_id}"))

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def rejected_files(spark: SparkSession, state_path: str) -> DataFrame:
    """Files whose header the ingest has rejected so far."""
    decisions = spark.read.parquet(os.path.join(state_path, "decisions"))
    return decisions.where(~F.col("accepted")).select("source_file", "header").distinct()
