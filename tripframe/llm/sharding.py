"""Shuffled shards of a table too large for one machine's memory.

Pass one scatters the rows uniformly over buckets that fit in memory.  Pass two
puts each bucket's rows in random order (Spark's ``shuffle``, a Fisher-Yates
shuffle) and writes them.  The written order is then dealt out to the shards
like cards, so their row counts differ by one at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.llm.storage import shared_dir
from tripframe.operators.joins import bounded_broadcast

#: Estimated bytes that one bucket may hold.
BUCKET_BYTES = 16 << 20
#: Buckets that one Spark shuffle fills; more would burden its bookkeeping.
MOST_BUCKETS = 20_000


def _row_bytes(df: DataFrame):
    """Rough size of a row: 16 bytes a column and the length of its texts."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    return sum(texts, F.lit(16 * len(df.columns) + 16))


def external_shuffle(df: DataFrame, seed: int = 1, bucket_bytes: int = BUCKET_BYTES, most_buckets: int = MOST_BUCKETS) -> tuple[DataFrame, int]:
    """The rows of ``df`` in random order as ``(bucket, place, row)``, and the number of buckets.

    The result is read from a new folder below the session's checkpoint folder,
    so every later reader sees the same order.  Rows are scattered by a hash
    of their place in the input, so neither repeated keys nor copies gather in
    one bucket; read ``df`` from storage, where a repeated task meets the same
    rows in the same order.

    One shuffle fills ``most_buckets`` at most.  A larger table is first
    scattered over stored groups, which are then shuffled one after the other.
    """
    spark = df.sparkSession
    total = df.agg(F.sum(_row_bytes(df).cast("long"))).first()[0] or 0
    groups = total // (bucket_bytes * most_buckets) + 1
    buckets = total // (bucket_bytes * groups) + 1
    folder = f"{shared_dir(spark)}/shuffled-{uuid.uuid4().hex}"
    placed = df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at"))
    if groups == 1:
        _shuffled(placed, seed, buckets, 0).write.parquet(f"{folder}/order")
    else:
        group = F.pmod(F.xxhash64(F.lit(seed), F.lit("group"), "at"), F.lit(groups)).cast("int")
        placed.withColumn("group", group).write.partitionBy("group").parquet(f"{folder}/groups")
        stored = spark.read.parquet(f"{folder}/groups")
        for number in range(groups):
            own = stored.where(F.col("group") == number).select("row", "at")
            _shuffled(own, seed, buckets, number * buckets).write.mode("append").parquet(f"{folder}/order")
    return spark.read.parquet(f"{folder}/order"), groups * buckets


def _shuffled(placed: DataFrame, seed: int, buckets: int, first: int) -> DataFrame:
    """``placed(row, at)`` scattered over ``buckets``, each in random order; buckets are numbered from ``first``."""
    lists = (
        placed.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "at"), F.lit(buckets)).cast("int"))
        .repartitionById(buckets, F.col("bucket"))
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("at", "row"))).alias("rows"))
    )
    entries = lists.select((F.col("bucket") + first).alias("bucket"), F.posexplode(F.shuffle("rows", seed)).alias("place", "entry"))
    return entries.select("bucket", "place", "entry.row")


def shuffle_into_shards(df: DataFrame, shards: int = 24, seed: int = 1, **sizes) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in its shard.

    Slots count from 0 without gaps, and shards differ by one row at most.
    Nulls, repeated rows and empty texts are rows like any other; an empty table
    gives an empty result; columns named ``shard`` or ``slot`` are replaced.
    Columns must be of types that can be sorted (not maps).  ``sizes`` are the
    limits of :func:`external_shuffle`.
    """
    df = df.drop("shard", "slot")
    rows, _ = external_shuffle(df, seed, **sizes)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket, each standing for megabytes of input.
    offsets = rows.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    at = F.col("offset") + F.col("place")
    return rows.join(bounded_broadcast(offsets, 2_000_000), "bucket").select("row.*", (at % shards).cast("int").alias("shard"), F.floor(at / shards).cast("long").alias("slot"))


def shard_report(spark, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # Sizes and checksums come from the texts as they lie in their shards.
    return shuffle_into_shards(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
