"""CSV and Parquet files on any path Spark can open.

CSV files are read with every field as text and typed with the same strict
parsers as the feed table, so a file gives the same rows whichever way it
arrives.  A file whose header does not start with the layout's names
(ignoring case) is rejected rather than read with shifted columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions.parsing import parse_as
from tripframe.schemas import layout_of
from tripframe.sources.feed import FeedRead, header_matches, header_names, infer_types, is_blank, lines_of_files, materialized, split_fields


def write_parquet(df: DataFrame, path: str, partition_by=None) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``.

    Spark's file committer publishes task outputs only when the job commits,
    so a rerun after a failure leaves exactly one complete copy.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _csv_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(source_file, line)`` of all data lines below ``path``, and ``(source_file, header)`` of every file.

    Lines equal to their file's header are header lines.  Spark leaves out files
    of no bytes, which hold nothing to read.
    """
    lines = spark.read.text(path).select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("source_file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    first = lines.where("start = 0").groupBy("source_file").agg(F.min_by("line", "place").alias("header"))
    return lines.select("source_file", "line"), materialized(first)


def read_csv_typed(spark: SparkSession, path: str, layout, trailing=(), as_text: bool = False) -> FeedRead:
    """Read headed CSV files with a fixed positional layout.

    Fields bind by position; extra trailing fields are ignored and missing,
    empty or unparseable values are NULL.  A record is one line.  Every file
    whose header does not fit the layout is returned in
    ``rejected`` and contributes no rows.
    """
    cols = list(layout_of(layout)) + list(trailing)
    lines, headers = _csv_lines(spark, path)
    fits = F.coalesce(header_matches(header_names("header"), layout), F.lit(False))
    rejected = headers.where(~fits).select("source_file", "header", F.lit("header does not match the layout").alias("reason"))
    data = _data_lines(lines, headers.where(fits))
    fields = split_fields(data, [n for n, _ in cols])
    return FeedRead(fields.select(*[(F.col("_f")[n] if as_text else parse_as(F.col("_f")[n], t)).alias(n) for n, t in cols]), rejected)


def _data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    own = lines_of_files(lines, headers.select("source_file"))
    known = [r.header for r in headers.select("header").distinct().collect()]
    return own.where(~F.col("line").isin(known) & ~is_blank())


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with every column a string, bound to its name in the file's own header.

    Files may order their columns differently; a column that a file lacks is NULL there.
    """
    lines, headers = _csv_lines(spark, path)
    parts = []
    # One part per distinct header line, of which a delivery has a few.
    for (header,) in headers.select("header").distinct().orderBy("header").collect():
        names = [name.strip('"') for name in header.split(",")]
        own = _data_lines(lines, headers.where(F.col("header") == header))
        parts.append(split_fields(own, names).select("_f.*"))
    if not parts:
        return spark.createDataFrame([], T.StructType([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with column types inferred from the values.

    Inference is one Spark aggregation over the text (see
    :func:`tripframe.sources.feed.infer_types`); timestamps are zone-less.
    """
    text = read_csv_strings(spark, path)
    types = infer_types(text, text.columns)
    return text.select(*[parse_as(F.col(c), types[c]).alias(c) for c in text.columns])


def ingest_csv(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Copy CSV files to Parquet whole, with inferred types; returns the copy."""
    write_parquet(read_csv_inferred(spark, src), dst)
    return spark.read.parquet(dst)
