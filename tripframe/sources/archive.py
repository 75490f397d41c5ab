"""One table of distinct trips from every delivered file, whatever its column order.

Each file binds its fields by its own header, so files of both layouts and
re-sent ones with reordered columns meet in one set of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.functions.parsing import parse_as
from tripframe.operators.joins import spread_join
from tripframe.schemas import COORDINATE_LAYOUT, PICKUP, ZONE_LAYOUT, ZONE_TRAILING
from tripframe.sources.feed import FeedRead, header_names, is_blank, materialized, split_fields

#: Every column of either layout; the rate code is spelt as in the zone layout.
ARCHIVE_COLUMNS = (
    *ZONE_LAYOUT[:9],
    ("pickup_longitude", "double"),
    ("pickup_latitude", "double"),
    ("dropoff_longitude", "double"),
    ("dropoff_latitude", "double"),
    *ZONE_LAYOUT[9:],
    *ZONE_TRAILING,
)
#: Columns that a file has to name in its header.
SHARED_NAMES = sorted({n.lower() for n, _ in ZONE_LAYOUT} & {n.lower() for n, _ in COORDINATE_LAYOUT})


def read_by_header(lines: DataFrame) -> FeedRead:
    """The typed data lines of every file, each field in the column that its file's header names.

    Columns that a file lacks are NULL.  Files whose header lacks a column of
    both layouts, and files without a header line, are rejected.
    """
    headers = materialized(lines.groupBy("source_file").agg(F.max(F.when(F.col("line_number") == 1, F.col("line"))).alias("header")))
    names = F.transform(header_names("header"), lambda x: F.lower(x))
    complete = F.coalesce(F.size(F.array_except(F.array(*map(F.lit, SHARED_NAMES)), names)) == 0, F.lit(False))
    rejected = headers.where(~complete).select("source_file", "header", F.lit("header lacks a column that all trips have").alias("reason"))
    places = F.array(*[F.array_position(names, n.lower()) for n, _ in ARCHIVE_COLUMNS])
    accepted = headers.where(complete).select("source_file", places.alias("places"), F.size(names).alias("width"))
    width = accepted.agg(F.max("width")).first()[0] or 1
    data = lines.where((F.col("line_number") > 1) & ~is_blank())
    placed = spread_join(data, accepted.drop("width"), ["source_file"])
    fields = [f"c{i}" for i in range(width)]
    split = split_fields(placed, fields).withColumn("texts", F.array(*[F.col("_f")[n] for n in fields]))
    values = [parse_as(F.get("texts", F.col("places")[i].cast("int") - 1), t).alias(n) for i, (n, t) in enumerate(ARCHIVE_COLUMNS)]
    return FeedRead(split.select("source_file", "line_number", *values), rejected)


def distinct_trips(rows: DataFrame) -> DataFrame:
    """Rows equal in all trip columns, NULL equalling NULL, as one trip with its number of ``copies``.

    ``pickup_month`` is the pickup's ``yyyy-MM``.
    """
    names = [n for n, _ in ARCHIVE_COLUMNS]
    trips = rows.groupBy(*names).agg(F.count("*").alias("copies"))
    return trips.select(F.date_format(PICKUP, "yyyy-MM").alias("pickup_month"), *names, "copies")
