"""Mixing sources to target weights by systematic sampling.

Within a source, documents stand in order of size.  The expected copies of
each are summed up along that order, one random offset is added, and a document
is taken once for every whole number its stretch of the sum crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.llm.words import word_array

WEIGHTS = (3, 1, 2)
#: Parts that documents of one size are split into, so that no task has to rank all of them.
PARTS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target size of each source, from ``sizes(source, source_size)``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times the total size.  No target exceeds ``most`` times its
    source; what is over goes to the other sources by weight.  The table has
    one row per source, so its windows run over few rows.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.select("*", F.get(F.array(*map(F.lit, weights)), turn).alias("weight")).withColumn("cap", F.col("source_size") * most)
    # Fill the sources in the order in which they reach their cap.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    # If no level fits, every source stops at its cap.
    target = F.least("cap", F.coalesce(F.max(fits).over(everything) * F.col("weight"), F.col("cap")))
    return weighed.withColumn("level", level).select("source", "source_size", target.alias("target"))


def sample_copies(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id", seed: int = 1, **options) -> DataFrame:
    """``(row, size, source_size, target, copies)`` for every document.

    ``row`` holds the document's own columns.  Null sources form a source of
    their own and null sizes count as 0.  A source without words gives no
    copies.  Repeated rows are sampled one by one.  Ranks come from counts per
    size, so no task has to see a whole source.
    """
    cell = ["source", "size", "part"]
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), F.xxhash64(F.lit(seed), key).alias("order")
    ).withColumn("part", F.pmod("order", F.lit(PARTS)))
    counts = rows.groupBy(*cell).count()
    by_size = counts.groupBy("source", "size").agg(F.sum("count").alias("count"))
    targets = source_targets(by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size")), **options)

    def earlier(window):
        return F.coalesce(F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    first = by_size.select("source", "size", earlier(Window.partitionBy("source").orderBy("size")).alias("first"))
    inner = counts.select(*cell, earlier(Window.partitionBy("source", "size").orderBy("part")).alias("inner"))

    def same(a: DataFrame, b: DataFrame, names: list[str]) -> Column:
        test = a[names[0]].eqNullSafe(b[names[0]])
        for name in names[1:]:
            test &= a[name] == b[name]
        return test

    cells = inner.join(first, same(inner, first, cell[:2])).select(inner["*"], (F.col("inner") + F.col("first")).alias("before"))
    cells = cells.join(targets, same(cells, targets, cell[:1])).select(cells["*"], "source_size", "target")
    place = F.col("before") + F.row_number().over(Window.partitionBy(*(f"rows.{c}" for c in cell)).orderBy("order")) - 1
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "rows.source"), F.lit(1 << 20)) / (1 << 20)
    placed = rows.alias("rows").join(cells.alias("cells"), same(rows, cells, cell)).select(
        "row", "rows.size", "source_size", "target", place.alias("place"), rate.alias("rate"), offset.alias("offset")
    )
    crossed = F.floor(F.col("rate") * (F.col("place") + 1) + F.col("offset")) - F.floor(F.col("rate") * F.col("place") + F.col("offset"))
    return placed.select("row", "size", "source_size", "target", crossed.alias("copies"))


def mix_sources(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents of the mix, each as often as it was taken; sizes are counted in words."""
    taken = sample_copies(docs, F.size(word_array(F.col(text))), **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix_report(spark, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 150% of the corpus takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", F.size(word_array(F.col("text"))).alias("words"))
    taken = sample_copies(sized, F.col("words"))
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
