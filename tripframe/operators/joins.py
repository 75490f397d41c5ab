"""Join helpers.

A side is broadcast only after its row count has been checked against a
limit; beyond the limit the join is left to a shuffle join, which AQE can
still turn into a broadcast or split for skew at run time.  The check is one
small job that stops after ``max_rows + 1`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread_join(rows: DataFrame, groups: DataFrame, keys: Sequence[str], parts: int = 32, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``rows`` inner-joined with ``groups``, which has one row per key, also where one key has most of the rows.

    A small ``groups`` is broadcast.  A larger one is repeated ``parts`` times, and the
    rows of each key are dealt out over the copies, so no task gets a whole key.
    """
    if groups.limit(max_rows + 1).count() <= max_rows:
        return rows.join(F.broadcast(groups), list(keys))
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.hash(*rows.columns), F.lit(parts)))
    return dealt.join(copies, [*keys, "_part"]).drop("_part")
