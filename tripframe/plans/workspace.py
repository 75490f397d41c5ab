"""Where jobs put the files they write.

A job's outputs and stream checkpoints live in one folder per job and data
folder, so a later session replaces or resumes what an earlier one left.  The
folder lies below the session setting ``tripframe.output.dir``, else below
``spark.checkpoint.dir``, else below the session's warehouse.  On a cluster
each of them names storage that every executor can reach.
"""

from __future__ import annotations

import posixpath
import zlib

from pyspark.sql import SparkSession

OUTPUT_SETTING = "tripframe.output.dir"


def work_root(spark: SparkSession) -> str:
    """The folder below which jobs write."""
    for setting in (OUTPUT_SETTING, "spark.checkpoint.dir"):
        if root := spark.conf.get(setting, None):
            return root
    return spark.conf.get("spark.sql.warehouse.dir")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder for the outputs of ``job`` over ``data_dir``."""
    place = data_dir.rstrip("/")
    name = f"{posixpath.basename(place)}-{zlib.crc32(place.encode()):08x}"
    return posixpath.join(work_root(spark), "tripframe", name, job)
