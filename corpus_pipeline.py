"""Turns raw documents into shuffled training shards.

Documents that break a quality rule go, one of each group of near duplicates
stays, documents that hold benchmark items go, sources are mixed to their
weights, and the result is dealt out to shards in random order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripframe.llm.decontamination import drop_leaks
from tripframe.llm.mixing import mix_sources
from tripframe.llm.near_duplicates import drop_near_duplicates
from tripframe.llm.quality_rules import keep_good_documents
from tripframe.llm.sharding import shuffle_into_shards
from tripframe.llm.storage import shared_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mix_sources(docs)


def shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return shuffle_into_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored before the next begins."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
