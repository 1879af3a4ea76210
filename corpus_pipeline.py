"""Prepare a training corpus: from raw documents to shards of the wanted mixture.

Each stage takes the documents the stage before it kept and returns documents
with the same columns; the last returns the shard and slot of each.  ``run``
stores every stage's result, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuescope.llm import decontamination, language_id, mixing, near_duplicates, sharding
from valuescope.plans.staging import stage


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike any language of the labelled ones."""
    model = language_id.fit(docs.where(~language_id.held_out()))
    return language_id.drop_unknown(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents until every source has its share of the words."""
    return mixing.repeat_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents into shards of equal mixture."""
    return sharding.shard_plan(docs)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
