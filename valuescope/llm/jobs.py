"""Corpus jobs over a folder of Parquet tables: documents, pages, benchmark, embeddings and labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescope.llm import (decontamination, language_id, license_scan, lm_scoring, mixing, near_duplicates as near,
                            page_text, personal_data as personal, ranked_search, sharding, token_counts, topk_search)
from valuescope.llm.sizing import broadcast_if_small
from valuescope.plans.staging import stage


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near.near_duplicates(_table(spark, tables_dir, "documents"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents are, or name in a line of their own."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"), license_scan.known_licenses(spark))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return topk_search.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0) \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~language_id.held_out()))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that is too much."""
    return decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")) \
        .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document for the weighted mix of sources."""
    mix = mixing.mix_sources(_table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def token_totals(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The number of tokens in every document; the tokenizer defaults to one in the folder TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), path)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more every document reads like those labelled good and harmless than like the whole corpus."""
    docs = _table(spark, tables_dir, "documents")
    good = stage(spark, _table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
                 .select(F.col("doc_id").alias("good_id")).distinct(), "good-documents")
    labelled = docs.select("doc_id", "text").join(broadcast_if_small(good), F.col("doc_id") == F.col("good_id"), "left")
    models = lm_scoring.fit(labelled.withColumn("is_target", F.col("good_id").isNotNull()), lm_scoring.FOLDS)
    return lm_scoring.cross_entropy_difference(docs, models)


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, all shards having the same mixture and row count."""
    return sharding.shard_plan(_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal.personal_data(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its number of characters."""
    return page_text.extract_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to every benchmark item by the terms they share."""
    return ranked_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
