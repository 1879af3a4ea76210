"""Deal documents into training shards that all have the corpus's mixture of sources.

Proportional stratified interleaving: the rows of each source are put in a
seeded random order, and row r of a source with n rows gets the fraction
(r + 0.5) / n.  Sorting the whole corpus by that fraction spreads every source
evenly over the order, so any contiguous cut of it has the corpus's mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescope.llm.sizing import broadcast_if_small
from valuescope.operators.ranking import number_rows
from valuescope.plans.staging import stage


def interleave_shards(docs: DataFrame, shards: int = 8, seed: int = 42) -> DataFrame:
    """Assign every document a shard and a slot within it.

    Returns doc_id, source, size (UTF-8 bytes of the text plus 1), text_crc32,
    shard (0 to ``shards`` - 1) and slot (gapless from 0).  Shard row counts
    differ by at most one, and so do each source's counts per shard, up to the
    rounding at the cuts.

    A null text has no bytes; null sources form a source of their own.
    Repeated rows are rows like any other, each with a slot of its own.  An
    empty table gives an empty result.  Other columns are ignored.

    Only the ids and sizes are sorted, never the texts, and a source of any
    size is numbered over many tasks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    shuffled = [F.col("source"), F.xxhash64(F.lit(seed), F.col("doc_id")), F.col("doc_id"), F.col("text_crc32")]
    ordered = number_rows(rows, shuffled, "_position", 0)
    sources = stage(docs.sparkSession, ordered.groupBy(F.col("source").alias("_source")).agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")), "source-sizes")
    ranked = ordered.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("_source")))
    fraction = (F.col("_position") - F.col("_first") + 0.5) / F.col("_rows")
    mixed = number_rows(ranked.select("doc_id", "source", "size", "text_crc32", "_position",
                                      fraction.alias("_fraction")),
                        [F.col("_fraction"), F.col("_position")], "_place", 0)
    total = sources.agg(F.sum("_rows")).first()[0] or 1
    return mixed.withColumn("_shard", F.expr(f"_place * {shards} div {total}")).select(
        "doc_id", "source", "size", "text_crc32", F.col("_shard").cast("int").alias("shard"),
        F.expr(f"_place - (_shard * {total} + {shards - 1}) div {shards}").alias("slot"))


def shard_plan(docs: DataFrame, shards: int = 8, seed: int = 42) -> DataFrame:
    """The assignment with the law it follows: ``rows``, so no document keeps its shard when one is added."""
    return interleave_shards(docs, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
