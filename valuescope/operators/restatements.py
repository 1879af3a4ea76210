"""Amounts that a company changed between two downloads of its statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescope.functions import parse_amount
from valuescope.sources.documents import DOCUMENT, RECORD_META_FIELDS, statement_records


def restated_line_items(rows: DataFrame) -> DataFrame:
    """One row per item whose amount differs between a download and the one before it.

    ``rows`` are the rows of all downloads.  Only complete documents count.
    Every record is sent to its own download's comparison and to the next
    one's, so a single grouping brings both versions of a period together.
    """
    in_order = Window.partitionBy("symbol").orderBy("fetched_at", "download_id")
    following = rows.where((F.col("section") == DOCUMENT) & F.col("parsed")) \
        .select("symbol", "download_id", "fetched_at").distinct() \
        .select("download_id", F.lead("download_id").over(in_order).alias("next_id"))
    records = statement_records(rows, with_envelope=True).join(following, "download_id")
    sides = F.array(F.struct(F.col("download_id").alias("newer_id"), F.lit(True).alias("is_new")),
                    F.struct(F.col("next_id").alias("newer_id"), F.lit(False).alias("is_new")))
    sent = records.select("symbol", "statement", "period_type", "period_key", "download_id", "record", F.inline(sides)) \
        .where("newer_id IS NOT NULL")
    new, old = F.col("is_new"), ~F.col("is_new")
    periods = sent.groupBy("symbol", "newer_id", "statement", "period_type", "period_key").agg(
        F.max(F.when(old, F.col("download_id"))).alias("old_download_id"), F.count_if(new).alias("n_new"),
        F.first(F.when(new, F.col("record")), ignorenulls=True).alias("new_record"),
        F.first(F.when(old, F.col("record")), ignorenulls=True).alias("old_record")) \
        .where("n_new > 0 AND old_download_id IS NOT NULL")

    def names(record: str):
        return F.coalesce(F.map_keys(record), F.array().cast("array<string>"))

    items = periods.withColumn("item", F.explode(F.array_union(names("new_record"), names("old_record")))) \
        .where(~F.col("item").isin(*RECORD_META_FIELDS))
    return items.select(
        "symbol", "old_download_id", F.col("newer_id").alias("download_id"), "statement", "period_type", "period_key",
        "item", parse_amount("try_element_at(old_record, item)").alias("old_value"),
        parse_amount("try_element_at(new_record, item)").alias("new_value")) \
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
