"""Distributed global numbering of a sorted DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescope.plans.staging import stage

ROW_BITS = 33  # monotonically_increasing_id() keeps the row of a partition in its low 33 bits


def number_rows(df: DataFrame, order_by: list, column: str = "seq", start: int = 1) -> DataFrame:
    """Add a position in ``order_by`` order (from ``start``) without moving all rows to one task.

    Rows are range-partitioned and sorted on the order, and each partition
    numbers its own rows.  That numbered copy is stored once; the partition
    sizes come from the stored copy, so they always fit the numbers they are
    added to.  Only the offsets table, one row per partition, is broadcast.
    The order must be total (end with a unique column) for the numbering to
    be deterministic; equal rows may be numbered either way.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local = stage(df.sparkSession, ordered.withColumn("_at", F.monotonically_increasing_id()), "numbered") \
        .withColumn("_part", F.shiftright("_at", ROW_BITS))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy("_part").agg(F.count("*").alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    row = F.col("_at").bitwiseAND((1 << ROW_BITS) - 1)
    return local.join(F.broadcast(offsets), "_part").withColumn(
        column, (F.col("_offset") + row + start).cast("long")).drop("_part", "_at", "_offset")
