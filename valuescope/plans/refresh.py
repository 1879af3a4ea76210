"""Incremental refresh: build wide rows only for symbols that have no result yet.

The results store is a Parquet dataset partitioned by symbol, and a
``done`` log records each symbol finished by a run.  A run writes its
symbols' partitions with dynamic overwrite first and logs them afterwards,
so a run stopped part-way and restarted rewrites the unfinished symbols'
partitions instead of appending them twice, and a rerun after success finds
nothing to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuescope.plans.quarantine import checked_documents
from valuescope.plans.wide import fundamentals_wide
from valuescope.sources.inventory import except_unprocessed

DONE_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("run_id", T.StringType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def done_symbols(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store.rstrip('/')}/_done"
    if not _exists(spark, path):
        return spark.createDataFrame([], DONE_SCHEMA)
    return spark.read.schema(DONE_SCHEMA).parquet(path)


def work_list(spark: SparkSession, listing: DataFrame, store: str, symbols=None) -> DataFrame:
    """Explicit symbols, or downloaded fundamentals without a built result; minus logged ones."""
    if symbols is not None:
        work = spark.createDataFrame([(s,) for s in symbols], "symbol string").distinct()
    else:
        work = except_unprocessed(listing)
    return work.join(done_symbols(spark, store), "symbol", "left_anti")


def incremental_refresh(spark: SparkSession, rows: DataFrame, prices: DataFrame, listing: DataFrame,
                        store: str, symbols=None) -> DataFrame:
    """Append the wide rows of the work-list symbols to ``store``; return what this run appended.

    Rejected symbols contribute no rows; their reasons go to ``store/_rejected``.
    """
    run_id = uuid.uuid4().hex
    work = work_list(spark, listing, store, symbols).cache()
    # Each symbol's rows depend only on its own documents and prices, so the
    # build reads just the work list's inputs and gives the same rows as a
    # build over the whole market.
    rows = rows.join(work, "symbol", "left_semi")
    prices = prices.join(work, "symbol", "left_semi")
    wide = fundamentals_wide(rows, prices)
    data_path = f"{store.rstrip('/')}/data"
    (wide.repartition("symbol").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("symbol").parquet(data_path))
    rejected = checked_documents(rows, prices).where(F.col("reason").isNotNull()) \
        .join(work, "symbol", "left_semi").select("symbol", "reason", F.lit(run_id).alias("run_id"))
    rejected.write.mode("append").parquet(f"{store.rstrip('/')}/_rejected")
    work.select("symbol", F.lit(run_id).alias("run_id")).write.mode("append").parquet(f"{store.rstrip('/')}/_done")
    appended = spark.read.schema(wide.schema).parquet(data_path).join(
        done_symbols(spark, store).where(F.col("run_id") == run_id), "symbol", "left_semi")
    work.unpersist()
    return appended
