"""Two time-series datasets: fundamentals by year and quarter, prices by year.

Rows are sorted by symbol and date inside each file, so a reader of one
symbol's range touches few row groups, and the ``year`` / ``quarter``
partition columns let Spark prune whole folders for date and period filters.
Range partitioning on (year, symbol, date) before the write splits a large
year over many tasks, each writing its own sorted file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_fundamentals_store(wide: DataFrame, path: str) -> None:
    out = wide.withColumn("year", F.year("date")).withColumn("quarter", F.col("Fiscal_Quarter"))
    (out.repartitionByRange("year", "quarter", "symbol", "date").sortWithinPartitions("year", "quarter", "symbol", "date")
     .write.mode("overwrite").partitionBy("year", "quarter").parquet(path))


def write_prices_store(daily: DataFrame, path: str) -> None:
    out = daily.withColumn("year", F.year("date"))
    (out.repartitionByRange("year", "symbol", "date").sortWithinPartitions("year", "symbol", "date")
     .write.mode("overwrite").partitionBy("year").parquet(path))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def partition_counts(spark: SparkSession, fundamentals_path: str, prices_path: str) -> DataFrame:
    """One row per store and non-empty partition with its row count."""
    f = (read_store(spark, fundamentals_path).groupBy("year", "quarter").count()
         .withColumn("store", F.lit("fundamentals")))
    p = (read_store(spark, prices_path).groupBy("year").count()
         .withColumn("quarter", F.lit(None).cast("string")).withColumn("store", F.lit("prices")))
    return f.unionByName(p).select("store", F.col("year").cast("int").alias("year"), "quarter",
                                   F.col("count").alias("n_rows"))
