"""Keep the daily price history current from price downloads read as a stream.

Each micro-batch is reduced to one version per (symbol, day, download time)
and written to its own ``batch=<id>`` folder with overwrite, so a batch
replayed after a restart replaces its own output instead of adding to it;
the stream's checkpoint records which batches are committed.  The table is
merge-on-read: reading reduces all versions to the newest download per day.
Because that reduction is order-insensitive and idempotent, any arrival
order, batch split or late row gives the same final table, and a late row
with an older download time never replaces newer values.  From time to time
the versions are merged, so that reading doesn't slow down with every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescope.operators.prices import reduce_price_versions, valid_price_rows
from valuescope.sources.tables import EOD_PRICES
from valuescope.streaming.batches import MERGE_AFTER, merge_batches, read_batches


def _versions(batch: DataFrame) -> DataFrame:
    return (valid_price_rows(batch).groupBy("symbol", "date", "fetched_at")
            .agg(F.max("adjusted_close").alias("adjusted_close"), F.max("close").alias("close"),
                 F.max("volume").alias("volume")))


def run_price_merge(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                    file_glob: str | None = None, max_files_per_trigger: int | None = None,
                    merge_after: int = MERGE_AFTER) -> None:
    """Consume every price file now in ``source_dir`` (declared schema) into ``store``."""
    reader = spark.readStream.schema(EOD_PRICES).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions_root = f"{store.rstrip('/')}/versions"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _versions(batch).write.mode("overwrite").parquet(f"{versions_root}/batch={batch_id}")

    query = (reader.load(source_dir).writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    merge_batches(spark, versions_root, reduce_price_versions, merge_after)


def read_price_store(spark: SparkSession, store: str) -> DataFrame:
    """The maintained daily history: per symbol and day, the newest download's values."""
    return reduce_price_versions(read_batches(spark, f"{store.rstrip('/')}/versions")).select(
        "symbol", "date", "adjusted_close", "close", "volume", "fetched_at")
