"""Keep the wide table current from fundamentals downloads read as a stream.

For each micro-batch the newest document per symbol is compared with the
version index written by earlier batches; only symbols whose document is
newer are rebuilt.  A batch writes its rebuilt rows, its index entries and
its rejected symbols to ``batch=<id>`` folders with overwrite, so a replayed
batch replaces its own output.  Reading keeps, per symbol, only the rows
built from its newest indexed download, so rows of an older download are
gone whatever order the downloads arrived in.  From time to time the batches
are merged, which leaves such rows out for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescope.plans.quarantine import checked_documents
from valuescope.plans.staging import release, stage
from valuescope.plans.wide import fundamentals_wide
from valuescope.sources.documents import document_rows, envelopes, latest_downloads
from valuescope.sources.tables import FUNDAMENTAL_DOCS
from valuescope.streaming.batches import MERGE_AFTER, has_batches, merge_batches, read_batches


def _latest_versions(index: DataFrame) -> DataFrame:
    return (index.groupBy("symbol").agg(F.max(F.struct("fetched_at", "download_id")).alias("v"))
            .select("symbol", F.col("v.fetched_at").alias("fetched_at"), F.col("v.download_id").alias("download_id")))


def run_refresh(spark: SparkSession, source_dir: str, prices: DataFrame, store: str, checkpoint: str,
                file_glob: str | None = None, max_files_per_trigger: int | None = None,
                merge_after: int = MERGE_AFTER) -> None:
    """Consume every fundamentals file now in ``source_dir`` and rebuild symbols with newer documents."""
    root = store.rstrip("/")
    reader = spark.readStream.schema(FUNDAMENTAL_DOCS).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        newest = latest_downloads(batch)
        if has_batches(spark, f"{root}/index"):
            known = _latest_versions(read_batches(spark, f"{root}/index", before=batch_id))
            k = known.alias("k")
            n = newest.alias("n")
            newer = n.join(k, F.col("n.symbol") == F.col("k.symbol"), "left").where(
                F.col("k.symbol").isNull()
                | (F.struct(F.col("n.fetched_at"), F.col("n.download_id"))
                   > F.struct(F.col("k.fetched_at"), F.col("k.download_id")))).select("n.*")
        else:
            newer = newest
        # Parsed once; every branch below reads the stored rows.
        rows = stage(batch.sparkSession, document_rows(newer), "batch-document-rows")
        versions = envelopes(rows).select("symbol", "download_id", "fetched_at")
        # A symbol's rows depend only on its own document and prices, so only the
        # batch's symbols' prices are read and merged.
        batch_prices = prices.join(versions.select("symbol"), "symbol", "left_semi")
        wide = fundamentals_wide(rows, batch_prices).join(versions, "symbol")
        wide.write.mode("overwrite").parquet(f"{root}/wide/batch={batch_id}")
        (checked_documents(rows, batch_prices).where(F.col("reason").isNotNull())
         .select("symbol", "download_id", "fetched_at", "reason")
         .write.mode("overwrite").parquet(f"{root}/rejected/batch={batch_id}"))
        versions.write.mode("overwrite").parquet(f"{root}/index/batch={batch_id}")
        release(rows)

    query = (reader.load(source_dir).writeStream.foreachBatch(rebuild)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    for table in ("wide", "rejected"):
        merge_batches(spark, f"{root}/{table}", lambda rows: _of_newest_downloads(spark, root, rows), merge_after)
    merge_batches(spark, f"{root}/index", _latest_versions, merge_after)


def _of_newest_downloads(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    latest = _latest_versions(read_batches(spark, f"{root}/index"))
    return rows.join(latest, ["symbol", "download_id", "fetched_at"], "left_semi")


def read_refreshed(spark: SparkSession, store: str) -> DataFrame:
    """The maintained wide table: each symbol's rows from its newest download only."""
    root = store.rstrip("/")
    return _of_newest_downloads(spark, root, read_batches(spark, f"{root}/wide")).drop("download_id", "fetched_at")


def read_rejected(spark: SparkSession, store: str) -> DataFrame:
    """Symbols whose newest download can't be built, with the reason."""
    root = store.rstrip("/")
    return _of_newest_downloads(spark, root, read_batches(spark, f"{root}/rejected")).select("symbol", "reason")
