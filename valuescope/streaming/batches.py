"""Tables that a stream writes one batch at a time, with merged copies that keep reading them cheap.

Batch ``n`` of a table lies in its folder ``batch=n``.  Once enough batches
have come in, ``merge_batches`` writes what still counts of all of them as one
copy beside the table, named after the last batch in it.  Readers take the
newest complete copy and the batches after it.  Nothing is deleted, so a query
that still reads older files ends undisturbed; older copies and the batches in
them can be expired by whoever owns the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_AFTER = 20


def _names(spark: SparkSession, folder: str) -> list[str]:
    """The complete outputs in a folder; none if there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found = [status.getPath() for status in files.listStatus(path)]
    return [p.getName() for p in found if files.exists(p.suffix("/_SUCCESS"))]


def _newest_copy(spark: SparkSession, table: str) -> tuple[int, str | None]:
    """The last batch in the newest merged copy and the copy's path; -1 and None without one."""
    copies = [(int(name.split("-")[0]), f"{table}-merged/{name}") for name in _names(spark, f"{table}-merged")]
    return max(copies, default=(-1, None))


def has_batches(spark: SparkSession, table: str) -> bool:
    return bool(_names(spark, table))


def read_batches(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The rows of all batches, or of those ``before`` one, but for rows that a merge found to be out of date."""
    last, copy = _newest_copy(spark, table)
    later = spark.read.parquet(table).where(F.col("batch") > last)
    if before is not None:
        later = later.where(F.col("batch") < before)
    later = later.drop("batch")
    return later if copy is None else spark.read.parquet(copy).unionByName(later, allowMissingColumns=True)


def merge_batches(spark: SparkSession, table: str, current: Callable[[DataFrame], DataFrame],
                  merge_after: int = MERGE_AFTER) -> bool:
    """Write the ``current`` rows as a merged copy if ``merge_after`` batches have come since the last one.

    Call it while no stream writes to the table, so that every batch in the
    copy is committed and won't be written again.
    """
    last, _ = _newest_copy(spark, table)
    new = [n for n in (int(name.split("=")[1]) for name in _names(spark, table)) if n > last]
    if len(new) < merge_after:
        return False
    current(read_batches(spark, table)).write.mode("errorifexists").parquet(f"{table}-merged/{max(new)}-{uuid.uuid4().hex}")
    return True
