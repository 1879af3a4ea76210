"""Materialise an intermediate once so that later branches read it instead of recomputing it.

The rows are written once as Parquet under the session's checkpoint root (a
shared folder on a cluster) and read back.  Reading Parquet also gives later
steps column pruning and filter pushdown, and the written table cuts the
lineage, so a lost executor re-reads files instead of repeating the work.

Staged copies last as long as the results that read them.  ``release``
removes one copy early; the rest go when the Python process ends.
"""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from valuescope.session import new_work_dir

_WRITTEN: dict[str, SparkSession] = {}


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and return it read back."""
    path = new_work_dir(spark, purpose)
    _WRITTEN[path] = spark
    schema = df.schema
    df.write.mode("errorifexists").parquet(path)
    staged = spark.read.schema(schema).parquet(path)
    staged._staged_path = path
    return staged


def release(staged: DataFrame) -> None:
    """Delete the files behind a DataFrame that ``stage`` returned in this process."""
    _delete(getattr(staged, "_staged_path", None))


def _delete(path: str | None) -> None:
    spark = _WRITTEN.pop(path, None)
    if spark is None or spark.sparkContext._jsc is None:
        return
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


@atexit.register
def _delete_all() -> None:
    for path in list(_WRITTEN):
        try:
            _delete(path)
        except Exception:  # the JVM may be gone already; its folder is then the cluster's to expire
            return
