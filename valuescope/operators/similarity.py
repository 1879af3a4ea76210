"""Similarity of stocks by their nine screen metrics.

Metrics are z-scored with the population mean and population standard
deviation over snapshot rows with all nine metrics present; constant metrics
are left out.  Distance is Euclidean on the z-scores.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescope.operators.screens import SCREEN_METRICS


def population(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with all nine screen metrics present."""
    cond = F.lit(True)
    for m in SCREEN_METRICS:
        cond = cond & F.col(m).isNotNull()
    return snapshot.where(cond)


def zscores(pop: DataFrame) -> tuple[DataFrame, list[str]]:
    """Z-scored metrics of the population and the names of the non-constant metrics.

    The mean and deviation come from one aggregate row, the only thing
    brought to the driver.
    """
    aggs = []
    for m in SCREEN_METRICS:
        aggs += [F.avg(m).alias(f"mean_{m}"), F.stddev_pop(m).alias(f"sd_{m}")]
    stats = pop.agg(*aggs).collect()[0]
    used = [m for m in SCREEN_METRICS if stats[f"sd_{m}"] not in (None, 0.0)
            and not math.isnan(stats[f"sd_{m}"])]
    cols = [((F.col(m) - F.lit(stats[f"mean_{m}"])) / F.lit(stats[f"sd_{m}"])).alias(m) for m in used]
    return pop.select("symbol", *cols), used


def rank_by_similarity(snapshot: DataFrame, target: str, k: int = 10,
                       candidates: DataFrame | None = None) -> DataFrame:
    """The k candidates nearest to ``target`` (ties by symbol), with their rank."""
    z, used = zscores(population(snapshot))
    target_rows = z.where(F.col("symbol") == target).collect()
    spark = snapshot.sparkSession
    if not target_rows:
        return spark.createDataFrame([], "symbol string, distance double, rank int")
    t = target_rows[0]
    dist = F.lit(0.0) if not used else F.sqrt(sum(
        (F.pow(F.col(m) - F.lit(t[m]), 2) for m in used[1:]), F.pow(F.col(used[0]) - F.lit(t[used[0]]), 2)))
    pool = z.where(F.col("symbol") != target)
    if candidates is not None:
        pool = pool.join(candidates.select("symbol").distinct(), "symbol", "left_semi")
    top = pool.select("symbol", dist.alias("distance")).orderBy("distance", "symbol").limit(k)
    w = Window.orderBy("distance", "symbol")
    return top.select("symbol", "distance", F.row_number().over(w).alias("rank"))
