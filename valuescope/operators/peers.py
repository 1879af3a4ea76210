"""Find the most similar stocks of every stock, without comparing all pairs.

Stocks are points in the space of their z-scored screen metrics.  They are
sorted so that neighbours in the order are near in all metrics, and cut into
blocks of equal size, each with the box that holds its points.  The nearest
points within its own block limit how far away a point's peers can be, so it
is only compared with blocks whose boxes reach that near.  Boxes of boxes, one
level above the other, find these blocks by equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescope.operators.ranking import number_rows
from valuescope.operators.similarity import population, zscores
from valuescope.plans.staging import stage

BLOCK_SIZE = 64
BLOCKS_A_BOX = 16
PART_BITS = 6  # each metric is cut into 64 parts; nine of them fit a long
ROUNDING = 1 + 1e-12


def _length(differences: list[Column]) -> Column:
    return F.sqrt(sum((d * d for d in differences[1:]), differences[0] * differences[0]))


def _distance(left: str, right: str, metrics: list[str]) -> Column:
    return _length([F.col(f"{left}.{m}") - F.col(f"{right}.{m}") for m in metrics])


def _gap(metrics: list[str], low: str = "", high: str = "") -> Column:
    """The distance from the box between the columns ``low`` and ``high`` of each metric to the box of a node."""
    return _length([F.greatest(F.col(f"node_low_{m}") - F.col(high + m), F.col(low + m) - F.col(f"node_high_{m}"),
                               F.lit(0.0)) for m in metrics])


def _order_key(points: DataFrame, metrics: list[str]) -> DataFrame:
    """Add ``key``: the points' parts of every metric with their bits interleaved, highest first."""
    cuts = [i / (1 << PART_BITS) for i in range(1, 1 << PART_BITS)]
    quantiles = points.agg(*[F.percentile_approx(m, cuts).alias(m) for m in metrics]).first()

    def part(m: str) -> Column:
        ends = F.array(*[F.lit(q) for q in quantiles[m] or []]).cast("array<double>")
        return F.size(F.filter(ends, lambda q: q < F.col(m))).cast("long")

    parts = points.withColumns({f"part_{m}": part(m) for m in metrics})
    key = F.lit(0).cast("long")
    for bit in range(PART_BITS):
        for i, m in enumerate(metrics):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(f"part_{m}", bit).bitwiseAND(F.lit(1)), bit * len(metrics) + i))
    return parts.select(*points.columns, key.alias("key"))


def _blocks_of_points(z: DataFrame, metrics: list[str], needed: int, block_size: int) -> DataFrame:
    """The distinct points with id, block and the first ``needed`` symbols at each."""
    first = Window.partitionBy(*metrics).orderBy("symbol")
    points = z.withColumn("n", F.row_number().over(first)).where(F.col("n") <= needed) \
        .groupBy(*metrics).agg(F.collect_list("symbol").alias("symbols"))
    spark = z.sparkSession
    numbered = stage(spark, number_rows(_order_key(stage(spark, points, "points"), metrics), ["key", *metrics], "id", 0),
                     "numbered-points")
    # What is left over joins the last block, so that none is smaller than the others.
    last = max(numbered.count() // block_size - 1, 0)
    return numbered.drop("key").withColumn("block", F.least(F.floor(F.col("id") / block_size), F.lit(last)))


def _with_reach(points: DataFrame, metrics: list[str], needed: int) -> DataFrame:
    """Each point with its distance to the ``needed``-th nearest of its block, itself included."""
    own = [F.col(f"a.{c}") for c in ["id", "block", *metrics]]
    nearest = F.array_sort(F.collect_list(_distance("a", "b", metrics)))
    return points.alias("a").join(points.alias("b"), F.col("a.block") == F.col("b.block")).groupBy(*own).agg(
        (F.coalesce(F.try_element_at(nearest, F.lit(needed)), F.lit(float("inf"))) * ROUNDING).alias("reach"))


def close_blocks(points: DataFrame, metrics: list[str]) -> DataFrame:
    """The blocks that each block's points may have peers in: block, node (the other block) and the other's box."""
    lows = [F.min(m).alias(f"low_{m}") for m in metrics]
    highs = [F.max(m).alias(f"high_{m}") for m in metrics]
    blocks = stage(points.sparkSession, points.groupBy("block").agg(*lows, *highs, F.max("reach").alias("reach")), "blocks")
    levels, top = 0, max(blocks.count() - 1, 0)
    while top:
        levels, top = levels + 1, top // BLOCKS_A_BOX

    def nodes(level: int) -> DataFrame:
        return blocks.groupBy(F.floor(F.col("block") / BLOCKS_A_BOX ** level).alias("node")).agg(
            *[F.min(f"low_{m}").alias(f"node_low_{m}") for m in metrics],
            *[F.max(f"high_{m}").alias(f"node_high_{m}") for m in metrics])

    pairs = blocks.withColumn("node", F.lit(0).cast("long")).join(nodes(levels), "node")
    for level in reversed(range(levels)):
        inside = F.sequence(F.col("node") * BLOCKS_A_BOX, F.col("node") * BLOCKS_A_BOX + BLOCKS_A_BOX - 1)
        pairs = pairs.select(*blocks.columns, F.explode(inside).alias("node")).join(nodes(level), "node") \
            .where(_gap(metrics, "low_", "high_") <= F.col("reach"))
    return pairs.select("block", "node", *[f"node_{end}_{m}" for m in metrics for end in ("low", "high")])


def nearest_peers(snapshot: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE) -> DataFrame:
    """symbol, peer, distance and rank of the ``k`` nearest other stocks of every stock (ties by symbol).

    Only stocks with all screen metrics take part.  The result is exact.
    Stocks with equal metrics are one point, which stands for any number of
    them: no stock needs more than the first ``k + 1`` symbols of a point.
    """
    spark = snapshot.sparkSession
    z, metrics = zscores(population(snapshot))
    if not metrics:  # every metric is constant, so all stocks are one point
        z, metrics = z.withColumn("constant", F.lit(0.0)), ["constant"]
    z = stage(spark, z, "peer-metrics")
    needed = k + 1  # a stock is the nearest to itself
    points = _blocks_of_points(z, metrics, needed, max(block_size, needed))
    reaching = stage(spark, _with_reach(points, metrics, needed), "reaching-points")
    asked = reaching.join(close_blocks(reaching, metrics), "block").where(_gap(metrics) <= F.col("reach")) \
        .select("id", "reach", "node", *metrics)
    distance = _distance("a", "b", metrics)
    found = asked.alias("a").join(points.alias("b"), F.col("a.node") == F.col("b.block")) \
        .select("a.id", "a.reach", distance.alias("distance"), "b.symbols").where(F.col("distance") <= F.col("reach")) \
        .select("id", "distance", F.explode("symbols").alias("peer"))
    nearest = Window.partitionBy("id").orderBy("distance", "peer")
    peers = found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= needed).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("distance", "peer"))).alias("peers"))
    others = F.slice(F.filter("peers", lambda p: p["peer"] != F.col("symbol")), 1, k)
    return z.join(points.select("id", *metrics).join(peers, "id"), metrics) \
        .select("symbol", F.posexplode(others).alias("at", "other")) \
        .select("symbol", "other.peer", "other.distance", (F.col("at") + 1).alias("rank"))
