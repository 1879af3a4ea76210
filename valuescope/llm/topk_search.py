"""Exact top-k inner-product search on a bit-sliced index.

Vectors become integers, ``floor(SCALE * x)``, and are stored in blocks of
rows.  A block's index has, for every dimension, one bitmap per bit of the
quantised value: bit r of a bitmap belongs to row r.  A query adds up the
slices with bitmap arithmetic, each dimension's number times the query's
weight, so all rows' approximate scores are computed at once, again as bit
slices.  Going from the most significant slice down finds the k-th best
approximate score.  Rows that the quantisation error leaves in question are
resolved by their exact integer inner products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescope.plans.staging import stage

SCALE = 1024
BLOCK_ROWS = 1 << 16
QUERY_BLOCK = 4096
DROPPED_BITS = 4  # of each indexed value
WEIGHT_BITS = 5  # kept of each query weight
RESULT = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame) -> DataFrame:
    """vec_id and the integer vector; vectors that are null or hold a null or non-finite value are left out."""
    usable = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def _add(total: list[np.ndarray], number: list[np.ndarray], shift: int) -> None:
    """Add ``number`` times 2**shift to ``total``, both bit slices from the least significant."""
    carry, at = None, shift
    for bits in number:
        while len(total) <= at:
            total.append(np.zeros_like(bits))
        half = total[at] ^ bits
        out = total[at] & bits
        if carry is not None:
            out |= half & carry
            half ^= carry
        total[at], carry, at = half, out, at + 1
    while carry.any():
        if len(total) <= at:
            total.append(carry)
            return
        total[at], carry = total[at] ^ carry, total[at] & carry
        at += 1


def slice_block(vectors: np.ndarray) -> tuple[list[list[np.ndarray]], np.ndarray]:
    """The bit slices of each dimension's quantised value (offset to start at 0), and the offsets."""
    coarse = vectors >> DROPPED_BITS
    low = coarse.min(axis=0)
    shifted = coarse - low
    slices = []
    for column in shifted.T:
        bits = [np.packbits((column >> b) & 1, bitorder="little") for b in range(int(column.max()).bit_length())]
        slices.append([np.pad(b, (0, -len(b) % 8)).view(np.uint64) for b in bits])
    return slices, low


def _approximate(query: np.ndarray, slices: list[list[np.ndarray]], words: int) -> tuple[list, list, int]:
    """Bit-sliced sums of the positive and the negative terms, with the query's weights cut to their leading bits."""
    shift = max(0, int(np.abs(query).max()).bit_length() - WEIGHT_BITS)
    weights = np.sign(query) * ((np.abs(query) + (1 << shift >> 1)) >> shift)
    sums: tuple[list, list] = ([np.zeros(words, np.uint64)], [np.zeros(words, np.uint64)])
    for weight, number in zip(weights.tolist(), slices):
        rest, at = abs(weight), 0
        while rest and number:
            if rest & 1:
                _add(sums[weight < 0], number, at)
            rest, at = rest >> 1, at + 1
    return *sums, shift


def _difference(plus: list[np.ndarray], minus: list[np.ndarray]) -> list[np.ndarray]:
    """plus - minus + 2**n as n + 1 bit slices: plus and the complement of minus and one."""
    n = max(len(plus), len(minus))
    zero = np.zeros_like(plus[0])
    total = [a.copy() for a in plus] + [zero.copy() for _ in range(n - len(plus))]
    _add(total, [~(minus[i] if i < len(minus) else zero) for i in range(n)], 0)
    _add(total, [~zero], 0)
    return (total + [zero])[:n + 1]


def _kth_highest(scores: list[np.ndarray], valid: np.ndarray, k: int) -> int:
    """The k-th highest bit-sliced score, found from the most significant slice down."""
    ahead, tied, found, value = 0, valid, 0, 0
    for b in range(len(scores) - 1, -1, -1):
        with_bit = tied & scores[b]
        n = int(np.bitwise_count(with_bit).sum())
        if ahead + n >= k:
            tied, value = with_bit, value | 1 << b
        else:
            ahead, tied = ahead + n, tied & ~scores[b]
    return value


def _at_least(scores: list[np.ndarray], valid: np.ndarray, least: int) -> np.ndarray:
    """The bitmap of rows whose bit-sliced score is ``least`` or more."""
    if least <= 0:
        return valid
    if least >> len(scores):
        return np.zeros_like(valid)
    above, tied = np.zeros_like(valid), valid
    for b in range(len(scores) - 1, -1, -1):
        if least >> b & 1:
            tied = tied & scores[b]
        else:
            above, tied = above | tied & scores[b], tied & ~scores[b]
    return above | tied


class Block:
    """The bit-sliced index of some rows, with their exact vectors for the rows at the boundary."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.slices, self.low = slice_block(self.vectors)
        self.words = -(-len(ids) // 64)
        valid = np.packbits(np.ones(len(ids), np.uint8), bitorder="little")
        self.valid = np.pad(valid, (0, -len(valid) % 8)).view(np.uint64)
        centre = (self.low << DROPPED_BITS) + (1 << DROPPED_BITS - 1)
        coarse = (self.vectors >> DROPPED_BITS) - self.low
        error = self.vectors - (coarse << DROPPED_BITS) - centre
        self.widest = float(np.sqrt((error.astype(float) ** 2).sum(axis=1).max()))
        # A shift that all rows share changes no order, so only the distance from the mean matters.
        spread = coarse - coarse.mean(axis=0)
        self.furthest = float(np.sqrt((spread ** 2).sum(axis=1).max())) * (1 << DROPPED_BITS)

    def top(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than ``own_id``; ties go to the smaller id."""
        plus, minus, shift = _approximate(query, self.slices, self.words)
        scores = _difference(plus, minus)
        # |exact - approximate| is at most |query||vector error| + |weight error||coarse vector - mean|, by Cauchy-Schwarz.
        cut = np.sign(query) * ((np.abs(query) + (1 << shift >> 1)) >> shift << shift)
        slack = np.linalg.norm(query.astype(float)) * self.widest + \
            np.linalg.norm((query - cut).astype(float)) * self.furthest
        unit = 1 << shift + DROPPED_BITS
        valid = self.valid
        for at in range(*np.searchsorted(self.ids, [own_id, own_id + 1])):
            valid = valid.copy() if valid is self.valid else valid
            valid[at // 64] &= ~np.uint64(1 << at % 64)
        kth = _kth_highest(scores, valid, k)
        maybe = _at_least(scores, valid, kth - int(np.ceil(2 * slack / unit)) - 1)
        at = np.flatnonzero(np.unpackbits(maybe.view(np.uint8), bitorder="little", count=len(self.ids)))
        exact = self.vectors[at] @ query
        best = np.lexsort((self.ids[at], -exact))[:k]
        return self.ids[at][best], exact[best]


def _blocks(batches: Iterator[pd.DataFrame], dimensions: int) -> Iterator[Block]:
    """Index a partition's rows in blocks; vectors of another length than the queries' take no part."""
    def block(parts: list[pd.DataFrame]) -> Block:
        rows = pd.concat(parts)
        return Block(rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(np.int64))

    held, size = [], 0
    for batch in batches:
        batch = batch[batch["vector"].map(len) == dimensions]
        held, size = held + [batch], size + len(batch)
        if size >= BLOCK_ROWS:
            yield block(held)
            held, size = [], 0
    if size:
        yield block(held)


def _search(queries: Broadcast, k: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, weights = queries.value
        for block in _blocks(batches, weights.shape[1]):
            found = [block.top(i, q, k) for i, q in zip(ids, weights)]
            yield pd.DataFrame({"query_id": np.repeat(ids, [len(f) for f, _ in found]),
                                "vec_id": np.concatenate([f for f, _ in found]),
                                "score": np.concatenate([s for _, s in found])})

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest inner products of each query row with all other rows.

    Takes vec_id and embedding; ``is_query`` picks the queries among the rows.
    Returns query_id, rank (from 1), vec_id and score, ties going to the
    smaller vec_id.  Rows whose vector is null, empty or holds a null or
    non-finite value take no part; rows of another length than a query's are
    no candidates for it.  Rows that repeat a vec_id are candidates of their
    own, except for their own id's query.  A query without other rows has no
    result.  Other columns are ignored.

    Queries go to all rows in blocks of ``QUERY_BLOCK``, the most that is
    collected or broadcast at a time.
    """
    spark = vectors.sparkSession
    rows = stage(spark, quantised(vectors), "vectors")
    found, block = [], []

    def search(block: list) -> None:
        for size in {len(r["vector"]) for r in block}:
            same = [r for r in block if len(r["vector"]) == size]
            queries = spark.sparkContext.broadcast((np.array([r["vec_id"] for r in same], np.int64),
                                                    np.array([r["vector"] for r in same], np.int64)))
            found.append(stage(spark, rows.mapInPandas(_search(queries, k), RESULT), "nearest"))

    for row in rows.where(is_query).dropDuplicates(["vec_id"]).toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            search(block)
            block = []
    search(block)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    candidates = reduce(DataFrame.union, found) if found else spark.createDataFrame([], RESULT)
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
