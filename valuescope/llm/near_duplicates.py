"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

Every document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in at most ``radius`` bits belong together, and so does
everything reachable over such links.

Equal fingerprints are merged first.  The distinct ones are dealt into shards:
cutting the 64 bits into ``radius + 2`` blocks, two fingerprints within the
radius agree on at least two whole blocks, so they meet in the shard of those
blocks' values.  Each shard is searched with a BK-tree, whose children are
keyed by their Hamming distance to the parent, following only the edges that
can lead to a match.  A shard with more than ``TREE_SIZE`` fingerprints is cut
into several trees, and each tree is sent to every slice of the shard's
fingerprints, so no task holds more than two slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescope.llm.sizing import numbered_documents
from valuescope.plans.staging import stage

SHINGLE_WORDS = 3
RADIUS = 3
TREE_SIZE = 2000
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are split at ASCII white space, with A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; without any word it gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class BKTree:
    """Integers under Hamming distance; a node is (value, {distance to it: child node})."""

    def __init__(self) -> None:
        self.root: tuple | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (d := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][d]
        node[1][d] = (value, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Every stored value at most ``radius`` bits away."""
        pending = [self.root] if self.root else []
        while pending:
            found, children = pending.pop()
            d = (found ^ value).bit_count()
            if d <= radius:
                yield found
            pending += [child for edge, child in children.items() if d - radius <= edge <= d + radius]


def _links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Search each cell, one tree against one slice, and link what it connects to one member."""
    rows = (r for b in batches for r in zip(b["shard"], b["tree"], b["slice"], b["part"], b["fingerprint"]))
    found = []
    for (_, tree_part, slice_part), cell in groupby(rows, key=lambda r: r[:3]):
        values = [(part, value & 0xFFFFFFFFFFFFFFFF) for *_, part, value in cell]
        parent = {value: value for _, value in values}

        def top(v: int) -> int:
            while parent[v] != v:
                parent[v] = v = parent[parent[v]]
            return v

        tree = BKTree()
        if tree_part != slice_part:
            for part, value in values:
                if part == tree_part:
                    tree.add(value)
        for part, value in values:
            if part == slice_part:
                for other in tree.within(value, radius):
                    parent[top(other)] = top(value)
                if tree_part == slice_part:
                    tree.add(value)
        found += [(v, top(v)) for v in parent if top(v) != v]
        if len(found) > 100_000:
            yield _edges(found)
            found = []
    yield _edges(found)


def _edges(pairs: list[tuple[int, int]]) -> pd.DataFrame:
    signed = np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return pd.DataFrame({"a": signed[:, 0], "b": signed[:, 1]})


def _shards(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once for every pair of its bit blocks, with the shard those blocks' values name."""
    blocks = np.array_split(np.arange(64), radius + 2)
    part = [F.shiftrightunsigned("fingerprint", int(b[0])).bitwiseAND((1 << len(b)) - 1) for b in blocks]
    keys = [F.xxhash64(F.lit(i), part[a], part[b]) for i, (a, b) in enumerate(combinations(range(len(blocks)), 2))]
    return fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links a-b that connect all distinct fingerprints within ``radius`` bits, without listing every pair."""
    members = _shards(fingerprints, radius)
    sizes = members.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    dealt = members.join(sizes, "shard").withColumn("parts", parts) \
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cells = dealt.select("shard", F.least("part", "other").alias("tree"), F.greatest("part", "other").alias("slice"),
                         "part", "fingerprint")
    cell = ["shard", "tree", "slice"]
    return cells.repartition(*cell).sortWithinPartitions(*cell, "part", "fingerprint") \
        .mapInPandas(lambda batches: _links(batches, radius), "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """node and the smallest node reachable from it, for every node of the links a-b.

    Alternates two steps until nothing changes: point every larger neighbour
    of a node, then every smaller one, at the node's smallest neighbour.  Each
    round's links are stored, so rounds neither repeat nor deepen the plan.
    """
    spark = links.sparkSession
    edges = stage(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, F.col("a") == F.col("n")).where("b > a") \
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("least"))
        smaller = larger.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .union(least.select("n", "least")).where("a > b").distinct()
        edges = stage(spark, smaller, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(edges.select("b", "b").distinct())
        before = now


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Each document's fingerprint and the smallest document id of its near-duplicate group.

    Returns doc_id, fingerprint (16 hex digits) and component_id.  Null and
    wordless texts have fingerprint zero and are linked like any other.  Rows
    that repeat a document id count as members of the groups of all its texts'
    fingerprints only through those fingerprints.  An empty table gives an
    empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    prints = stage(spark, docs.select("doc_id", simhash("text").alias("fingerprint")), "fingerprints")
    groups = stage(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "fingerprint-groups")
    linked = connected_components(near_links(groups, radius))
    members = groups.join(linked, F.col("fingerprint") == F.col("node"), "left")
    roots = members.where("root is not null").groupBy("root").agg(F.min("first_doc").alias("root_doc"))
    named = members.join(roots, "root", "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("root_doc", "first_doc").alias("component_id"))
    named = stage(spark, named, "components")
    return prints.join(named, F.col("fingerprint") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest document id, null last, and of its rows the first."""
    rows = numbered_documents(docs)
    own = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = near_duplicates(rows.select(own.alias("doc_id"), "doc.text"), shingle_words, radius)
    copies = groups.where("doc_id <> component_id").select("doc_id.row")
    return rows.join(copies, "row", "left_anti").select("doc.*")
