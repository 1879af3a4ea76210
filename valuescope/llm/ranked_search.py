"""Rank all documents for a set of queries by the terms they share, in whole numbers.

The index is partitioned by term: every term has an owner, and the owners' work
is done in successive stages, rare terms first.  Queries travel through the
stages in bundles.  Each query carries a sparse set of accumulators, documents
with their scores so far; a stage cogroups the bundles with the postings of
its terms and adds their contributions.  After the last stage, the highest
accumulators are the result.

Documents are dealt into slices, and a bundle travels through every slice on
its own, so that no task holds more than one slice's accumulators.  A document
leaves a slice's accumulators once ``k`` others are ahead of it by more than
all later stages can add; this never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuescope.llm.decontamination import words
from valuescope.llm.sizing import broadcast_if_small
from valuescope.plans.staging import stage

NO_ID = -(1 << 63)  # stands for a null document id
STAGES = 4  # terms in up to a thousandth, a hundredth and a tenth of the documents, and all others
BUNDLE_QUERIES = 256
SLICE_DOCS = 1 << 12
BUNDLES = ("bundle long, slice long, query long, terms array<long>, limits array<long>, owners array<long>, "
           "rows array<long>, docs array<long>, scores array<long>")


def _postings(docs: DataFrame, terms: DataFrame) -> tuple[DataFrame, int]:
    """row, doc_id, term and what the term adds to the row's score for each unit of its weight; and the documents' number."""
    n_words = F.size(words(F.col("text"))).cast("long")
    n_docs, length = docs.select(n_words.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0))).first()
    each = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       words(F.col("text")).alias("words")) \
        .select("row", "doc_id", F.size("words").cast("long").alias("n"), F.explode("words").alias("word"))
    counted = each.join(broadcast_if_small(terms), "word").groupBy("row", "doc_id", "n", "term").agg(F.count("*").alias("tf"))
    part = F.expr(f"(1000000000 * tf) div (1000 * tf + 20 * (50 + (50 * n * {n_docs}L) div {length or 1}L))")
    return stage(docs.sparkSession, counted.select("row", "doc_id", "term", part.alias("part")), "postings"), n_docs


def _visit(owner: int, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Add what an owner's terms contribute to the accumulators of one bundle in one slice."""
    def add(bundle: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        postings = postings.sort_values("term", kind="stable")
        term, added = postings["term"].to_numpy(), postings["added"].to_numpy()
        rows = np.concatenate([postings["row"].to_numpy(), *bundle["rows"]])
        rows, first, place = np.unique(rows, return_index=True, return_inverse=True)
        docs = np.concatenate([postings["doc_id"].to_numpy(), *bundle["docs"]])[first]
        kept, at = [], len(postings)
        for terms, limits, owners, scores in zip(bundle["terms"], bundle["limits"], bundle["owners"], bundle["scores"]):
            total = np.zeros(len(rows), np.int64)
            total[place[at:at + len(scores)]] = scores
            at += len(scores)
            for t in terms[owners == owner]:
                own = slice(*np.searchsorted(term, [t, t + 1]))
                total[place[own]] += added[own]
            found = np.flatnonzero(total)
            if len(found) > k:
                kth = np.partition(total[found], -k)[-k]
                found = found[total[found] + limits[owners > owner].sum() >= kth]
            kept.append((rows[found], docs[found], total[found]))
        return bundle.assign(**{name: list(column) for name, column in zip(("rows", "docs", "scores"), zip(*kept))})

    return add


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of each query, from doc_id and text, and item_id and text.

    Terms are runs of ASCII letters and digits and all non-ASCII characters,
    A-Z lower-cased.  A document's score sums, over the query's distinct terms,
    a weight that falls with the number of documents having the term, times a
    part that grows with its frequency in the document and falls with the
    document's length.  All sums are of whole numbers, so reruns agree.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0; equal
    scores go by doc_id, a null one first.  Null and wordless texts have no
    terms, so they find nothing and aren't found.  Repeated documents and
    queries are ranked and answered one by one.  Ids of documents are whole
    numbers.  Empty tables give an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = stage(spark, queries.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "queries")
    query_words = asked.select("query", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    terms = stage(spark, query_words.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term")),
                  "query-terms")
    postings, n_docs = _postings(docs, terms)
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    share = F.col("df") / F.lit(float(max(1, n_docs)))
    owner = sum(((share > 10.0 ** -i).cast("long") for i in range(1, STAGES)), F.lit(0).cast("long"))
    weights = stage(spark, postings.groupBy("term").agg(F.count("*").alias("df"), F.max("part").alias("most")).select(
        "term", weight.alias("weight"), (weight * F.col("most")).alias("limit"), owner.alias("owner")), "term-weights")

    slices = -(-n_docs // SLICE_DOCS) or 1
    n_bundles = -(-asked.count() // BUNDLE_QUERIES) or 1
    wanted = query_words.join(terms, "word").join(weights, "term") \
        .withColumn("bundle", F.pmod(F.xxhash64("query"), F.lit(n_bundles)))
    wanted = stage(spark, wanted.select("bundle", "query", "term", "weight", "limit", "owner"), "weighted-queries")
    nothing = F.array().cast("array<long>")
    bundles = wanted.groupBy("bundle", "query").agg(F.collect_list(F.struct("term", "limit", "owner")).alias("t")).select(
        "bundle", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"), "query",
        F.col("t.term").alias("terms"), F.col("t.limit").alias("limits"), F.col("t.owner").alias("owners"),
        nothing.alias("rows"), nothing.alias("docs"), nothing.alias("scores"))
    for own in range(STAGES):
        visited = stage(spark, wanted.where(F.col("owner") == own).select("bundle", "term", "weight").distinct(), "owned-terms")
        contributions = postings.join(broadcast_if_small(visited), "term").select(
            "bundle", F.pmod(F.xxhash64("row"), F.lit(slices)).alias("slice"), "row", "doc_id", "term",
            (F.col("weight") * F.col("part")).alias("added"))
        bundles = bundles.groupBy("bundle", "slice").cogroup(contributions.groupBy("bundle", "slice")) \
            .applyInPandas(_visit(own, k), BUNDLES)

    found = bundles.select("query", F.inline(F.arrays_zip("docs", "scores")))
    best = Window.partitionBy("query").orderBy(F.desc("scores"), "docs")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(broadcast_if_small(asked.select("query", "item_id")), "query") \
        .select("item_id", "rank", F.nullif("docs", F.lit(NO_ID)).alias("doc_id"), F.col("scores").alias("score"))
