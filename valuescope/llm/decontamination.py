"""Find benchmark passages inside training documents and take them, or the documents, out.

Every benchmark item is cut into windows of ``WINDOW`` words (an item with
fewer words is one window).  Their hashes are broadcast, every window of every
document is looked up, and a match counts only if the words themselves agree.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescope.plans.staging import stage

WINDOW = 13
CONTAMINATED_SHARE = 20  # one word in so many
BLOCK_WINDOWS = 200_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits and all non-ASCII characters, A-Z lower-cased."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _windows(all_words: Column, length: int, of=lambda gram: gram) -> Column:
    """``of`` each window of ``length`` words, in order; null if there are fewer words."""
    starts = F.when(F.size(all_words) >= length, F.sequence(F.lit(1), F.size(all_words) - (length - 1)))
    return F.transform(starts, lambda i: of(F.slice(all_words, i, length)))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct window (gram), its hash, length and the ids of the items that have it."""
    cut = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")) \
        .where(F.size("words") > 0)
    grams = F.when(F.size("words") < window, F.array("words")).otherwise(_windows(F.col("words"), window))
    return cut.select("item_id", F.explode(grams).alias("gram")).groupBy("gram").agg(
        F.collect_set("item_id").alias("items")).select(
        F.xxhash64("gram").alias("hash"), F.size("gram").alias("length"), "gram", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with the benchmark.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items, items_sha256, contaminated (at least one word in
    ``CONTAMINATED_SHARE`` is hit) and hits, the [start, length] word spans.

    Null and wordless texts have no words and no hits, null or wordless items
    no windows.  Rows that repeat a document id are judged by their own texts.
    Empty tables give empty or clean results.  Other columns are ignored.

    A benchmark beyond ``BLOCK_WINDOWS`` windows is looked up in blocks of that
    size, so what is broadcast stays bounded.
    """
    known = stage(docs.sparkSession, benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = [r[0] for r in known.select("length").distinct().collect()]
    blocks = -(-known.count() // BLOCK_WINDOWS)
    row = ["doc_id", F.xxhash64("text").alias("text_hash")]
    found = None
    if lengths:
        # A text is read and cut into words once for all window lengths.  The outer forms of explode keep the optimizer
        # from evaluating the hashes a second time in a filter.
        by_length = F.array(*[_windows(F.col("words"), length, F.xxhash64) for length in lengths])
        texts = docs.select(*row, words(F.col("text")).alias("words")) \
            .select("doc_id", "text_hash", "words", F.explode_outer(by_length).alias("hashes"))
        windows = texts.select("doc_id", "text_hash", "words", F.posexplode_outer("hashes").alias("at", "hash"))
        for block in range(blocks):
            part = known.where(F.pmod("hash", F.lit(blocks)) == block).withColumnRenamed("hash", "known")
            # Written as two bounds, since an equality would become a join key, computed for every window.
            gram = F.slice("words", F.col("at") + 1, F.col("length"))
            same = (gram >= F.col("gram")) & (gram <= F.col("gram"))
            hits = windows.join(F.broadcast(part), (F.col("hash") == F.col("known")) & same) \
                .select("doc_id", "text_hash", "at", "length", "known", "items")
            found = hits if found is None else found.unionByName(hits)
    counted = docs.select(*row, F.coalesce(F.regexp_count("text", F.lit(WORD_ANY_CASE)), F.lit(0))
                          .cast("long").alias("n_words"))
    if found is None:
        found = docs.limit(0).select(*row, F.lit(0).alias("at"), F.lit(0).alias("length"), F.lit(0).alias("known"),
                                     F.array(F.lit("")).alias("items"))
    # A window that occurs often in a document brings its items only once.
    by_window = found.groupBy("doc_id", "text_hash", "known").agg(
        F.collect_set(F.struct("at", "length")).alias("spans"), F.first("items").alias("items"))
    by_doc = by_window.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))))
    by_doc = by_doc.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_text"), "hits", "items",
                           F.size(covered).cast("long").alias("n_hit"))
    joined = counted.join(by_doc, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_hash") == F.col("_text")),
                          "left")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * CONTAMINATED_SHARE >= F.col("n_words"))).alias("contaminated"), "hits", "text_hash")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that are not contaminated."""
    bad = contamination(docs, benchmark, window).where("contaminated").select(
        F.col("doc_id").alias("bad_id"), F.col("text_hash").alias("bad_text")).distinct()
    # All columns travel in one, so that none can clash with those of the join.
    return docs.select(F.struct("*").alias("doc")).join(
        bad, F.col("doc.doc_id").eqNullSafe(F.col("bad_id")) & (F.xxhash64("doc.text") == F.col("bad_text")),
        "left_anti").select("doc.*")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id and the words of each document with every benchmark passage cut out, joined by blanks."""
    spans = contamination(docs, benchmark, window).select(F.col("doc_id").alias("_doc"), "text_hash", "hits").distinct()
    own = docs.join(spans, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("text_hash")))
    kept = F.filter(words(F.col("text")), lambda w, i: ~F.coalesce(
        F.exists("hits", lambda s: (s["at"] <= i) & (i < s["at"] + s["length"])), F.lit(False)))
    return own.select("doc_id", F.array_join(kept, " ").alias("text"))
