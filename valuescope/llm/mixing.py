"""Mix sources to target weights: how many copies of each document to train on.

Entropy balancing.  Among all document rates whose token total meets each
source's target, take those closest in relative entropy to "every word once",
with no rate above ``MOST``.  Sources differ in their languages, so new source
weights alone would shift the languages too; a soft constraint therefore draws
each language towards its share of the words before mixing.

Each document weighs as many words as it has.  The solution is then ``rate =
min(MOST, level(source) * exp(tilt(language)))``: it depends on source and
language together, and long and short documents have the same rate.  The
convex dual is solved by Newton steps over the languages' tilts.  For given
tilts, every source's level follows from its own words, so Spark works out the
sources side by side and adds up their gradients and curvatures.  Rates are
then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescope.llm.sizing import broadcast_if_small, numbered_documents
from valuescope.plans.staging import stage

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
LEAST_SHARE = 0.01  # of all words: a rarer language counts among the others, so there are at most 100 tilts and one more
SLACK = 0.1  # how far a language's words may miss their share for a tilt of 1
TOLERANCE = 1e-9
MAX_STEPS = 60
TILT_DECIMALS = 9
FITTED_DOCS = 512
WORD = r"[^\x20\x09-\x0D]+"


def _join_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Join one row per source on ``source``, null matching null."""
    other = broadcast_if_small(per_source.withColumnRenamed("source", "_source"))
    return rows.join(other, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The token target of each source, from source and source_size.

    Sources in code-point order (null last) weigh ``weights``, repeating, and
    divide ``share`` times all tokens by weight.  A source stops at ``most``
    times its size and the others divide what it leaves.  The table has one
    row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.withColumn("weight", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1)))
    limit = F.col("source_size") * float(most)
    budget = (sizes.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        at_limit = limit <= F.col("weight") * level
        taken, left, n = ranked.agg(F.coalesce(F.sum(F.when(at_limit, limit)), F.lit(0.0)),
                                    F.sum(F.when(~at_limit, F.col("weight"))), F.count_if(at_limit)).first()
        if n == full or not left:
            break
        level, full = (budget - taken) / left, n
    return ranked.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def _common_languages(rows: DataFrame) -> list[str]:
    """The languages with ``LEAST_SHARE`` of all words or more, by name."""
    words = stage(rows.sparkSession, rows.groupBy("lang").agg(F.sum("size").alias("words")), "language-sizes")
    least = (words.agg(F.sum("words")).first()[0] or 0) * LEAST_SHARE
    common = words.where(F.col("lang").isNotNull() & (F.col("words") > 0) & (F.col("words") >= least))
    return sorted(r.lang for r in common.select("lang").collect())


def _words_by_language(rows: DataFrame, languages: int) -> DataFrame:
    """source and words: an array with the source's words in each language, by the number in ``language``."""
    cells = rows.where("size > 0").groupBy("source", "language").agg(F.sum("size").cast("double").alias("words"))
    found = F.map_from_entries(F.collect_list(F.struct("language", "words")))
    return cells.groupBy("source").agg(found.alias("found")).select("source", F.transform(
        F.sequence(F.lit(0), F.lit(languages)), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0.0))).alias("words"))


def source_rates(words: np.ndarray, target: np.ndarray, tilt: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Each source's level, and its rate per language, that meet its target with the given tilts.

    ``words`` has a row per source and a column per language.  The languages
    with the greatest tilts reach ``most`` first; the level is the one at which
    those still below it supply the rest of the target.
    """
    order = np.argsort(-tilt, kind="stable")
    pull = np.exp(tilt[order])
    full = np.cumsum(words[:, order], axis=1) - words[:, order]  # words of the languages before, all at the highest rate
    below = np.cumsum((words[:, order] * pull)[:, ::-1], axis=1)[:, ::-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        levels = (target[:, None] - most * full) / below
        fits = levels * pull <= most
    level = np.where(fits.any(axis=1), levels[np.arange(len(words)), fits.argmax(axis=1)], np.inf)
    return level, np.minimum(most, level[:, None] * np.exp(tilt))


def _dual_terms(words: np.ndarray, target: np.ndarray, tilt: np.ndarray, most: float) -> np.ndarray:
    """These sources' part of the dual: its value, its gradient and its curvature by language, as one array."""
    level, rate = source_rates(words, target, tilt, most)
    free = np.where(rate < most, words * rate, 0.0)
    # A source without free words takes all it can, whatever the tilts are.
    log_level = np.log(np.where(np.isfinite(level) & (level > 0), level, 1.0))
    above = np.maximum(log_level[:, None] + tilt - np.log(most), 0.0)
    value = np.where(np.isfinite(level), (words * rate * (1 + above)).sum(axis=1) - log_level * target, most * words @ tilt)
    total = np.maximum(free.sum(axis=1), np.finfo(float).tiny)
    curvature = np.diag(free.sum(axis=0)) - free.T @ (free / total[:, None])
    return np.concatenate([[value.sum()], (words * rate).sum(axis=0), curvature.ravel()])


def language_tilts(sources: DataFrame, most: float) -> np.ndarray:
    """Solve the dual: the tilt of each language, from source, target and words by language."""
    def over_sources(terms) -> np.ndarray:
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    yield pd.DataFrame({"terms": [terms(np.stack(rows["words"]), rows["target"].to_numpy())]})

        sums = sources.select("words", "target").mapInPandas(part, "terms array<double>") \
            .select(F.posexplode("terms").alias("at", "term")).groupBy("at").agg(F.sum("term").alias("term"))
        return np.array([r.term for r in sorted(sums.collect())])

    totals = over_sources(lambda words, target: np.append(words.sum(axis=0), target.sum()))
    if not len(totals):
        return np.zeros(1)
    wanted = totals[:-1] / totals[:-1].sum()  # from here on, all sums are shares of the mix
    n, mix = len(wanted), max(totals[-1], 1.0)
    scale = np.where(wanted > 0, wanted, 1.0)

    def dual(tilt: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = over_sources(lambda words, target: _dual_terms(words / mix, target / mix, tilt, most))
        return (sums[0] - wanted @ tilt + SLACK * scale @ tilt ** 2 / 2, sums[1:n + 1] - wanted + SLACK * scale * tilt,
                sums[n + 1:].reshape(n, n) + np.diag(SLACK * scale))

    tilt = np.zeros(n)
    value, gradient, curvature = dual(tilt)
    for _ in range(MAX_STEPS):
        if np.max(np.abs(gradient) / scale) <= TOLERANCE:
            break
        step = np.linalg.solve(curvature, -gradient)
        while True:
            ahead = dual(tilt + step)
            if ahead[0] <= value + 1e-4 * gradient @ step + 1e-12 or np.max(np.abs(step)) < TOLERANCE:
                break
            step = step / 2
        tilt, (value, gradient, curvature) = tilt + step, ahead
    return np.round(tilt, TILT_DECIMALS)  # the last digits depend on the order of the sums


def _rates(sources: DataFrame, tilt: np.ndarray, most: float) -> DataFrame:
    """source and rates: the rate of the source's documents in each language."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                _, rate = source_rates(np.stack(rows["words"]), rows["target"].to_numpy(), tilt, most)
                yield pd.DataFrame({"source": rows["source"], "rates": list(rate)})

    return sources.select("source", "words", "target").mapInPandas(
        part, f"source {sources.schema['source'].dataType.simpleString()}, rates array<double>")


def _fit_copies(rows: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the few documents that absorb a source's rounding error, largest first."""
    rows = rows.sort_values(["size", "_order", "_row"], ascending=[False, True, True])
    owed = rows["_owed"].iloc[0] - (rows["size"] * rows["_rate"]).sum()
    copies = []
    for size, rate, most in zip(rows["size"], rows["_rate"], rows["_most"]):
        n = int(min(most, max(0, round(rate + owed / size))))
        owed += size * (rate - n)
        copies.append(n)
    return pd.DataFrame({"_row": rows["_row"], "copies": copies})


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST,
                seed: int = 42, row_id: str | None = None) -> DataFrame:
    """How many times to take each document so that every source meets its token target.

    Returns doc_id, size (words of the text), source, source_size, target,
    rate, copies (0 to ``most``) and taken (copies times size), and ``row_id`` if
    given: a column with a different whole number in every row.

    Documents may have a column ``lang``; without it, or if all are in one
    language, a source has a single rate.  Null and rare languages count as
    one.  Each rate is rounded up or down by a hash of the document's id and text;
    rows that repeat both also by their place in the table.  Per source,
    ``FITTED_DOCS`` documents are rounded last, one after the other, so that
    they absorb what the others miss of the target.  Results depend only on
    the rows and ``seed``.  A null or wordless text has size 0 and is taken
    once with nothing to take; null sources form a source of their own; an
    empty table gives an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = stage(spark, docs.select("doc_id", "source", lang.alias("lang"), size.alias("size"),
                                    F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order"),
                                    (F.col(row_id) if row_id else F.monotonically_increasing_id()).alias("_row")), "sizes")
    repeated = stage(spark, rows.groupBy(F.col("_order").alias("_repeated")).count().where("count > 1").drop("count"), "repeated-rows")
    if not repeated.isEmpty():
        apart = F.when(F.col("_repeated").isNull(), F.col("_order")).otherwise(F.xxhash64("_order", "_row"))
        rows = rows.join(broadcast_if_small(repeated), F.col("_order") == F.col("_repeated"), "left") \
            .withColumn("_order", apart).drop("_repeated")
    sizes = stage(spark, rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = stage(spark, source_targets(sizes, weights, share, most), "targets")
    languages = _common_languages(rows)
    number = F.array_position(F.array(*[F.lit(name) for name in languages]).cast("array<string>"), F.col("lang"))
    rows = rows.withColumn("language", F.coalesce(number, F.lit(0)).cast("int"))
    sources = stage(spark, _join_source(_words_by_language(rows, len(languages)), targets), "source-words")
    rates = _rates(sources, language_tilts(sources, most), most).withColumnRenamed("source", "_rated")
    plan = targets.join(rates, F.col("source").eqNullSafe(F.col("_rated")), "left").drop("_rated")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(F.get("rates", F.col("language")))
    rated = _join_source(rows, stage(spark, plan, "mix-plan")).withColumn("rate", rate).drop("rates")
    chance = F.pmod(F.xxhash64(F.lit(seed + 1), "_order"), F.lit(1 << 30)) / float(1 << 30)
    rated = rated.withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int"))
                             .cast("int"))

    first = Window.partitionBy("source").orderBy("_order", "_row")
    fitted = stage(spark, rated.where("size > 0").withColumn("_n", F.row_number().over(first))
                   .where(F.col("_n") <= FITTED_DOCS)
                   .select("source", "_row", "_order", "size", F.col("rate").alias("_rate"), "copies", "target"), "fitted")
    taken = F.sum(F.col("size") * F.col("copies"))
    own = stage(spark, fitted.groupBy("source").agg(taken.alias("_own")), "fitted-taken")
    rest = _join_source(rated.groupBy("source").agg(taken.alias("_all")), own)
    owed = stage(spark, rest.select("source", (F.col("_all") - F.col("_own")).alias("_rest")), "rest-taken")
    changed = _join_source(fitted, owed).select(
        "source", "_row", "_order", "size", "_rate", (F.col("target") - F.col("_rest")).alias("_owed"),
        F.lit(most).alias("_most")).groupBy("source").applyInPandas(_fit_copies, "_row long, copies int")
    changed = stage(spark, changed, "fitted-copies").withColumnsRenamed({"_row": "_fitted", "copies": "_copies"})
    copies = F.coalesce(F.col("_copies"), F.col("copies"))
    return rated.join(broadcast_if_small(changed), F.col("_row") == F.col("_fitted"), "left").select(
        "doc_id", "size", "source", "source_size", "target", "rate", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"), *([F.col("_row").alias(row_id)] if row_id else []))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The documents themselves, each row as often as ``mix_sources`` says; those with no copies go."""
    rows = numbered_documents(docs)
    used = [f"doc.{c}" for c in ("doc_id", "source", "text", "lang") if c in docs.columns]
    copies = mix_sources(rows.select("row", *used), row_id="row").where("copies > 0")
    return rows.join(copies.select("row", "copies"), "row") \
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
