"""Identify the language of a text by the nearest centroid of character n-grams.

A text becomes a normalised TF-IDF vector of its character 1- to 3-grams, in
``FEATURES`` hashed dimensions.  Each language has several centroids, found by
clustering, so that differing kinds of text in one language don't blur into
one average.  A text gets the language of the centroid with the highest
cosine, and is rejected if even that centroid is too far away: if the cosine
is under ``LEAST_SHARE`` of what is usual for labelled texts of that language
with about as many different n-grams.

Document frequencies come from all labelled texts; the centroids are clustered
on at most ``FIT_DOCS`` different labelled texts a language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuescope.llm.sizing import broadcast_if_small
from valuescope.plans.staging import stage

FEATURES = 1 << 14
FIT_DOCS = 500
CENTROIDS = 3
LEAST_SHARE = 0.5
SIZES = FEATURES.bit_length() + 1
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Inverse document frequencies, and unit centroids with the language and the usual cosines by text size of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual: np.ndarray


def _grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a text and how often each occurs; none for a text without a letter."""
    letters = "".join(c if c.isalpha() else " " for c in (text or "").lower())
    joined = " ".join(letters.split())
    if not joined:
        return np.empty(0, np.int64), np.empty(0)
    c = np.frombuffer(f" {joined} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    pairs = c[:-1] * np.uint64(0x9E3779B1) + c[1:]
    triples = pairs[:-1] * np.uint64(0x85EBCA6B) + c[2:]
    codes = np.concatenate([c[1:-1], pairs, triples]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)
    counts = np.bincount(codes.astype(np.int64), minlength=FEATURES)
    at = np.flatnonzero(counts)
    return at, counts[at]


def _vector(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, counts = _grams(text)
    weights = (1 + np.log(counts)) * idf[at] if len(at) else counts
    return at, weights / (np.linalg.norm(weights) or 1)


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, docs = np.zeros(FEATURES + 1, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            at, _ = _grams(text)
            seen[at] += 1
            docs += len(at) > 0
    seen[FEATURES] = docs
    yield pd.DataFrame({"feature": np.arange(FEATURES + 1), "docs": seen})


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from far-apart starting points; unit centroids."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c
                         for i, c in enumerate(centroids)])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _usual_cosines(sample: DataFrame, idf: np.ndarray, halves: dict[tuple[str, int], np.ndarray]) -> dict[str, np.ndarray]:
    """The median cosine of each language's texts, and of their beginnings, by the bits of their number of n-grams.

    ``halves`` has centroids learned without the texts of each half, so that no text is compared with itself.
    Sizes that no text has get the value of the next smaller one, and 0 below the smallest.
    """
    shared = sample.sparkSession.sparkContext.broadcast((idf, halves))

    def cosines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        idf, halves = shared.value
        for batch in batches:
            rows = []
            for lang, half, text in zip(batch["lang"], batch["half"], batch["text"]):
                for length in [1 << i for i in range(4, len(text).bit_length())] + [len(text)]:
                    at, weights = _vector(text[:length], idf)
                    if len(at) and (lang, half) in halves:
                        rows.append((lang, len(at).bit_length(), float((halves[lang, half][:, at] @ weights).max())))
            yield pd.DataFrame(rows, columns=["lang", "size", "cosine"])

    found = sample.mapInPandas(cosines, "lang string, size int, cosine double").groupBy("lang", "size") \
        .agg(F.median("cosine").alias("cosine")).orderBy("lang", "size").toPandas()
    usual = {}
    for lang, size, cosine in zip(found["lang"], found["size"], found["cosine"]):
        usual.setdefault(lang, np.zeros(SIZES))[size:] = cosine
    return usual


def _sample(usable: DataFrame, most: int) -> DataFrame:
    """At most ``most`` different texts of each language, with lang, text and chance, the hash that chose them.

    The lowest hashes are chosen.  Counts by the hashes' first bits tell up to
    which of them a language needs to be sorted, so no task sorts all of its texts.
    """
    spark = usable.sparkSession
    chances = stage(spark, usable.select("lang", F.xxhash64("text").alias("chance")).distinct(), "labelled-texts")
    first_bits = F.shiftright("chance", 48)
    counts = chances.groupBy("lang", first_bits.alias("bits")).agg(F.count("*").alias("texts"))
    lower = Window.partitionBy("lang").orderBy("bits").rowsBetween(Window.unboundedPreceding, -1)
    needed = counts.withColumn("before", F.coalesce(F.sum("texts").over(lower), F.lit(0))).where(F.col("before") < most) \
        .groupBy("lang").agg(F.max("bits").alias("last"))
    by_chance = Window.partitionBy("lang").orderBy("chance")
    needed = broadcast_if_small(stage(spark, needed, "sampled-hashes"))
    chosen = chances.join(needed, "lang").where(first_bits <= F.col("last")) \
        .withColumn("n", F.row_number().over(by_chance)).where(F.col("n") <= most).select("lang", "chance")
    chosen = broadcast_if_small(stage(spark, chosen, "labelled-sample"))
    return usable.select("lang", "text", F.xxhash64("text").alias("chance")).join(chosen, ["lang", "chance"], "left_semi") \
        .groupBy("lang", "chance").agg(F.first("text").alias("text"))


def fit(labelled: DataFrame, fit_docs: int = FIT_DOCS, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from the text and lang of ``labelled``; rows without a lang or a letter teach nothing."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = usable.select("text").mapInPandas(_document_frequencies, "feature int, docs long") \
        .groupBy("feature").agg(F.sum("docs").alias("docs")).toPandas()
    seen = np.zeros(FEATURES + 1)
    seen[counts["feature"]] = counts["docs"]
    idf = (np.log((1 + seen[FEATURES]) / (1 + seen[:FEATURES])) + 1).astype(np.float32)

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _vector(t, idf)[0].tolist())

    @F.pandas_udf("array<float>")
    def weights(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _vector(t, idf)[1].tolist())

    texts = _sample(usable, fit_docs).select("lang", "text", F.pmod("chance", F.lit(2)).cast("int").alias("half"))
    sample = texts.select("lang", "half", features("text").alias("at"), weights("text").alias("weight")) \
        .orderBy("lang", "at").toPandas()
    found, languages, halves = [np.empty((0, FEATURES), np.float32)], [], {}
    for lang, rows in sample[sample["at"].map(len) > 0].groupby("lang"):
        vectors = np.zeros((len(rows), FEATURES), np.float32)
        for row, at, weight in zip(vectors, rows["at"], rows["weight"]):
            row[at] = weight
        found.append(_cluster(vectors, centroids))
        languages += [lang] * len(found[-1])
        for half in (0, 1):
            others = vectors[(rows["half"] != half).to_numpy()]
            if len(others):
                halves[lang, half] = _cluster(others, centroids)
    usual = _usual_cosines(texts, idf, halves)
    return LanguageModel(idf, np.concatenate(found), languages,
                         np.array([usual.get(lang, np.zeros(SIZES)) for lang in languages]).reshape(-1, SIZES))


def identify(docs: DataFrame, model: LanguageModel, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` with lang_pred, score (cosine to the nearest centroid, 0 to 1) and rejected.

    A text that is null or has no letter gets ``und``, score 0 and is rejected,
    as is every text when the model has learned no language.  A text whose
    cosine to the nearest centroid is under ``least_share`` of the usual one for
    its size is rejected too, but keeps the nearest language as its guess.  Ties go to the language
    that sorts first.  Columns of these three names are replaced; all other
    columns stay and have no influence.
    """
    guess = docs.withColumn("_guess", _nearest(docs.sparkSession, model, least_share)(F.col("text")))
    return guess.withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")}) \
        .withColumn("rejected", ~F.col("_guess.near")).drop("_guess")


def drop_unknown(docs: DataFrame, model: LanguageModel, least_share: float = LEAST_SHARE) -> DataFrame:
    """The rows of ``docs`` that ``identify`` doesn't reject, with their own columns."""
    return docs.where(_nearest(docs.sparkSession, model, least_share)(F.col("text"))["near"])


def _nearest(spark: SparkSession, model: LanguageModel, least_share: float) -> Callable[[Column], Column]:
    """The language of the nearest centroid, its cosine, and whether it is near enough."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("lang string, score double, near boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        (idf, centroids, languages, usual), rows = shared.value, []
        for text in texts:
            at, weights = _vector(text, idf)
            if not len(at) or not languages:
                rows.append((UNKNOWN, 0.0, False))
                continue
            cosines = centroids[:, at] @ weights
            best = int(cosines.argmax())
            near = bool(cosines[best] >= least_share * usual[best, len(at).bit_length()])
            rows.append((languages[best], float(min(1.0, max(0.0, cosines[best]))), near))
        return pd.DataFrame(rows, columns=["lang", "score", "near"])

    return nearest


def held_out() -> Column:
    """One document in five, by its id, is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
