"""Score documents by cross-entropy difference between a target and a background language model.

Both are word bigram models over one vocabulary: every word of the corpus,
however rare, and one more word for all that never occurred.  They are counted
over all documents, with the background's counts scaled to the target's total,
so that both models are smoothed alike.  A document's score is its loss under
the target model less its loss under the background model, per token: the
lower, the more it reads like the target.

No document should be scored by counts that it is part of, or having been a
target would matter more than its text.  So documents are dealt into folds by
their text, copies together, and each fold is scored by the others' counts.  A
pair of words that only one fold has can't change a score then, and isn't kept.

A text counts as a ring of its words and one boundary, so each word is
predicted once and is once what a prediction starts from.  The loss of a word
``w`` after ``v``, smoothed by the words' own frequencies, is then a sum

    -log P(w | v) = -log P(w) + log(1 + c(v) / PRIOR) - log(1 + c(v w) / (PRIOR P(w)))

of terms that each belong to a single word or pair.  The models are a stored
table of these terms, which grows with the corpus; scoring joins the words and
pairs of each document to it and adds up.  Those of the ``FREQUENT`` most
frequent ones are added where the text is read, and a bitmap of fixed size tells
there which others may be in the table; it leaves out no match at any size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuescope.llm.sizing import broadcast_if_small, least_frequency, text_slices
from valuescope.plans.staging import release, stage

PRIOR = 5.0  # the weight of the words' own frequencies, in observations
FOLDS = 2
FREQUENT = 200_000
BITMAP_BITS = 1 << 26
# Scripts written without blanks (Thai to Khmer, kana, Han); each of their characters is a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+|[^\w\s]+")
BOUNDARY = ""
UNIT = 1e-6  # terms are whole numbers of this many nats, so that sums don't depend on their order
NAMES = ("target", "background")


class LossModels(NamedTuple):
    """gram, n and per fold the terms of both losses; and per fold the loss of an unseen word after an unseen one."""

    terms: DataFrame
    unseen: list[float]


def _fold(folds: int) -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(folds)).cast("int").alias("fold")


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words and of the pairs they end, text after text, and where each text starts (at its boundary).

    A word's code is a hash of 32 bits, and a pair's those of both its words.
    """
    words, starts = [], []
    for text in texts.to_pylist():
        starts.append(len(words))
        words.append(BOUNDARY)
        words += WORD.findall((text or "").lower())
    codes = np.maximum(pd.util.hash_array(np.array(words, dtype=object), categorize=True) >> np.uint64(32), 1)
    before, starts = np.roll(codes, 1), np.array(starts, np.int64)
    before[starts] = codes[np.append(starts[1:], len(words)) - 1]
    return codes.view(np.int64), (before << np.uint64(32) | codes).view(np.int64), starts


def _is_word(gram: Column) -> Column:
    return gram.between(0, (1 << 32) - 1)


def _count(folds: int) -> Callable:
    """How often each gram occurs in each fold, in target texts and in all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, pairs, starts = _grams(batch["text"])
            sizes = np.diff(np.append(starts, len(words)))
            target, fold = (np.tile(np.repeat(batch[name].to_numpy(zero_copy_only=False), sizes), 2)
                            for name in ("is_target", "fold"))
            grams, at = np.unique(np.concatenate([words, pairs]), return_inverse=True)
            counts = [np.bincount(at[(fold == f) & chosen], minlength=len(grams))
                      for f in range(folds) for chosen in (target, True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (grams, *counts)],
                                             ["gram", *[f"{name}_{f}" for f in range(folds) for name in NAMES]])

    return run


def fit(docs: DataFrame, folds: int = 1) -> LossModels:
    """Count both models over ``docs``: text and is_target.  All documents are background, the target's too.

    With more than one fold, there are models for scoring each fold of ``docs``
    by all others; they fit no other documents.
    """
    spark = docs.sparkSession
    columns = [f"{name}_{f}" for f in range(folds) for name in NAMES]
    usable = docs.where("text is not null").select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"), _fold(folds))
    counts = usable.mapInArrow(_count(folds), "gram long, " + ", ".join(f"{c} long" for c in columns)) \
        .groupBy("gram").agg(*[F.sum(c).alias(c) for c in columns])
    n = sum((F.col(f"background_{f}") for f in range(folds)), F.lit(0))
    everywhere = F.least(*[F.col(f"background_{f}") for f in range(folds)], F.lit(1)) > 0 if folds > 1 else F.lit(True)
    # Each fold's columns become the sums of all others'.
    others = [sum((F.col(f"{name}_{g}") for g in range(folds) if g != f or folds == 1), F.lit(0)).alias(f"{name}_{f}")
              for f in range(folds) for name in NAMES]
    counts = stage(spark, counts.where(_is_word(F.col("gram")) | everywhere).select("gram", n.alias("n"), everywhere.alias("shared"), *others),
                   "word-counts")
    words = counts.where(_is_word(F.col("gram")))
    size, *totals = words.agg(F.count("*") + 1, *[F.coalesce(F.sum(c), F.lit(0)) for c in columns]).first()
    total = dict(zip(columns, totals))
    scale = {c: total[c.replace("background", "target")] / (total[c] or 1) for c in columns}

    def term(value: Column, column: str) -> Column:
        return F.round(value / UNIT).cast("int").alias(column)

    def of_word(c: str) -> Column:
        count = F.col(c) * scale[c]
        return term(F.log1p(count / PRIOR) - F.log1p(count * size / PRIOR), c)

    def of_pair(c: str) -> Column:
        chance = (F.col(f"_{c}") * scale[c] + PRIOR / size) / (total[c] * scale[c] + PRIOR)
        return term(-F.log1p(F.col(c) * scale[c] / (PRIOR * chance)), c)

    shared = stage(spark, words.where("shared").withColumnsRenamed({c: f"_{c}" for c in ("gram", "n", *columns)}), "words")
    pairs = counts.where(~_is_word(F.col("gram"))).join(
        broadcast_if_small(shared), F.col("gram").bitwiseAND((1 << 32) - 1) == F.col("_gram"))
    terms = stage(spark, words.where("shared").select("gram", "n", *map(of_word, columns))
                  .union(pairs.select("gram", "n", *map(of_pair, columns))), "loss-terms")
    release(counts)
    release(shared)
    return LossModels(terms, [float(np.log(size * (total[f"target_{f}"] + PRIOR) / PRIOR)) for f in range(folds)])


def _bit(gram: Column | np.ndarray, shifted: Column | np.ndarray) -> Column | np.ndarray:
    """The bit that stands for a gram, from it and its upper half."""
    return (gram.bitwiseXOR(shifted).bitwiseAND(BITMAP_BITS - 1)) if isinstance(gram, Column) else (gram ^ shifted) & (BITMAP_BITS - 1)


def _bitmap(terms: DataFrame) -> np.ndarray:
    """A bit for every gram of the table, several grams sharing one."""
    place = _bit(F.col("gram"), F.shiftrightunsigned("gram", 37)) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((BITMAP_BITS >> 15, 1 << 12), np.uint8)
    for part, held in parts.toLocalIterator():
        bits[part - 1] = np.frombuffer(held, np.uint8)
    return bits.ravel()


def _document_sums(shared: Broadcast) -> Callable:
    """A row with each document's sums over frequent grams, and one for every other gram it has that may have terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, terms, bits = shared.value
        for batch in text_slices(batches):
            words, pairs, starts = _grams(batch["text"])
            ends = np.append(starts[1:], len(words))
            found = [np.unique(np.concatenate([words[a:b], pairs[a:b]]), return_counts=True) for a, b in zip(starts, ends)]
            document = np.repeat(np.arange(len(found)), [len(grams) for grams, _ in found])
            gram, n = (np.concatenate(column) for column in zip(*found))
            fold = batch["fold"].to_numpy()
            at = np.minimum(np.searchsorted(frequent, gram), len(frequent) - 1)
            known = frequent[at] == gram
            values = terms[:, fold[document[known]], at[known]] * n[known]
            sums = [np.bincount(document[known], weights=v, minlength=len(found)).astype(np.int64) for v in values]
            bit = _bit(gram, (gram.view(np.uint64) >> np.uint64(37)).view(np.int64))
            other = ~known & (bits[bit >> 3] >> (bit & 7) & 1 > 0)
            rows = batch["row"].to_numpy()
            # A document's own row counts no gram; its number in place of one deals these rows out evenly.
            nothing = pa.nulls(int(other.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(rows, rows[document[other]])), pa.array(np.append(rows, gram[other])),
                 pa.array(np.append(0 * rows, n[other])), pa.array(np.append(fold, fold[document[other]])),
                 pa.concat_arrays([batch["doc_id"], pa.nulls(len(nothing), batch["doc_id"].type)]),
                 *[pa.concat_arrays([pa.array(column, pa.int64()), nothing]) for column in (ends - starts, *sums)]],
                ["row", "gram", "n", "fold", "doc_id", "n_tokens", *NAMES])

    return run


def cross_entropy_difference(docs: DataFrame, models: LossModels) -> DataFrame:
    """doc_id, n_tokens, target_loss and background_loss (nats a token) and score, their difference.

    Tokens are a text's words and its end.  A null or wordless text has null
    losses and score.  Repeated rows are scored one by one; an empty table gives
    an empty result.  Without any target text both models are uniform and every
    score is 0.  Other columns are ignored.
    """
    folds = range(len(models.unseen))
    top = models.terms.where(F.col("n") >= least_frequency(models.terms, FREQUENT)).orderBy("gram").toPandas()
    values = np.array([[top[f"{name}_{f}"] for f in folds] for name in NAMES], np.int64).reshape(2, len(folds), -1)
    # One entry that no text has keeps the search from an empty table.
    frequent = np.append(top["gram"].to_numpy(np.int64), np.iinfo(np.int64).max)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, np.pad(values, ((0, 0), (0, 0), (0, 1))), _bitmap(models.terms)))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.coalesce(_fold(len(folds)), F.lit(0)).alias("fold"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    grams = rows.mapInArrow(_document_sums(shared), f"row long, gram long, n long, fold int, doc_id {kind}, n_tokens long, "
                                                    "target long, background long")
    terms = models.terms.drop("n").withColumnRenamed("gram", "_gram")

    def total(name: str) -> Column:
        own = F.get(F.array(*[F.col(f"{name}_{f}") for f in folds]), F.col("fold"))
        return F.sum(F.coalesce(name, F.lit(0)) + F.col("n") * F.coalesce(own, F.lit(0))).alias(name)

    sums = grams.join(terms, F.col("gram") == F.col("_gram"), "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.max("fold").alias("fold"), *map(total, NAMES))
    unseen = F.get(F.array(*map(F.lit, models.unseen)), F.col("fold"))
    losses = [F.when(F.col("n_tokens") > 1, unseen + F.col(name) * UNIT / F.col("n_tokens")).alias(f"{name}_loss") for name in NAMES]
    return sums.select("doc_id", "n_tokens", *losses).withColumn("score", F.col("target_loss") - F.col("background_loss"))
