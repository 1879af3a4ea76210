"""Recognise licences by looking up the digest of a text's canonical form.

The canonical form has no upper case, punctuation, numbers of list items or
copyright statements, one spelling for words that have several, and single
blanks.  Two texts with the
same canonical form are the same licence, so its digest is looked up in a table
of known licences' digests: for whole documents, and for single lines, which
may be a notice that stands for a licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuescope.llm.license_texts import NOTICES, TEXTS, long_texts
from valuescope.llm.sizing import broadcast_if_small
from valuescope.plans.staging import stage

# Words that follow "copyright" in the wording of licences; after any other word or a year the line states who holds it.
WORDING = ("also|and|are|disclaimer|doctrines|holders?|if|including|interest|law|licen[cs]e|line|more|notices?|on|or|owner"
           "|ownership|patent|permission|resulting|statement|those|treaty|the(?= software| library| program|$)")
# First words of the line after a copyright statement if the statement doesn't go on there.
NEXT_PART = ("permission|redistribution|licen[cs]ed?|released|distributed|this|everyone|all|mit|isc|bsd|apache|the (?:mit|isc"
             "|software)|copyright|verbatim|provided")
COPYRIGHT_STATEMENT = (
    r"(?m)^[^\p{L}\n]*(?:copyright\b(?:[^\p{L}\p{N}\n]*(?:[0-9]{4}|\(c\)|©)|[^\p{L}\n]+(?!(?:" + WORDING + r")\b)\p{L})"
    r"|\(c\)[^\p{L}\p{N}\n]*(?:[0-9]{4}|copyright\b)|©).*$"
    r"(?:\n(?![^\p{L}\n]*(?:" + NEXT_PART + r")\b)[^\n]*\p{L}[^\n]*){0,2}"
    r"|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$")
# The number of a list item, which others write as a bullet: at the start of a paragraph or after the end of a phrase.
ITEM_NUMBER = r"(^|\n[^\S\n]*\n|[.;:])(\s*)\(?[0-9]{1,2}[.)](?=\s)"
# Spellings that mean the same in a licence, each pattern with what it becomes.
SPELLINGS = (
    (r"\blicence", "license"),
    (r"\bsub[ -]license", "sublicense"),
    (r"\bnon[ -]infringement", "noninfringement"),
    (r"\b(acknowledg|judg)ement", "$1ment"),
    (r"\b(organi|authori|recogni|utili)s(?=e|ing|ation)", "$1z"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\bhttps\b", "http"),
)


def canonical(text: Column) -> Column:
    """The canonical form of each line of a text, lines still apart; lines may be empty."""
    text = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    text = F.regexp_replace(text, COPYRIGHT_STATEMENT, "")
    text = F.regexp_replace(text, ITEM_NUMBER, "$1$2")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, one in SPELLINGS:
        text = F.regexp_replace(text, spelling, one)
    return F.regexp_replace(text, r"(?m)^ | $", "")


def _whole(lines: Column) -> Column:
    """The lines as one; spellings of two words may have stood on two lines."""
    text = F.trim(F.regexp_replace(lines, r"\s+", " "))
    for spelling, one in SPELLINGS:
        if " " in spelling:
            text = F.regexp_replace(text, spelling, one)
    return text


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """digest and license_id of the known texts, by default all of this package."""
    known = spark.createDataFrame(texts or TEXTS + NOTICES + long_texts(), "license_id string, text string")
    return known.select(F.sha2(_whole(canonical(F.col("text"))), 256).alias("digest"), "license_id") \
        .groupBy("digest").agg(F.min("license_id").alias("license_id"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The licences each document is, or names.

    ``known`` has digest and license_id, a digest once.  Returns doc_id, digest
    (of the whole canonical text), license_id (the licence that the whole text
    is, else null) and notices (the licences whose notice is a line of the
    text, sorted).

    A null or wordless text has a null digest and no licences.  Rows that
    repeat a document id are judged by their own texts.  An empty table gives
    an empty result.  Other columns are ignored.
    """
    known = broadcast_if_small(stage(docs.sparkSession, known, "known-licenses"))
    lines = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", canonical(F.col("text")).alias("lines"))
    whole = F.nullif(_whole(F.col("lines")), F.lit(""))
    texts = F.array_distinct(F.array_remove(F.split("lines", "\n"), ""))
    digests = lines.select("row", "doc_id", F.sha2(whole, 256).alias("whole"), F.transform(
        texts, lambda t: F.sha2(t, 256)).alias("digests"))
    # The whole text's digest keeps a row for documents without any line.
    each = digests.select("row", "doc_id", "whole", F.explode(F.array_append(
        F.coalesce("digests", F.array().cast("array<string>")), F.col("whole"))).alias("digest"))
    named = each.join(known, "digest", "left")
    is_whole = F.col("digest") == F.col("whole")
    return named.where(F.col("license_id").isNotNull() | F.col("whole").isNull() | is_whole) \
        .groupBy("row", "doc_id", F.col("whole").alias("_whole")).agg(
            F.max(F.when(is_whole, F.col("license_id"))).alias("license_id"),
            F.array_sort(F.collect_set(F.when(~is_whole, F.col("license_id")))).alias("notices")) \
        .select("doc_id", F.col("_whole").alias("digest"), "license_id", "notices")
