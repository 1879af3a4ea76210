"""The stages that filter and repeat documents keep their columns, whatever the names."""

import random

import pytest
from pyspark.sql import functions as F

from valuescope.llm import decontamination, language_id, mixing, near_duplicates

WORDS = "the of and to in is that it was for on with as his they be at one have this from or had by".split()
CLASHING = ["score", "copies", "lang_pred", "rejected", "_row", "_id", "row", "doc", "_doc", "_text", "_guess", "_order", "size"]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choices(WORDS, k=30)), "en", "a", *[f"{name} {i}" for name in CLASHING]) for i in range(60)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       + ", ".join(f"`{name}` string" for name in CLASHING))


def test_columns_come_through_every_stage(spark, docs):
    benchmark = spark.createDataFrame([(1, " ".join("xyz" for _ in range(20)))], "item_id long, text string")
    stages = (lambda d: language_id.drop_unknown(d, language_id.fit(d)), near_duplicates.drop_near_duplicates,
              lambda d: decontamination.drop_contaminated(d, benchmark), mixing.repeat_documents)
    before = {r.doc_id: r for r in docs.collect()}
    for step in stages:
        kept = step(docs)
        assert kept.schema.names == docs.schema.names
        rows = kept.collect()
        assert len(rows) >= 40 and all(r == before[r.doc_id] for r in rows)


@pytest.mark.parametrize("doc_id", ["cast(null as long)", "id % 7", "id"])
def test_sources_meet_their_targets_whatever_the_ids(spark, doc_id):
    text = F.array_join(F.transform(F.sequence(F.lit(0), F.col("id") % 50), lambda i: F.lit("w")), " ")
    source = F.when(F.col("id") % 10 < 6, "a").when(F.col("id") % 10 < 9, "b").otherwise("c")
    docs = spark.range(6000).select(F.expr(doc_id).alias("doc_id"), text.alias("text"), source.alias("source"))
    got = mixing.mix_sources(docs).groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert all(abs(r.taken - r.target) < 0.01 * r.target for r in got)
