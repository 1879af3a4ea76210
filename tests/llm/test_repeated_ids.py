"""Rows that share a document id, or have none, are judged one by one."""

from collections import Counter

from valuescope.llm import mixing, near_duplicates

SCHEMA = "doc_id long, text string, source string"
TEXTS = ["red apples grow on old trees near the river", "many ships left port before dawn on monday",
         "a quiet engineer repaired seven broken clocks", "snow covers every mountain village in january"]


def test_one_row_of_each_group_stays(spark):
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (2, TEXTS[0]), (2, TEXTS[1]), (None, TEXTS[1]), (None, TEXTS[2]), (None, TEXTS[2])]
    docs = spark.createDataFrame([(*row, "a") for row in rows], SCHEMA)
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, TEXTS[0]), (2, TEXTS[1]), (None, TEXTS[2])])


def test_mixing_repeats_each_row_by_itself(spark):
    docs = spark.createDataFrame([(i, text, "a") for i in (1, 1, None) for text in TEXTS], SCHEMA)
    mixed = mixing.repeat_documents(docs).collect()
    sizes = sum(len(r.text.split()) for r in mixed)
    assert abs(sizes - 1.5 * 3 * sum(len(t.split()) for t in TEXTS)) <= 8
    assert any(r.doc_id is None for r in mixed) and max(Counter((r.doc_id, r.text) for r in mixed).values()) <= 4
