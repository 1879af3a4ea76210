"""Runs and Lyndon words against their definitions."""

import random

import numpy as np

from valuescope.llm.periodic_runs import find_runs, longest_lyndon_words, periodic_runs, run_report


def lyndon_words(s):
    """The longest stretch from each position that is smaller than all its own endings."""
    return [max(j - i for j in range(i + 1, len(s) + 1) if all(s[i:j] < s[k:j] for k in range(i + 1, j)))
            for i in range(len(s))]


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_words():
    draw = random.Random(1)
    for _ in range(1000):
        s = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(16))]
        assert longest_lyndon_words(s) == lyndon_words(s)


def repetitive_words(draw):
    words = []
    while len(words) < draw.randrange(70):
        words += [draw.choice("abc") for _ in range(draw.randrange(1, 5))] * draw.randrange(1, 7) + [draw.choice("abcxyz")]
    return words


def test_runs_of_several_texts():
    draw = random.Random(2)
    for _ in range(1000):
        texts = [repetitive_words(draw) for _ in range(draw.randrange(1, 5))]
        first = np.cumsum([0] + [len(t) for t in texts])
        found = find_runs([w for t in texts for w in t], np.repeat(np.arange(len(texts)), np.diff(first)))
        assert list(zip(*(column.tolist() for column in found))) == \
            [(start + at, length, period) for t, at in zip(texts, first) for start, length, period in plain_runs(t)]


def test_each_document_is_collapsed(spark):
    texts = [None, "", " \n", "a " * 9, "x a b a b a b a b a y", "a b c", "a b " * 20_000 + "c", "é\u00a0é é\u00a0é " * 4]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)] + [(3, texts[3], "r"), (None, "q", "r")],
                                 "doc_id long, text string, runs string")
    got = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs(docs).collect()}
    assert got == {(0, 0, (), ""), (1, 0, (), ""), (2, 0, (), ""), (3, 9, ((0, 9, 1),), "a"), (4, 11, ((1, 9, 2),), "x a b y"),
                   (5, 3, (), "a b c"), (6, 40_001, ((0, 40_000, 2),), "a b c"), (7, 8, ((0, 8, 1),), "é\u00a0é"),
                   (None, 1, (), "q")}
    report = run_report(docs).where("doc_id in (3, 4, 5)").select("n_runs", "start", "length", "period", "exponent_milli")
    assert sorted(map(str, map(tuple, report.collect()))) == [
        "(0, None, None, None, None)", "(1, 0, 9, 1, 9000)", "(1, 0, 9, 1, 9000)", "(1, 1, 9, 2, 4500)"]
    assert periodic_runs(docs.limit(0)).collect() == []
