"""Ranked search against scores worked out document by document."""

import math
import random
import re
from collections import Counter

from valuescope.llm import ranked_search

TERM = re.compile("[0-9a-z\u0080-\U0010ffff]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k):
    counted = [(doc, Counter(terms(text))) for doc, text in docs if terms(text)]
    n_docs, length = len(counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        scored = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) *
                        (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, doc is not None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, *_, doc) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_ranks_equal_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SLICE_DOCS", 60)  # several slices and bundles from few rows
    monkeypatch.setattr(ranked_search, "BUNDLE_QUERIES", 5)
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "Ünï", "X9"]

    def text(most):
        return " ".join(vocabulary[min(int(draw.expovariate(0.08)), 62)] for _ in range(draw.randrange(most)))

    docs = [(i, text(40)) for i in range(300)] + [(7, "w1 w2"), (7, "w1 w2"), (None, "w3-W3 w40"), (900, None), (901, " .,"), (902, "w5 " * 5000)]
    queries = [(i, text(12)) for i in range(12)] + [(None, "w1"), (50, None), (51, "unseen"), (3, "w2 w2")]
    docs_df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int")
    queries_df = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, rank int")
    for k in (1, 7, 500):
        got = Counter(map(tuple, ranked_search.rank_documents(docs_df, queries_df, k).collect()))
        assert got == Counter(expected(docs, queries, k))
    assert ranked_search.rank_documents(docs_df.limit(0), queries_df).collect() == []
    assert ranked_search.rank_documents(docs_df, queries_df.limit(0)).collect() == []
