"""Documents are scored by counts that they are no part of."""

import random
from statistics import mean

from pyspark.sql import functions as F

from valuescope.llm import lm_scoring


def test_being_a_target_does_not_change_a_score(spark, monkeypatch):
    draw = random.Random(3)
    kinds = [[f"w{i}" for i in range(300)], [f"w{i}" for i in range(200, 500)]]
    texts = [" ".join(draw.choices(kinds[i % 2], k=60)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    # The even documents read like the target, but only half of them are in it.
    labelled = docs.withColumn("is_target", F.col("doc_id") % 4 == 0)

    def scores():
        models = lm_scoring.fit(labelled, lm_scoring.FOLDS)
        return {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(docs, models).collect()}

    got = scores()
    inside, outside, others = (mean(got[i] for i in range(first, 400, step)) for first, step in ((0, 4), (2, 4), (1, 2)))
    assert abs(inside - outside) < 0.1 * (others - outside)
    monkeypatch.setattr(lm_scoring, "FREQUENT", 20)  # the same sums, nearly all by the join
    assert scores() == got


def test_a_text_longer_than_a_slice(spark):
    docs = spark.createDataFrame([(i, "a b " * 400_000) for i in range(3)], "doc_id long, text string")
    models = lm_scoring.fit(docs.withColumn("is_target", F.lit(True)))
    rows = lm_scoring.cross_entropy_difference(docs, models).collect()
    assert [(r.n_tokens, r.score) for r in rows] == [(800_001, 0.0)] * 3
