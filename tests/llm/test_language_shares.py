"""Source mixing keeps the languages' shares where the sources' targets allow it."""

import numpy as np
import pytest

from valuescope.llm import mixing

SCHEMA = "source string, target double, words array<double>"


def _solved_one_by_one(words, target, most):
    """The same dual, one unknown at a time by bisection until nothing moves."""
    wanted = words.sum(axis=0) / words.sum() * target.sum()
    level, tilt = np.zeros(len(words)), np.zeros(words.shape[1])

    def root(error):
        low, high = -40.0, 40.0
        for _ in range(80):
            middle = (low + high) / 2
            low, high = (middle, high) if error(middle) < 0 else (low, middle)
        return (low + high) / 2

    for _ in range(300):
        for s in range(len(words)):
            level[s] = root(lambda x: words[s] @ np.minimum(most, np.exp(x + tilt)) - target[s])
        for k in range(len(tilt)):
            tilt[k] = root(lambda x: words[:, k] @ np.minimum(most, np.exp(level + x)) - wanted[k]
                           + mixing.SLACK * wanted[k] * x)
    return tilt, np.minimum(most, np.exp(level[:, None] + tilt))


@pytest.mark.parametrize("target", [[300.0, 900.0, 500.0], [1150.0, 250.0, 40.0]])
def test_tilts_match_a_brute_force_solution(spark, target):
    words = np.array([[500.0, 80.0, 20.0], [100.0, 300.0, 200.0], [0.0, 10.0, 390.0]])
    sources = spark.createDataFrame([(str(i), t, w) for i, (t, w) in enumerate(zip(target, words.tolist()))], SCHEMA)
    tilt = mixing.language_tilts(sources, 2.0)
    expected, rates = _solved_one_by_one(words, np.array(target), 2.0)
    assert np.allclose(tilt, expected, atol=1e-5) and np.ptp(tilt) > 0.05
    found = mixing.source_rates(words, np.array(target), tilt, 2.0)[1]
    assert np.allclose((found * words).sum(axis=1), target) and np.allclose(found[words > 0], rates[words > 0], atol=1e-4)


def test_languages_keep_their_share(spark):
    # a is mostly English and shall grow, b is mostly German and shall shrink; "xx" is rare and one language is unknown.
    counts = {("a", "en"): 700, ("a", "de"): 300, ("b", "en"): 300, ("b", "de"): 690, ("b", "xx"): 5, ("b", None): 5}
    rows = [(i, "w " * (5 + i % 20), s, lang) for i, (s, lang) in enumerate(k for k, n in counts.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    mix = mixing.mix_sources(docs, weights=(3, 2), share=1.0).collect()
    lang = {r[0]: r[3] for r in rows}
    size, taken = sum(r["size"] for r in mix), sum(r.taken for r in mix)
    for s in "ab":
        own = [r for r in mix if r.source == s]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
    before = sum(r["size"] for r in mix if lang[r.doc_id] == "de") / size
    after = sum(r.taken for r in mix if lang[r.doc_id] == "de") / taken
    by_source_only = sum(r["size"] * r.target / r.source_size for r in mix if lang[r.doc_id] == "de") / taken
    assert abs(after - before) < 0.5 * abs(by_source_only - before)
