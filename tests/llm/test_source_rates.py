"""A source that is cut keeps its long documents as often as its short ones."""

from valuescope.llm import mixing


def test_long_documents_are_taken_like_short_ones(spark):
    sizes = {"a": [10] * 50, "b": [10, 100, 1000] * 200}
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate((s, n) for s in sizes for n in sizes[s])]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 1), share=0.5)
    cut = [r for r in mix.collect() if r.source == "b"]
    assert max(r.rate for r in cut) - min(r.rate for r in cut) < 1e-9 and cut[0].rate < 0.6
    for size in (10, 100, 1000):
        own = [r.copies for r in cut if r["size"] == size]
        assert abs(sum(own) / len(own) - cut[0].rate) < 0.15
