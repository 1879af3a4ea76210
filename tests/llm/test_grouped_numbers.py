"""Numbers written in groups are found by their context as a whole."""

from valuescope.llm import personal_data


def test_grouped_numbers_are_marked_whole(spark):
    # All numbers are made up for the test.
    seeds = [f"please call me at +1 234 567 89{i} today" for i in range(10, 24)]
    numbers = ["234 567 8901", "(234) 567-8901", "0234 56 78 90"]
    texts = seeds + [f"please call me at {number}, thanks" for number in numbers]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()}
    assert [found[len(seeds) + i] for i in range(3)] == [f"phone:18:{18 + len(number)}" for number in numbers]


def test_time_is_in_proportion_to_the_matches(spark):
    # Made-up addresses in one text; comparing or copying all of them at each would take hours.
    n = 200_000
    text = " ".join(f"u{i}@host.example" for i in range(n))
    found = personal_data.personal_data(spark.createDataFrame([(1, text), (1, None)], "doc_id long, text string"))
    assert sorted(r.n_email for r in found.collect()) == [0, n]
