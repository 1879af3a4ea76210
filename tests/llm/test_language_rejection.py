"""Texts in a language that was not learned are rejected even if they share the script."""

import random

from valuescope.llm import language_id

ENGLISH = """the of and to in is that it was for on with as his they be at one have this from or had by hot word but what
some we can out other were all there when up use your how said an each she which their time will way about many then them
write would like so these her long make thing see him two has look more day could go come did number sound no most people""".split()
GERMAN = """der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass
sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch man sein
wurde sei prozent hatte kann gegen vom können schon wenn habe seine mark ihre dann unter wir soll ich eines jahr zwei""".split()


def test_unlearned_latin_languages_are_rejected_and_short_texts_kept(spark):
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(3, 200))), lang)
            for i, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 60)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan",
               "".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=200))]
    clean = ["they could write", "how many people", "noch nicht können", "wir haben zwei", "the time", " ".join(ENGLISH)]
    texts = spark.createDataFrame(list(enumerate(foreign + clean)), "doc_id long, text string")
    found = language_id.identify(texts, model).orderBy("doc_id").collect()
    assert [r.rejected for r in found] == [True] * len(foreign) + [False] * len(clean), found
