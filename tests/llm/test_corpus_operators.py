"""Corpus operators against brute-force versions, on small rows with odd cases among them."""

import hashlib
import math
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from valuescope.llm import (decontamination, language_id, license_scan, license_texts, lm_scoring, mixing,
                            near_duplicates, personal_data, sharding, token_counts, topk_search)

DOCS = "doc_id long, text string, lang string, source string, n_chars int, size string, hash long, row int, kind string"
WORDS = "the of and to in is that it was for on with as his they be at one have this from or had by".split()


def documents(spark, texts, sources=("a", "b", None)):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "x", 1, 2, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    some = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(60)]
    copies = [t + " end" for t in some[:10]] + some[:10]
    return some + copies + [None, "", " \n\t", "one", "Ünï cödé 日本 😀", "word " * 30000]


def ascii_lower(text):
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def test_operators_accept_empty_tables(spark):
    none = documents(spark, []).select("*")
    model = language_id.fit(none)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (near_duplicates.near_duplicates(none), sharding.interleave_shards(none), mixing.mix_sources(none),
                   language_id.identify(none, model), decontamination.contamination(none, benchmark),
                   personal_data.personal_data(none), token_counts.count_tokens(none, tokenizer),
                   license_scan.scan_licenses(none, license_scan.known_licenses(spark)),
                   topk_search.top_k(vectors, F.col("vec_id") == 0),
                   lm_scoring.cross_entropy_difference(none, lm_scoring.fit(none.withColumn("is_target", F.lit(True))))):
        assert result.count() == 0


def test_near_duplicates_match_all_pairs(spark, texts):
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {d: d for d in prints}
    for _ in prints:  # labels spread until nothing changes
        new = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 3) for d in prints}
        if new == group:
            break
        group = new
    assert {r.doc_id: r.component_id for r in rows} == group
    assert prints[60 + 20] == prints[60 + 21] == prints[60 + 22] == 0


def test_large_shards_are_searched_in_slices(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TREE_SIZE", 3)
    values = [(i ^ i << 40, i) for i in range(40)]
    prints = spark.createDataFrame(values, "fingerprint long, first_doc long")
    roots = near_duplicates.connected_components(near_duplicates.near_links(prints)).collect()
    assert {r.node for r in roots} == {v for v, _ in values} and {r.root for r in roots} == {0}


def test_bk_tree_finds_what_a_scan_finds():
    rng = random.Random(1)
    values = {rng.getrandbits(12) for _ in range(300)}
    tree = near_duplicates.BKTree()
    for v in values:
        tree.add(v)
    for q in range(0, 4096, 97):
        assert sorted(tree.within(q, 2)) == sorted(v for v in values if (v ^ q).bit_count() <= 2)


def test_shards_have_the_same_mixture(spark, texts):
    rows = sharding.interleave_shards(documents(spark, texts), shards=5).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    for source in ("a", "b", None):
        counts = [sum(r.shard == s and r.source == source for r in rows) for s in range(5)]
        assert max(counts) - min(counts) <= 2


def test_mix_meets_targets(spark, texts):
    docs = documents(spark, texts[:-1])
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    total, level = sum(r["size"] for r in rows), {}
    sizes = {s: sum(r["size"] for r in rows if r.source == s) for s in ("a", "b", None)}
    open_, budget = {"a": 3, "b": 1, None: 2}, 1.5 * total
    while open_:
        shares = {s: budget * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if shares[s] >= 2 * sizes[s]]
        for s in full or list(open_):
            level[s] = 2 * sizes[s] if full else shares[s]
            open_.pop(s)
        budget -= sum(level[s] for s in full)
    for source, target in level.items():
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 3
    assert all(r.taken == r.copies * r["size"] and r.copies <= 2 for r in rows)


def test_contamination_matches_a_scan(spark):
    rng = random.Random(3)
    items = [" ".join(rng.choices(WORDS, k=20)) for _ in range(5)] + ["Three SHORT words!", None, "", "..."]
    docs = ["Well, " + items[0].upper().replace(" ", ", ") + " " + "filler " * 30, "a three-short words b" + " z" * 500,
            items[1] + " " + items[1], " ".join(items[2].split()[:12]), None, "", "ÉTÉ été", "clean text"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(documents(spark, docs), benchmark).collect()}

    def cut(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))

    for i, text in enumerate(docs):
        words, hit, names = cut(text), set(), set()
        for item, own in enumerate(map(cut, items)):
            n = min(13, len(own))
            grams = {tuple(own[j:j + n]) for j in range(len(own) - n + 1)} if n else set()
            for j in range(len(words)):
                if tuple(words[j:j + n]) in grams and len(words[j:j + n]) == n:
                    hit |= set(range(j, j + n))
                    names.add(str(item))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(words), len(hit), len(names), digest)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    kept = decontamination.drop_contaminated(documents(spark, docs), benchmark)
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, 5, 6, 7}
    cleaned = {r.doc_id: r.text for r in decontamination.remove_passages(documents(spark, docs), benchmark).collect()}
    assert cleaned[0] == "well " + " ".join(["filler"] * 30) and cleaned[7] == "clean text"


def test_large_benchmarks_are_looked_up_in_blocks(spark, monkeypatch):
    text = " ".join(f"w{i}" for i in range(60))
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 7)
    assert decontamination.contamination(documents(spark, [text]), benchmark).first().n_hit == 60


def test_token_counts_equal_the_tokenizer(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    more = texts + ["a<|endoftext|>b <|endoftext|>", "12 ՘՘ a࢏ b", "  x \n\n y\n ", "don't we'll ''s"]
    rows = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, more), path, frequent=5).collect()}
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(more):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (n, len((text or "").encode()), n > 512)


@pytest.mark.parametrize("repeated", [0, 30])
def test_top_k_equals_brute_force(spark, repeated):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 8)).round(2)
    vectors[:repeated] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0, 2.0]), (905, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = topk_search.top_k(table, F.col("vec_id") % 50 == 0, k=7).collect()
    whole = np.floor(vectors * 1024).astype(int)
    for q in (0, 50, 100, 150):
        scores = whole @ whole[q]
        best = sorted((-scores[i], i) for i in range(200) if i != q)[:7]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_languages_are_told_apart(spark):
    rng = random.Random(4)
    words = {"xx": ["blo", "bra", "ble", "bli"], "yy": ["kat", "kit", "kot", "kut"], "zz": ["éva", "évo", "évu", "évi"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=rng.randint(3, 40))), lang)
            for i, lang in enumerate(list(words) * 40)] + [(500, None, "xx"), (501, "12 %", "yy"), (502, "blo bra", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where(~language_id.held_out()))
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, _, lang in rows[:120])
    assert (found[500].lang_pred, found[501].lang_pred, found[502].lang_pred) == ("und", "und", "xx")
    foreign = spark.createDataFrame([(1, "Съешь ещё этих мягких французских булок")], "doc_id long, text string")
    assert language_id.identify(foreign, model).first().rejected


def test_licenses_are_known_in_any_spelling(spark):
    mit = license_texts.MIT_GRANT + license_texts.DISCLAIMER_MIT
    rows = license_scan.scan_licenses(documents(spark, [
        "MIT LICENCE\nCopyright (c) 2020 A. Nyone\n" + mit.replace("sublicense", "sub-licence").replace("\n", " "),
        mit + "But not on Sundays.", "x\nreleased under the mit licence!\r\nLicensed under CC BY-NC 4.0.", None, "", "...",
        "Released under the MIT License."]), license_scan.known_licenses(spark)).orderBy("doc_id").collect()
    assert [r.license_id for r in rows] == ["MIT", None, None, None, None, None, "MIT"]
    assert rows[2].notices == ["CC-BY-NC-4.0", "MIT"] and rows[3].digest is None


def test_scores_prefer_text_like_the_target(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choices(WORDS, k=40)) for _ in range(40)]
    bad = ["".join(rng.choices("qzxjkvw ", k=150)) for _ in range(40)]
    docs = documents(spark, good + bad + [None, ""])
    models = lm_scoring.fit(docs.where("doc_id % 2 = 0").withColumn("is_target", F.col("doc_id") < 40))
    rows = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(docs, models).collect()}
    assert max(rows[i] for i in range(1, 40, 2)) < min(rows[i] for i in range(41, 80, 2))
    assert rows[80] is None and rows[81] is None


def test_scores_are_those_of_word_bigram_models(spark):
    rng = random.Random(9)
    # Both kinds of text have the same characters; only their words differ.
    kinds = ["мало вода рука".split(), "лома даво кару".split()]
    texts = [" ".join(rng.choices(kinds[i % 2], k=12)) for i in range(20)] + ["日本 日, Ünï!", " "]
    docs = documents(spark, texts)
    models = lm_scoring.fit(docs.where("doc_id < 16").withColumn("is_target", F.col("doc_id") % 2 == 0))
    rows = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(docs, models).collect()}

    rings = [[""] + re.findall(r"[日本]|[^\W日本]+|[^\w\s]+", t.lower()) for t in texts]
    words = {name: Counter(w for ring in own for w in ring) for name, own in (("target", rings[:16:2]), ("background", rings[:16]))}
    pairs = {name: Counter(p for ring in own for p in zip(ring[-1:] + ring, ring))
             for name, own in (("target", rings[:16:2]), ("background", rings[:16]))}
    total, size = words["target"].total(), len(words["background"]) + 1
    for i, ring in enumerate(rings):
        for name in words:
            scale = total / words[name].total()
            loss = 0
            for v, w in zip(ring[-1:] + ring, ring):
                chance = (words[name][w] * scale + 5 / size) / (total + 5)
                loss -= math.log((pairs[name][v, w] * scale + 5 * chance) / (words[name][v] * scale + 5))
            assert rows[i][f"{name}_loss"] == (pytest.approx(loss / len(ring), abs=1e-5) if len(ring) > 1 else None)
    assert max(rows[i].score for i in (16, 18)) < 0 < min(rows[i].score for i in (17, 19))


# Addresses and numbers below are made up for the tests.
PERSONAL = [None, "", "a@b.c_x@d.e a@b..c@d.e @x.y a@@b.c 😀 q@w.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.4 1.2.3",
            "4111 1111-1111 1111 4111  1111", "+1 (234) 567-8901. +12 +123456789012345678", "1" * 30000, "a" * 30000,
            "a@b.c" * 500, "5 " * 3000 + "x@y.z", "+1-" * 5000]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_matches_the_plain_patterns(spark):
    def digits(found):
        return re.sub("[^0-9]", "", found)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    plain = [t if t is None or len(t) < 20000 else t[:20000] for t in PERSONAL]
    for r in personal_data.personal_data(documents(spark, plain)).collect():
        spans = sorted((m.start(), k, m.end()) for k, (_, pattern, keep) in enumerate(rules)
                       for m in re.finditer(pattern, plain[r.doc_id] or "") if keep(m[0]))
        assert r.spans == ",".join(f"{rules[k][0]}:{a}:{b}" for a, k, b in spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == j for _, k, _ in spans) for j in range(4)]
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_context_reveals_unseen_identifiers(spark):
    seeds = [f"please send mail to user{i}@site{i}.example.com now" for i in range(12)]
    rows = personal_data.personal_data(documents(spark, seeds + [
        "please send mail to joe7(at)corp.example today", "the year was 19999 here"])).orderBy("doc_id").collect()
    assert (rows[12].spans, rows[12].n_learned, rows[12].n_email) == ("email:20:40", 1, 0)
    assert rows[13].spans == ""


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    clean = [" ".join(rng.choices([w + s for w in WORDS for s in ("", "ing", "ed")], k=80)) for _ in range(60)]
    passage = " ".join(rng.choices(WORDS, k=30))
    docs = clean + [clean[0], clean[1], passage, None, "123"]
    documents(spark, docs).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, step in corpus_pipeline.STAGES[:3]:
        kept = step(spark, kept, str(tmp_path))
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id for r in kept.collect()} == set(range(60))
    shards = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.shard for r in shards} == set(range(8)) and {r.doc_id for r in shards} <= set(range(60))
