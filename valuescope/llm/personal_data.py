"""Find personal data: e-mail and IP addresses, card and phone numbers, and identifiers written otherwise.

Fixed rules find the well-formed cases.  Those are the seeds of a bootstrapped
contextual extraction: the words before a seed are a lexical pattern, every
other token or grouped number that looks like an identifier and follows the same words is an
instance of that pattern, and patterns and instances are scored in turn.
Patterns that almost always precede one kind of seed mark the unseen
identifiers after them as that kind.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuescope.plans.staging import stage

KINDS = ("email", "ip", "card", "phone")
# Each pattern starts at the left end of a run of its characters, or where the last match ended (\G), and
# never gives characters back.  That finds the same leftmost matches, in time linear in the text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A number may be written in groups with single blanks between; other identifiers have no blank.
GROUP = r"[(+]*+[0-9][0-9().+/-]*+(?=[,;:!?]*+(?!\S))"
IDENTIFIER = rf"(?<!\S)(?:{GROUP}(?:\x20{GROUP})++|[^\s0-9@]*+[0-9@]\S*+)"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

ROUNDS = 3
LEAST_SEEDS = 10
LEAST_SCORE = 0.8
UNKNOWN_WEIGHT = 0.2  # how much an instance of unknown kind speaks against a pattern
CONTEXT = 40  # characters in front of an identifier that its pattern is taken from


def _pieces(text: Column, pattern: str, needs: str) -> Column:
    """The text before each match, and the match; ``needs`` is a cheap test for having any."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    return F.when(text.rlike(needs), pieces)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(found: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one doubled, the sum a multiple of 10."""
    digits = F.reverse(_digits(found))

    def step(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), step) % 10 == 0


def _spans(rows: DataFrame) -> DataFrame:
    """Every match of the fixed rules and of ``IDENTIFIER`` in row, doc_id and text, a match a row.

    Adds start and end (code points, end exclusive), found, kind (a position in
    ``KINDS``, null for an identifier of unknown kind) and before: the last two
    words, in lower case, of the ``CONTEXT`` characters in front.  Each document
    also has one row without a span.

    Positions add up the lengths of all that comes before, and the words in
    front are taken from the pieces next to a match, so time is in proportion
    to the text however many matches it has.
    """
    found, n_digits = F.col("found"), F.char_length(_digits(F.col("found")))
    rules = (
        (EMAIL, "@", F.lit(True)),
        (IP, r"[0-9]\.[0-9]", found.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
        (CARD, "[0-9]", F.when(n_digits.between(12, 19), _luhn(found)).otherwise(False)),
        (PHONE, r"\+[0-9]", n_digits.between(9, 15)),
        (IDENTIFIER, "[0-9@]", F.char_length("found") >= 5),
    )
    matches = F.array(*[F.struct(F.lit(rule).alias("rule"), _pieces(F.col("text"), pattern, needs).alias("pieces"))
                        for rule, (pattern, needs, _) in enumerate(rules)],
                      F.struct(F.lit(-1).alias("rule"), F.array(
                          F.struct(F.lit("").alias("gap"), F.lit("").alias("found"))).alias("pieces")))
    each = rows.select("row", "doc_id", F.inline(matches)).select("row", "doc_id", "rule", F.posexplode("pieces").alias("at", "p"))
    each = each.select("row", "doc_id", "rule", "at", F.char_length("p.gap").alias("gap"), F.right("p.gap", F.lit(CONTEXT)).alias("tail"),
                       "p.found", (F.char_length("p.gap") + F.coalesce(F.char_length("p.found"), F.lit(0))).alias("size"))
    order = Window.partitionBy("row", "rule").orderBy("at")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    near = [F.lag(name, back).over(order) for back in (2, 1) for name in ("tail", "found")]
    placed = each.withColumns({"end": end, "front": F.right(F.concat_ws("", *near, "tail"), F.lit(CONTEXT))}).where("found is not null")
    kept = reduce(lambda test, rule: test.when(F.col("rule") == rule, rules[rule][2]), range(len(rules)), F.when(F.col("rule") == -1, True))
    words = F.split(F.lower(F.regexp_extract("front", r"(?:\S+\s+)?\S+\s*$", 0)), r"\s+")
    return placed.where(kept).select(
        "row", "doc_id", F.when(F.col("rule") >= 0, F.col("end") - F.char_length("found")).alias("start"), "end", "found",
        F.when(F.col("rule").between(0, len(KINDS) - 1), F.col("rule")).alias("kind"), F.array_remove(words, "").alias("before"))


def _free(spans: DataFrame) -> DataFrame:
    """The spans of a known kind, and those of unknown kind that overlap none of them."""
    known = F.col("kind").isNotNull()
    onwards = Window.partitionBy("row").orderBy("start", F.col("kind").asc_nulls_last())
    backwards = Window.partitionBy("row").orderBy(F.desc("start"), F.col("kind").asc_nulls_last())
    until = F.max(F.when(known, F.col("end"))).over(onwards.rowsBetween(Window.unboundedPreceding, 0))
    following = F.min(F.when(known, F.col("start"))).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    overlaps = (F.col("_until") > F.col("start")) | (F.col("_following") < F.col("end"))
    return spans.where("start is not null").withColumns({"_until": until, "_following": following}) \
        .where(known | ~F.coalesce(overlaps, F.lit(False))).drop("_until", "_following")


def _patterns(scored: DataFrame, least_seeds: int) -> DataFrame:
    """Score each pattern for each kind by the instances it precedes; keep the reliable ones."""
    votes = scored.groupBy("pattern").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("belief")).otherwise(0.0)).alias(f"for_{k}") for k in range(len(KINDS))],
        *[F.count_if((F.col("kind") == k) & (F.col("belief") == 1)).alias(f"seeds_{k}") for k in range(len(KINDS))],
        F.sum(F.when(F.col("kind").isNull(), UNKNOWN_WEIGHT).otherwise(F.col("belief"))).alias("all"))
    kinds = F.array(*[F.struct((F.col(f"for_{k}") / (F.col("all") + 0.5)).alias("score"),
                               F.col(f"seeds_{k}").alias("seeds"), F.lit(k).alias("kind")) for k in range(len(KINDS))])
    best = F.array_max(kinds)
    return votes.select("pattern", best.alias("best")).where(
        (F.col("best.seeds") >= least_seeds) & (F.col("best.score") >= LEAST_SCORE)).select(
        "pattern", F.col("best.kind").alias("as_kind"), F.col("best.score").alias("score"))


def personal_data(docs: DataFrame, least_seeds: int = LEAST_SEEDS) -> DataFrame:
    """The personal data in each document.

    Returns doc_id, n_email, n_ip, n_card and n_phone (spans found by the fixed
    rules), base_sha256 (of those spans as kind:start:end), n_learned (further
    spans found by context) and spans (all of them, as text).  Positions count
    code points, the end exclusive; spans are in order of start, then kind.

    A pattern needs ``least_seeds`` distinct seeds of one kind.  A null text is
    empty.  Repeated rows are searched one by one, but repeated seeds count
    once for a pattern.  An empty table gives an empty result.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.when(text.rlike("[0-9@]"), text).otherwise("").alias("text"))
    found = stage(spark, _spans(rows), "personal-data")
    patterns = F.array_distinct(F.array(F.element_at("before", -1), F.array_join("before", " ")))
    seen = _free(found).where(F.size("before") > 0).select(
        "row", "start", "end", "kind", F.lower("found").alias("instance"), F.explode(patterns).alias("pattern"))
    seen = stage(spark, seen, "identifiers")
    graph = stage(spark, seen.groupBy("pattern", "instance").agg(F.max("kind").alias("seed")), "patterns")
    scored = graph.withColumns({"kind": F.col("seed"), "belief": F.when(F.col("seed").isNotNull(), 1.0).otherwise(0.0)})
    for _ in range(ROUNDS):
        reliable = stage(spark, _patterns(scored, least_seeds), "reliable-patterns")
        believed = graph.where("seed is null").join(reliable, "pattern").groupBy("instance").agg(
            F.max(F.struct("score", "as_kind")).alias("best")).select(F.col("instance").alias("_instance"), "best")
        scored = graph.join(believed, (F.col("instance") == F.col("_instance")) & F.col("seed").isNull(), "left") \
            .select("pattern", "instance", F.coalesce("seed", "best.as_kind").alias("kind"),
                    F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.coalesce("best.score", F.lit(0.0))).alias("belief"))
    learned = seen.where("kind is null").join(reliable, "pattern").groupBy("row", "start", "end").agg(
        F.max(F.struct("score", "as_kind")).alias("best")).select(
        "row", "start", "end", F.col("best.as_kind").alias("kind"), F.lit(True).alias("is_learned"))

    def written(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    # The rows without a span keep documents that have none, and bring the document ids.
    shown = found.where("kind is not null or start is null").drop("found", "before").withColumn("is_learned", F.lit(False))
    span, is_base = F.struct("start", "kind", "end"), F.col("kind").isNotNull() & ~F.col("is_learned")
    return shown.unionByName(learned, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        *[F.count_if(is_base & (F.col("kind") == k)).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.collect_list(F.when(is_base, span)).alias("base"), F.collect_list(F.when(F.col("kind").isNotNull(), span)).alias("all"),
        F.count_if("is_learned").alias("n_learned")).select(
        "doc_id", *[f"n_{name}" for name in KINDS], F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("all")).alias("spans"), "n_learned")
