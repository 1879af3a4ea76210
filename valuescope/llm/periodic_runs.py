"""Find runs, stretches of words that repeat with a fixed period, and collapse them to one period.

A run with period p holds Lyndon words of length p, its Lyndon roots, and one of
them is the longest Lyndon word that starts at its position, under the order of
the words or under the reverse order.  So the longest Lyndon words under both
orders are all the candidates there are.

They come from grouping suffixes as the first phase of Baier's suffix sorter
does.  A group holds suffixes with the same longest Lyndon prefix as far as
known; groups are finished from the highest down, and each one extends the
suffixes just before its members.  Every candidate is then extended to both
sides by longest common extensions, and gives a run if it gets long enough.

Only words that stand in a stretch where every word occurs ``LEAST_PERIODS``
times can be in a run, so all others are set aside first.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescope.llm.sizing import text_slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
HASHES = ((2147483647, 911382323), (2147483629, 972663749))  # modulus and base; both must agree, 62 bits


def longest_lyndon_words(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word at each position of a sequence of ranks from 0."""
    groups: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for i, rank in enumerate(ranks):
        groups[rank].append(i)
    group_of, length = list(ranks), [1] * len(ranks)
    below, above = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    earlier = list(range(len(ranks)))  # itself while unfinished, then a way back to the nearest unfinished position
    group = len(groups) - 1
    while group >= 0:
        members = [i for i in groups[group] if group_of[i] == group]
        for i in members:
            earlier[i] = i - 1
        followers: Counter = Counter()
        for i in members:
            at = i
            while at >= 0 and earlier[at] != at:
                at = earlier[at]
            while i != at:
                earlier[i], i = at, earlier[i]
            followers[at] += 1
        followers.pop(-1, None)
        # A suffix before k members starts with its own prefix and then k times theirs.  It moves to a new
        # group right above its old one; the larger k, the higher.
        moved = defaultdict(list)
        for i, k in followers.items():
            moved[group_of[i], -k].append(i)
        for old, k in sorted(moved):
            new = len(groups)
            groups.append(moved[old, k])
            for i in moved[old, k]:
                group_of[i] = new
                length[i] -= k * length[members[0]]
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        group = below[group]
    return length


def _extended(sequence: np.ndarray, start: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, length and period of each stretch with enough periods that some given root extends to."""
    size, sums = len(sequence), []
    for modulus, base in HASHES:
        powers = np.ones(1, np.int64)
        while len(powers) < size:
            powers = np.concatenate([powers, powers * (int(powers[-1]) * base % modulus) % modulus])
        total = np.cumsum((sequence + 1) * powers[:size] % modulus) % modulus
        sums.append((modulus, powers, np.append(0, total)))

    def repeats(at: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the ``length`` words from each place equal those one period later."""
        inside = (at >= 0) & (at + period + length <= size)
        at, length = np.where(inside, at, 0), np.where(inside, length, 0)
        for modulus, powers, total in sums:
            here, later = total[at + length] - total[at], total[at + period + length] - total[at + period]
            inside &= here % modulus * powers[period] % modulus == later % modulus
        return inside

    # A root that is long enough with its extensions has at least half of what is missing on one side.
    half = ((LEAST_PERIODS - 1) * period + 1) // 2
    period = np.minimum(period, size - start)
    likely = repeats(start, half) | repeats(start - half, half)
    start, period = start[likely], period[likely]
    onwards, backwards = np.zeros_like(start), np.zeros_like(start)
    for bit in reversed(range(size.bit_length())):
        step = 1 << bit
        onwards += step * repeats(start + onwards, step)
        backwards += step * repeats(start - backwards - step, step)
    length = backwards + period + onwards
    enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return (start - backwards)[enough], length[enough], period[enough]


def _repetitive(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The positions of words in stretches of one text where every word occurs often enough for a run."""
    at = np.arange(len(codes))
    while len(at):
        stretch = np.cumsum(_breaks(at, texts))
        _, which, counts = np.unique(stretch * (codes.max() + 1) + codes[at], return_inverse=True, return_counts=True)
        keep = (counts[which] >= LEAST_PERIODS) & (np.bincount(stretch)[stretch] >= LEAST_WORDS)
        if keep.all():
            break
        at = at[keep]
    return at


def _breaks(at: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where a stretch of neighbouring positions of one text starts."""
    return np.append(True, (np.diff(at) > 1) | (np.diff(texts[at]) > 0))[:len(at)]


def find_runs(words: list[str], texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in the words of several texts, by start, then period."""
    codes, _ = pd.factorize(np.array(words, dtype=object))
    at = _repetitive(codes, texts)
    if not len(at):
        return at, at, at
    # One sequence of all stretches, each ended by a word that sorts before all others.
    first = np.flatnonzero(_breaks(at, texts))
    _, ranks = np.unique(codes[at], return_inverse=True)
    ranks = np.append(np.insert(ranks + 1, first[1:], 0), 0)
    place = np.append(np.insert(at, first[1:], -1), -1)
    word = np.flatnonzero(ranks)
    top = int(ranks.max()) + 1
    orders = ranks, np.where(ranks > 0, top - ranks, 0)
    period = np.concatenate([np.array(longest_lyndon_words(order.tolist()))[word] for order in orders])
    start = np.tile(word, 2)
    apart = ranks.copy()
    apart[ranks == 0] = top + np.arange((ranks == 0).sum())  # no two ends are the same word
    start, length, period = _extended(apart, start, period)
    found = np.unique(np.stack([place[start], period, length]), axis=1)
    return found[0], found[2], found[1]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, sizes = [], []
        for text in batch["text"].to_pylist():
            own = WORD.findall(text or "")
            words += own
            sizes.append(len(own))
        ends = np.cumsum(sizes)
        texts = np.repeat(np.arange(len(sizes)), sizes)
        start, length, period = find_runs(words, texts)
        repeats = np.zeros(len(words) + 1, np.int64)
        np.add.at(repeats, start + period, 1)
        np.add.at(repeats, start + length, -1)
        kept = (np.cumsum(repeats) == 0).tolist()
        collapsed = [" ".join([w for w, k in zip(words[a:b], kept[a:b]) if k]) for a, b in zip(ends - sizes, ends)]
        counts = np.searchsorted(start, np.append(0, ends))
        runs = pa.StructArray.from_arrays([start - (ends - sizes)[texts[start]] if len(start) else start, length, period],
                                          ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()),
             pa.ListArray.from_arrays(pa.array(counts, pa.int32()), runs), pa.array(collapsed, pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document, and its text with each run cut down to its first period.

    Words are what white space separates.  A run is a stretch of consecutive
    words that repeats with smallest period p, has at least ``LEAST_WORDS``
    words and ``LEAST_PERIODS`` periods, and can't be extended with that period.

    Returns doc_id, n_words, runs (start, length and period of each in words
    from 0, by start, then period) and collapsed (the words outside the
    repeats, joined by blanks).  A null or wordless text has no runs and
    collapses to an empty one.  Repeated rows are searched one by one; an empty
    table gives an empty result.  Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _runs, f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest run, and digests that tell two results apart.

    Of equally long runs the first counts, then that with the smaller period.
    Without a run, start, length, period and exponent_milli are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("faster"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    found = periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.faster")).alias("period"),
        F.expr("1000 * longest.length div -longest.faster").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
