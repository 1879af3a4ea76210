"""Count the tokens of every text without tokenising the corpus.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then encodes
each pre-token on its own, so a text's token count is the sum over its
pre-tokens.  Every distinct pre-token of the corpus is encoded once; documents
keep only how often they contain each pre-token, and join the two.

Most occurrences belong to frequent pre-tokens.  The ``FREQUENT`` most frequent
ones are broadcast and summed where the document is read; only rarer ones are
joined by shuffle.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from valuescope.llm.sizing import least_frequency
from valuescope.plans.staging import stage

FREQUENT = 200_000
BUFFERED = 100_000
# The split pattern of the byte-level pre-tokenizer.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_tokenizer(path: str) -> str:
    """The definition of a byte-level BPE tokenizer, checked to be one that encodes pre-tokens separately."""
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    plain = [not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]) for t in parts["added_tokens"]]
    if (splitter.get("type"), splitter.get("add_prefix_space"), splitter.get("use_regex", True), parts["normalizer"]) \
            != ("ByteLevel", False, True, None) or not all(plain):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def pre_tokenizer(definition: str) -> Callable[[str], Counter]:
    """A function from a text to its pre-tokens' frequencies; special tokens count as pre-tokens."""
    tokenizer = Tokenizer.from_str(definition)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    between = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") \
        if special else None
    split = regex.compile(PRE_TOKEN).findall

    def cut(text: str) -> list[str]:
        # The two libraries may know different Unicode versions, so the tokenizer itself cuts texts with new characters.
        if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
            return [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return split(text)

    def frequencies(text: str) -> Counter:
        if between is None or not between.search(text):
            return Counter(cut(text))
        found = Counter()
        for i, part in enumerate(between.split(text)):
            found.update([part] if i % 2 else cut(part))
        return found

    return frequencies


def _vocabulary(definition: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, found = pre_tokenizer(definition.value), Counter()

        def counts() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              ["piece", "n"])

        for batch in batches:
            for text in batch["text"]:
                found.update(frequencies(text.as_py() or ""))
                if len(found) > BUFFERED:
                    yield counts()
                    found.clear()
        yield counts()

    return run


def _encoded(definition: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(definition.value)
        for batch in batches:
            encodings = tokenizer.encode_batch_fast(batch["piece"].to_pylist(), add_special_tokens=False)
            yield batch.append_column("tokens", pa.array([len(e) for e in encodings], pa.int32()))

    return run


def _summed(definition: Broadcast, known: Broadcast) -> Callable:
    """A row with each document's tokens in frequent pre-tokens, and one for every other pre-token it has."""
    schema = pa.schema([("row", pa.int64()), ("doc", pa.string()), ("n_bytes", pa.int64()), ("piece", pa.string()),
                        ("n", pa.int64()), ("rare", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies, tokens, rows = pre_tokenizer(definition.value), known.value, []
        for batch in batches:
            for row, doc, value in zip(batch["row"].to_pylist(), batch["doc"].to_pylist(), batch["text"]):
                text, total = value.as_py() or "", 0
                for piece, n in frequencies(text).items():
                    if piece in tokens:
                        total += n * tokens[piece]
                    else:
                        rows.append((row, None, 0, piece, n, True))
                rows.append((row, doc, len(text.encode()), str(row), total, False))
                if len(rows) > BUFFERED:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, frequent: int = FREQUENT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each document.

    Counts equal the tokenizer's own on the whole text, without begin or end
    tokens, truncation or padding; a special token's text counts as that
    token.  A null text is empty and has no tokens.  Repeated rows are counted
    one by one; an empty table gives an empty result; other columns are
    ignored.  The tokenizer file is read where the job is started.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    distinct = docs.select("text").mapInArrow(_vocabulary(definition), "piece string, n long") \
        .groupBy("piece").agg(F.sum("n").alias("n"))
    pieces = stage(spark, distinct.mapInArrow(_encoded(definition), "piece string, n long, tokens int"), "pre-tokens")
    top = pieces.where(F.col("n") >= least_frequency(pieces, frequent)).select("piece", "tokens").toPandas()
    known = spark.sparkContext.broadcast(dict(zip(top["piece"], top["tokens"].tolist())))

    # The row number tells repeated documents apart; ids travel as text, which any id column survives.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("doc"), "text")
    parts = rows.mapInArrow(_summed(definition, known),
                             "row long, doc string, n_bytes long, piece string, n long, rare boolean")
    counted = parts.join(pieces.select(F.col("piece").alias("_piece"), "tokens"),
                         F.col("rare") & (F.col("piece") == F.col("_piece")), "left")
    n_tokens = F.sum(F.col("n") * F.coalesce("tokens", F.lit(1)))
    return counted.groupBy("row").agg(F.max("doc").alias("doc"), F.max("n_bytes").alias("n_bytes"),
                                      n_tokens.alias("n_tokens")).select(
        F.col("doc").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_bytes", "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
