"""What the corpus operators share: joins by broadcast and batches of texts of a limited size, and numbered rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuescope.plans.staging import stage

MAX_BROADCAST_ROWS = 200_000
SLICE_BYTES = 1_000_000


def broadcast_if_small(staged: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``max_rows`` rows; else leave the join to shuffle."""
    return F.broadcast(staged) if staged.count() <= max_rows else staged


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, or of one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
            if end > start:
                yield batch.slice(start, end - start)


def least_frequency(counted: DataFrame, most: int) -> int:
    """The lowest value of ``n`` that at most ``most`` rows reach."""
    least, total = 1 << 62, 0
    for level in counted.groupBy("n").count().orderBy(F.desc("n")).limit(most).collect():
        total += level["count"]
        if total > most:
            break
        least = level["n"]
    return least


def numbered_documents(docs: DataFrame) -> DataFrame:
    """The stored documents, each with all its columns in ``doc`` and a number of its own in ``row``.

    Operators decide by number, since ids may repeat or be null, and give back
    ``doc.*``, so that no column name can clash with one of theirs.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    return stage(docs.sparkSession, rows, "numbered-documents")
