"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WORD_SEPARATORS = " \t\n\x0b\f\r"


def frees_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a task's function give back, at its end, what Arrow would keep for the Python worker's next task."""
    @wraps(task)
    def run(batches):
        yield from task(batches)
        pa.default_memory_pool().release_unused()
    return run


def fold(key: Column | str, folds: int) -> Column:
    """Fold number of a key: CRC-32 of its decimal text modulo ``folds``."""
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, kind: str = "double") -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents, checkpointed.

    The rows are those with the smallest hash of ``doc_id``, so the sample is
    the same in every run.  Only ids and labels are ranked and broadcast
    (``max_rows`` small rows); the texts are picked during the scan.  A
    document labelled twice counts once, with its larger label.  Labels are
    cast to ``kind``.  Null ids,
    labels and texts take no part.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast(kind).alias("label")).na.drop()
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return (
        docs.select("doc_id", "text").filter(F.col("text").isNotNull())
        .join(F.broadcast(chosen), "doc_id").select("text", "label").checkpoint()
    )
