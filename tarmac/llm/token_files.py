"""Tokenised corpora as Parquet files that can be read in part.

A row is a document with its token ids as a list column.  Rows stand in
ascending order of ``doc_id`` over all files.  Token ids are dictionary-encoded
(two bytes or less for each id of a usual vocabulary), ids and counts are
stored as differences, row groups are small enough for one task, and short
pages carry the smallest and largest ``doc_id`` in the page index.  So a reader
of some documents opens only their pages, and one of the metadata no tokens.

Files say where a document starts within its file; a small table of files
beside them adds where each file starts in the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import frees_memory
from tarmac.llm.tokens import encoder, parts

_SCHEMA = "doc_id long, file int, start long, n_tokens long, tokens array<int>"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int, row_group_mb: int = 64,
                      page_rows: int = 1000) -> None:
    """Encode whole texts and write them below ``folder``, which must not exist.

    ``end_id`` closes each document; a null or empty text is this id alone.
    ``tokenizer_file`` is read by every executor (see ``tokens.Encoder`` for
    the kind).  Rows without a ``doc_id`` come first; rows that repeat one are
    kept, in the order of their text's hash.
    """
    @frees_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for part in (p for batch in batches for p in parts(batch, "text")):
            ids, ends = encoder(tokenizer_file).encode(part["text"], end_id)
            starts = np.append(0, ends[:-1])
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], part["file"], pa.array(before + starts), pa.array(ends - starts),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.view(np.int32)))],
                ["doc_id", "file", "start", "n_tokens", "tokens"])
            before += len(ids)

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    writer = ordered.withColumn("file", F.spark_partition_id()).mapInArrow(encode, _SCHEMA).write
    for column in ("doc_id", "start", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.options(**{
        "parquet.writer.version": "PARQUET_2_0", "parquet.block.size": row_group_mb << 20,
        "parquet.page.row.count.limit": page_rows}).parquet(f"{folder}/tokens")
    # One row per file, so a single window is small.
    sizes = docs.sparkSession.read.schema(_SCHEMA).parquet(f"{folder}/tokens").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    sizes.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("file_start")).coalesce(1).write.parquet(
        f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """``(doc_id, start, n_tokens, tokens)`` of all documents, or of those with ids from ``first`` to ``last``.

    ``start`` counts the ids of all documents before.  Only selected columns
    are read, and of them only pages that may hold wanted documents.
    """
    rows = spark.read.schema(_SCHEMA).parquet(f"{folder}/tokens")
    if first is not None:
        rows = rows.filter(F.col("doc_id") >= first)
    if last is not None:
        rows = rows.filter(F.col("doc_id") <= last)
    files = spark.read.schema("file int, file_start long").parquet(f"{folder}/files")
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("file_start") + F.col("start")).alias("start"), "n_tokens", "tokens")


def ids_crc32(tokens: Column) -> Column:
    """CRC-32 of token ids as little-endian unsigned 32-bit numbers."""
    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.int64())
    return checksum(tokens)
