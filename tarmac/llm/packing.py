"""Packing documents into training sequences without padding or mixing.

A document of n tokens is cut into pieces whose lengths are powers of two: as
many of the longest length as fit, then one for each set bit of the rest.
Every piece is a sequence of its own, so no sequence crosses documents and
none needs padding; sequences of equal length form the buckets that batches
are drawn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import frees_memory
from tarmac.llm.tokens import encoder, parts


def piece_lengths(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of documents with so many tokens: the number of each one's document, and its length.

    ``longest`` is a power of two and may repeat; a document's pieces stand from long to short.
    """
    bits = np.arange(longest.bit_length() - 2, -1, -1)
    counts = np.column_stack([tokens // longest, tokens[:, None] % longest >> bits & 1]).ravel()
    kinds = np.tile([longest, *(1 << bits)], len(tokens))
    return np.repeat(np.repeat(np.arange(len(tokens)), len(bits) + 1), counts), np.repeat(kinds, counts)


def pack(docs: DataFrame, tokenizer_file: str, *, end_id: int, longest: int = 4096) -> DataFrame:
    """Sequences of all documents, in one pass without a shuffle.

    ``tokenizer_file`` is read by every executor (see ``tokens.Encoder`` for
    the kind); ``end_id`` closes each document (a null or empty text is
    this id alone).  Returns ``doc_id``, ``start`` (tokens of the document
    before the piece), ``length``, ``doc_tokens``, ``tokens`` (little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset`` (always 0).  Rows
    that repeat a ``doc_id`` are packed each on its own.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in parts(batch, "text")):
            ids, doc_ends = encoder(tokenizer_file).encode(part["text"], end_id)
            totals = np.diff(doc_ends, prepend=0)
            doc, lengths = piece_lengths(totals, longest)
            ends = np.cumsum(lengths)
            tokens = pa.Array.from_buffers(pa.large_binary(), len(ends), [
                None, pa.py_buffer(4 * np.append(0, ends)), pa.py_buffer(ids)])
            for at in range(0, len(ends), 10_000):
                here = slice(at, at + 10_000)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"].take(pa.array(doc[here])), pa.array((ends - lengths - (doc_ends - totals)[doc])[here]),
                    pa.array(lengths[here]), pa.array(totals[doc[here]]), tokens[here].cast(pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "tokens"])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, tokens binary")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder per length, so that a batch reads equal lengths."""
    sequences.write.partitionBy("length").parquet(path)
