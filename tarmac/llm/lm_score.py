"""Documents scored by a two-word language model of the whole corpus, with stupid backoff.

A word w after v scores count(v w) / count(v) if at least two documents hold
the pair, and ``BACKOFF`` * count(w) / total otherwise; a document's first word
scores count(w) / total.  Pairs that only the scored document holds thus say
nothing about it.

The corpus is counted and scored with joins: a table of pair values,
partitioned by pair, meets the pairs of every document, and the values are
summed per document.  Every word first counts as unseen after the one before
it; a pair's value is what to add if it is known.  Very common words, and
pairs of the most common ones, are looked up while documents are read, so no
join key is held by a large share of all documents.

Words are told apart by 64-bit hashes.  In pairs, the common ones are known by
their place in the table of common words (so a pair of them takes four bytes)
and the others by 32 bits of their hash: among a million rare words one in
4,000 shares its pairs and its count with another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tarmac.llm.common import frees_memory
from tarmac.llm.shingles import word_hashes

BACKOFF = 0.4
#: Words whose counts travel with the scoring task (65,536 at most), and those of them whose pairs do.
COMMON_WORDS, PAIRED_WORDS = 65_536, 1024
#: Documents whose words are held at a time.
_ROWS = 250
#: In place of the first word of a pair: a word on its own, and a document's own sum.
_ALONE, _OWN_SUM = 0xFFFFFFFF, 0xFFFFFFFE
#: Numbers of rare words start here, above those of common ones.
_RARE = 65_537
#: Keys are never null; said here, it spares the plan a test that would keep it from using one exchange twice.
_HELD = StructType([StructField("doc_id", LongType()), StructField("key", LongType(), False), StructField("n", LongType()),
                    StructField("own", DoubleType())])


def _words(text: bytes | None) -> np.ndarray:
    return word_hashes(text).view(np.int64)


def _pair(first, second):
    """One signed 64-bit key for two numbers of 32 bits."""
    return (np.asarray(first, np.int64) << 32) | second


@frees_memory
def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 8 * _ROWS):
            texts = [_words(t) for t in batch["text"].slice(start, 8 * _ROWS).cast(pa.binary()).to_pylist()]
            word, n = np.unique(np.concatenate(texts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])


def _count_common_pairs(paired: np.ndarray):
    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(paired)
        n, docs = np.zeros(size * size, np.int64), np.zeros(size * size, np.int64)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = _words(text)
                place = np.minimum(np.searchsorted(paired, words), size - 1)
                known = paired[place] == words
                at, times = np.unique((place[:-1] * size + place[1:])[known[:-1] & known[1:]], return_counts=True)
                n[at] += times
                docs[at] += 1
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n[found]), pa.array(docs[found])], ["pair", "n", "docs"])
    return count


def _explode(common: np.ndarray, common_logs: np.ndarray, paired: np.ndarray, pair_gains: np.ndarray, total: int):
    unseen = np.log10(BACKOFF) - np.log10(total)

    @frees_memory
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                keys, counts, lengths, sums = [], [], [], []
                for text in part["text"].cast(pa.binary()).to_pylist():
                    words = _words(text)
                    own = 0.0
                    if len(words):
                        place = np.minimum(np.searchsorted(common, words), len(common) - 1)
                        known = common[place] == words
                        own = common_logs[place[known]].sum() + unseen * len(words) - np.log10(BACKOFF)
                        spot = np.minimum(np.searchsorted(paired, words), len(paired) - 1)
                        frequent = paired[spot] == words
                        both = frequent[:-1] & frequent[1:]
                        own += pair_gains[spot[:-1][both], spot[1:][both]].sum()
                        numbers = np.where(known, place + 1, _RARE + words % (_OWN_SUM - _RARE))
                        pairs = np.where(known[:-1] & known[1:], place[:-1] << 16 | place[1:], _pair(numbers[:-1], numbers[1:]))
                        key, n = np.unique(np.concatenate([pairs[~both], _pair(_ALONE, numbers[~known])]), return_counts=True)
                        keys.append(key)
                        counts.append(n)
                    lengths.append(len(keys[-1]) if len(words) else 0)
                    sums.append((len(words), own))
                ids = part["doc_id"]
                rows = np.repeat(np.arange(len(ids)), lengths)
                nothing = pa.nulls(len(rows), pa.float64())
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(rows)), pa.array(np.concatenate(keys or [np.zeros(0, np.int64)])),
                    pa.array(np.concatenate(counts or [np.zeros(0, np.int64)])), nothing], ["doc_id", "key", "n", "own"])
                spread = np.arange(len(ids)) * 2_654_435_761 + start * 97 & 0xFFFFFFFF
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(_pair(_OWN_SUM, spread)), pa.array([n for n, _ in sums], pa.int64()),
                    pa.array([s for _, s in sums], pa.float64())], ["doc_id", "key", "n", "own"])
    return explode


def score_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, log_score)``: mean log10 score of a word, for every document of the corpus itself.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case.  Texts without words, null ones included, have 0 words and a null
    score.  Rows that share a ``doc_id`` are scored together, as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    words = docs.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = words.agg(F.sum("n")).first()[0]
    if not total:
        return docs.groupBy("doc_id").agg(F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("double").alias("log_score"))
    top = words.orderBy(F.col("n").desc(), "word").limit(COMMON_WORDS).toArrow()
    word, n = top["word"].to_numpy(), top["n"].to_numpy()
    order, first = np.argsort(word), np.argsort(word[:PAIRED_WORDS])
    paired, paired_n = word[:PAIRED_WORDS][first], n[:PAIRED_WORDS][first]
    pairs = docs.mapInArrow(_count_common_pairs(paired), "pair long, n long, docs long").groupBy("pair").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")).filter("docs > 1").toArrow()
    gains = np.zeros((len(paired), len(paired)))
    a, b = np.divmod(pairs["pair"].to_numpy(), len(paired))
    gains[a, b] = (np.log10(pairs["n"].to_numpy()) - np.log10(paired_n[a])
                   - np.log10(BACKOFF) - np.log10(paired_n[b]) + np.log10(total))
    # One exchange serves the counts and the join with them.
    held = docs.mapInArrow(_explode(word[order], np.log10(n[order]), paired, gains, total),
                           _HELD).repartition("key")
    # The tests stand after the aggregation and use every column, so that the exchange stays the same.
    counted = held.groupBy("key").agg(
        F.sum("n").alias("n"), F.max("own").alias("own"), (F.min("doc_id") != F.max("doc_id")).alias("shared"),
        F.max(F.shiftrightunsigned("key", 32)).alias("head"), F.max(F.col("key").bitwiseAND(0xFFFFFFFF)).alias("tail")
    ).filter(F.col("shared") & F.col("own").isNull() & (F.col("head") < _OWN_SUM))

    def valued(pairs: DataFrame, first: Column, second: Column, logs: DataFrame, name: str) -> DataFrame:
        """What a known pair adds to the score of its second word as an unseen one."""
        gain = F.log10("n") - F.col("log_v") - F.col("log_w") + float(np.log10(total) - np.log10(BACKOFF))
        return (
            pairs.withColumn("v", first).withColumn("w", second)
            .join(logs.select(F.col("number").alias("v"), F.col("log").alias("log_v")), "v")
            .join(logs.select(F.col("number").alias("w"), F.col("log").alias("log_w")), "w")
            .select("key", gain.alias(name))
        )

    spark = docs.sparkSession
    common = spark.createDataFrame(pa.table({
        "word": word[order], "number": np.arange(len(order)) + 1, "log": np.log10(n[order])}))
    rare = words.join(F.broadcast(common), "word", "left_anti").groupBy(
        (F.pmod("word", F.lit(_OWN_SUM - _RARE)) + _RARE).alias("number")).agg(F.log10(F.sum("n")).alias("log"))
    usual = valued(counted.filter("head = 0"), F.shiftright("tail", 16) + 1, F.col("tail").bitwiseAND(0xFFFF) + 1,
                   F.broadcast(common.select("number", "log")), "usual")
    seldom = valued(counted.filter("head > 0"), F.col("head"), F.col("tail"), common.select("number", "log").unionByName(rare), "seldom")
    alone = rare.select(F.shiftleft(F.lit(_ALONE).cast("long"), 32).bitwiseOR(F.col("number")).alias("key"), F.col("log").alias("seldom"))
    value = F.coalesce("usual", "seldom", F.lit(0.0))
    return (
        held.join(usual, "key", "left").join(seldom.unionByName(alone), "key", "left").groupBy("doc_id").agg(
            F.sum(F.when(F.col("own").isNotNull(), F.col("n"))).alias("n_words"),
            F.sum(F.coalesce("own", F.col("n") * value)).alias("s"))
        .select("doc_id", "n_words", F.expr("try_divide(s, n_words)").alias("log_score"))
    )
