"""Documents rearranged for training on filling in the middle.

A text is cut at two places between units, where a unit is a run of the letters
A to Z or any other single character, and its three parts are put in a new
order with a mark before each.  Cuts depend on the document's id alone.

Units are counted in the UTF-8 bytes of a whole batch, eight at a time: bit
tricks on 64-bit words mark the bytes that end a unit, the marks per word are
counted and summed up, and the n-th unit is found by a search for its word and
a selection within it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_ONES, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


def _bytes(value: int) -> np.uint64:
    return np.uint64(value) * _ONES


def unit_ends(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that ends a unit, in UTF-8 text viewed as little-endian 64-bit words.

    What follows the last word counts as a character of its own.
    """
    low = (words | _bytes(0x20)) & ~_HIGH
    # Adding carries into the highest bit from "a" on, and past "z".
    letter = (low + _bytes(0x80 - ord("a"))) & ~(low + _bytes(0x7F - ord("z"))) & ~words & _HIGH
    inside = words & (~words << np.uint64(1)) & _HIGH

    def following(marks: np.ndarray) -> np.ndarray:
        return marks >> np.uint64(8) | np.append(marks[1:], np.uint64(0)) << np.uint64(56)

    return letter & ~following(letter) | _HIGH & ~letter & ~following(inside)


class Units:
    """The units of a batch of texts that follow each other in ``data``; text i ends before byte ``ends[i]``."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        words = np.zeros(len(data) // 8 + 1, "<u8")
        words.view(np.uint8)[:len(data)] = data
        self._marks, self._starts = unit_ends(words), np.append(0, ends[:-1]).astype(np.int64)
        # Letters on both sides of the end of a text are two units.
        last = ends[ends > self._starts] - 1
        np.bitwise_or.at(self._marks, last // 8, np.uint64(0x80) << (last % 8 * 8).astype(np.uint64))
        self._sums = np.cumsum(np.bitwise_count(self._marks), dtype=np.int64)
        self._before = self._count_before(self._starts)
        self.counts = self._count_before(ends) - self._before

    def _count_before(self, at: np.ndarray) -> np.ndarray:
        word, below = at // 8, (np.uint64(1) << (at % 8 * 8).astype(np.uint64)) - np.uint64(1)
        here = np.bitwise_count(self._marks[word] & below).astype(np.int64)
        return np.where(word > 0, self._sums[word - 1], 0) + here

    def bytes_of(self, units: np.ndarray) -> np.ndarray:
        """How many bytes the first ``units[i]`` units of text i take."""
        wanted = np.maximum(self._before + units, 1)
        word = np.searchsorted(self._sums, wanted)
        word = np.minimum(word, len(self._sums) - 1)
        nth = (wanted - np.where(word > 0, self._sums[word - 1], 0)).astype(np.uint64)
        # Byte i of the product holds the marks in bytes 0 to i; those short of the n-th lie before it.
        so_far = (self._marks[word] >> np.uint64(7)) * _ONES
        reached = np.bitwise_count(((so_far | _HIGH) - nth * _ONES) & _HIGH).astype(np.int64)
        return np.where(units > 0, word * 8 + 8 - reached + 1 - self._starts, 0)


def _cuts(text: Column, first: Column, second: Column) -> Column:
    """Struct of ``n`` units and the bytes before the cuts after ``first`` and ``second`` modulo n + 1 units."""
    @F.arrow_udf("struct<n: long, low: int, high: int>")
    def cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        units = Units(data, offsets[1:] - offsets[0])
        at = [units.bytes_of(h.to_numpy() % (units.counts + 1)) for h in (one, two)]
        return pa.StructArray.from_arrays(
            [pa.array(units.counts), pa.array(np.minimum(*at), pa.int32()), pa.array(np.maximum(*at), pa.int32())],
            ["n", "low", "high"])
    return cuts(text, first, second)


def fill_in_middle(docs: DataFrame, *, seed: int = 1, share: int = 90, suffix_first: int = 20) -> DataFrame:
    """The columns of ``docs`` and a struct ``fim``: ``n`` (units), ``form``, ``prefix``, ``middle`` and ``output``.

    Of 100 documents about ``share`` are rearranged: ``suffix_first`` percent of
    these as suffix, prefix, middle (form ``spm``), the others as prefix,
    suffix, middle (``psm``).  The rest stays ``plain``, as do empty texts and
    those that hold a mark; their ``prefix`` and ``middle`` are null.  Null
    texts count as empty, and all rows without a ``doc_id`` get the same draws.
    A column named ``fim`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    raw, cut = text.cast("binary"), F.col("fim.cut")
    part = lambda start, length: F.substring(raw, start + 1, length).cast("string")
    whole = (text == "") | (draws[2] % 100 >= share)
    for mark in MARKS:
        whole |= text.contains(mark)
    form = F.when(whole, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    prefix, middle = part(F.lit(0), cut["low"]), part(cut["low"], cut["high"] - cut["low"])
    suffix = part(cut["high"], F.octet_length(text) - cut["high"])
    p, s, m = MARKS
    moved = F.col("fim.form") != "plain"
    return (
        docs.drop("fim").withColumn("fim", F.struct(_cuts(text, *draws[:2]).alias("cut"), form.alias("form")))
        .withColumn("fim", F.struct(
            cut["n"].alias("n"), "fim.form", F.when(moved, prefix).alias("prefix"), F.when(moved, middle).alias("middle"),
            F.when(~moved, text).when(F.col("fim.form") == "psm", F.concat(F.lit(p), prefix, F.lit(s), suffix, F.lit(m), middle))
            .otherwise(F.concat(F.lit(s), suffix, F.lit(p), prefix, F.lit(m), middle)).alias("output")))
    )


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "|".join(MARKS))
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))
