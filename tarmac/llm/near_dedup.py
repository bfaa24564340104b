"""Groups of near-duplicate texts from bottom-k sketches.

A text's sketch is the ``SKETCH`` smallest hashes of its shingle set, all from
one hash function.  Texts with equal sets are represented by one of them.
Inverted lists of the sketch values then generate overlaps: of a sketch only
the values with the shortest lists are used, as many as are needed for two
similar texts to share ``SHARED`` of them.  Candidate pairs pass an estimate
from the sketch of their union and are then verified on the full sets.

Groups are the connected components of verified links, so pairs inside a group
that is already connected are never needed.  Every text is first compared with
one central member of each of its lists only.  What
these links leave apart is then compared in full: texts near a large connected
group with each other and all its members, in blocks, and the rest pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import frees_memory
from tarmac.llm.shingles import shingle_set
from tarmac.operators.components import connected_components

#: Values in a sketch.
SKETCH = 64
#: List values that a candidate pair shares.
SHARED = 4
#: Standard errors that a sketch estimate may fall short by.
ERRORS = 6
#: Connected groups from this size on are compared in blocks.
LARGE = 64
#: Texts in each of the two sides of a block.
BLOCK = 1000
#: An id list up to this many rows is sent to every executor to pick texts; a longer one is joined by shuffling.
BROADCAST_IDS = 2_000_000


def _sketches(size: int):
    @frees_memory
    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "digest", "sketch"])
    return sketches


def _full_sets(size: int):
    @frees_memory
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(t, size) for t in part["text"].cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "set"])
    return full_sets


def _least_overlap(n: Column, similarity: float) -> Column:
    """Sketch values that two texts of the given similarity share at least, one having ``n`` shingles.

    Sketches that hold the whole union share all that the texts have in
    common.  Others are a random draw without return from the union, of at
    most ``n / similarity``.  Which of the two holds depends on the other text.
    """
    mean, spread = similarity * SKETCH, SKETCH * similarity * (1 - similarity)
    drawn = mean - ERRORS * F.sqrt(spread * (1 - SKETCH * similarity / F.greatest(n, F.lit(mean)))) - 1
    return F.greatest(F.least(F.ceil(n * similarity - 1e-9), F.floor(drawn)), F.lit(1)).cast("int")


def _list_values(texts: DataFrame, similarity: float) -> DataFrame:
    """``(id, n, common, own_class, values)``: the sketch values of each text that can lead to a similar one.

    ``common`` is higher for texts whose values many share.  Texts stay in one
    row until lists are needed, so that labels are joined by text, not by value.
    """
    entries = texts.select("id", "n", F.explode("sketch").alias("value"))
    lengths = entries.groupBy("value").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    held = (
        # Each text's values come from all over: plain rows are smaller to move than lists of one.
        entries.join(lengths, "value").repartition("id").groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("length", "value"))).alias("v"),  # at most SKETCH values
             F.sum("length").alias("common"))
    )
    least = _least_overlap(F.col("n"), similarity)
    # Values found in one text only come first in the order, but need no entry.
    use = F.size("v") - least + F.least(least, F.lit(SHARED))
    size_class = F.floor(F.log("n") / F.log(F.lit(1 / similarity)) + 1e-9).cast("int")
    return held.filter(use > 0).select(
        "id", "n", "common", size_class.alias("own_class"), F.slice("v.value", 1, use).alias("values"))


def _entries(texts: DataFrame, *steps: int) -> DataFrame:
    """The inverted lists, keyed by ``value`` and ``size_class``.

    Similar texts are of the same or of neighbouring size classes.  A text
    stands in the lists of the classes that lie ``steps`` from its own.
    """
    classes = F.array(*[F.col("own_class") + step for step in steps])
    return texts.withColumn("value", F.explode("values")).withColumn("size_class", F.explode(classes)).drop("values")


def _shared_enough(met: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)`` for texts x and y that met in enough lists to be similar."""
    enough = F.least(*[_least_overlap(F.col(f"{s}.n"), similarity) for s in "xy"], F.lit(SHARED))
    return (
        met.filter(F.least("x.n", "y.n") >= similarity * F.greatest("x.n", "y.n") - 1e-9)
        .groupBy(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .agg(F.count(F.lit(1)).alias("shared"), F.max(enough).alias("enough"))
        .filter("shared >= enough").select("a", "b")
    )


def _central_candidates(texts: DataFrame, similarity: float) -> DataFrame:
    """Candidate pairs of each text and the one in its list whose values are the most common.

    In a group of copies, that is a text with few edits of its own.
    """
    key = ["value", "size_class"]
    central = _entries(texts, 0).groupBy(*key).agg(F.max(F.struct("common", "id", "n")).alias("y")).withColumn(
        "size_class", F.explode(F.array("size_class", F.col("size_class") - 1)))
    met = _entries(texts, 0).select(*key, F.struct("id", "n").alias("x")).join(central, key)
    return _shared_enough(met.filter("x.id != y.id"), similarity)


def _candidates(texts: DataFrame, similarity: float) -> DataFrame:
    """Candidate pairs of texts from different groups (``label``) that have not met near a large one (``near``)."""
    key, text = ["value", "size_class"], F.struct("id", "n", "label", "own_class", "near")
    met = _entries(texts, 0, 1).select(*key, text.alias("x")).join(_entries(texts, 0).select(*key, text.alias("y")), key)
    return _shared_enough(met.filter(
        (F.col("x.label") != F.col("y.label")) & ((F.col("x.own_class") < F.col("y.own_class")) | (F.col("x.id") < F.col("y.id")))
        & ~F.coalesce(F.arrays_overlap("x.near", "y.near"), F.lit(False))), similarity)


def _sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``(id, set)``: the full shingle sets of the documents listed in ``ids.doc_id`` (distinct)."""
    ids = ids.checkpoint()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return docs.select("doc_id", "text").join(ids, "doc_id").mapInArrow(_full_sets(size), "id long, set array<long>")


def _links_in_block(percent: int):
    def links(block: pa.Table) -> pa.Table:
        """For each text of side x its links to others of that kind on side y and the best one to a group member."""
        ids, is_x, member = (block[c].to_numpy() for c in ("id", "is_x", "member"))
        sets = [s.values.to_numpy() for s in block["set"]]
        ys = np.flatnonzero(~is_x)
        found: list[tuple[int, int]] = []
        if len(ys):
            values = np.concatenate([sets[y] for y in ys])
            sizes = np.array([len(sets[y]) for y in ys])
            order = np.argsort(values, kind="stable")
            values, owners = values[order], np.repeat(np.arange(len(ys)), sizes)[order]
            for x in np.flatnonzero(is_x):
                low, high = (np.searchsorted(values, sets[x], side) for side in ("left", "right"))
                hits = np.repeat(low - np.append(0, np.cumsum(high - low)[:-1]), high - low) + np.arange((high - low).sum())
                common = np.bincount(owners[hits], minlength=len(ys))
                union = sizes + len(sets[x]) - common
                linked = 100 * common >= percent * union
                best = np.argmax(np.where(member[ys], common / union, -1))
                found += [(ids[x], ids[ys[y]]) for y in np.flatnonzero(linked & ~member[ys] & (ids[ys] < ids[x]))]
                if member[ys[best]] and linked[best]:
                    found.append((ids[x], ids[ys[best]]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})
    return links


def _near_large(named: DataFrame, similarity: float) -> DataFrame:
    """``(id, target, y_count)``: texts that share enough list values with a larger group than their own."""
    key = ["value", "size_class"]
    present = _entries(named.filter("members > 0"), -1, 0, 1).select(
        *key, F.col("label").alias("target"), F.col("members").alias("y_count")).distinct()
    return (
        _entries(named, 0).join(present, key)
        .filter("label != target AND (members < y_count OR members = y_count AND label > target)")
        .groupBy("id", "n", "target", "y_count").agg(F.count(F.lit(1)).alias("shared"))
        .filter(F.col("shared") >= F.least(_least_overlap(F.col("n"), similarity), F.lit(SHARED)))
        .select("id", "target", "y_count").checkpoint()
    )


def _links_near_large(docs: DataFrame, near: DataFrame, labels: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between texts near the same large group, and at least one to the group for each text that has any."""
    targets = near.groupBy("target", "y_count").agg(F.count(F.lit(1)).alias("x_count")).withColumn(
        "y_count", F.col("x_count") + F.col("y_count")).select(
        "target", *[F.ceil(F.col(f"{s}_count") / BLOCK).cast("int").alias(f"{s}_blocks") for s in "xy"])

    def dealt(texts: DataFrame, own: str, other: str, member: bool) -> DataFrame:
        return texts.join(targets, "target").select(
            "id", "target", F.lit(own == "x").alias("is_x"), F.lit(member).alias("member"),
            F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other))

    near, members = near.select("id", "target"), labels.select(F.col("node").alias("id"), F.col("label").alias("target"))
    sides = dealt(near, "x", "y", False).unionByName(dealt(near, "y", "x", False)).unionByName(
        dealt(members, "y", "x", True)).checkpoint()
    sets = _sets_of(docs, sides.select(F.col("id").alias("doc_id")).distinct(), size)
    return sides.join(sets, "id").groupBy("target", "x", "y").applyInArrow(_links_in_block(percent), "src long, dst long")


def _verified(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    pairs = pairs.checkpoint()
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), size)
    # Sets are sorted by hash, so their first values are the sketches.
    union = F.slice(F.array_sort(F.array_union(F.slice("s", 1, SKETCH), F.slice("t", 1, SKETCH))), 1, SKETCH)
    estimate = F.size(F.array_intersect(F.array_intersect(union, F.slice("s", 1, SKETCH)), F.slice("t", 1, SKETCH)))
    least = percent / 100 - ERRORS * sqrt(percent / 100 * (1 - percent / 100) / SKETCH)
    common = F.size(F.array_intersect("s", "t"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("s")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("set").alias("t")), "b")
        .filter(estimate >= least * F.size(union))
        .filter(100 * common >= percent * (F.size("s") + F.size("t") - common))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Documents are linked when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null
    texts and texts without words are linked with nothing.  ``doc_id`` is an
    integer that names one text; a row whose id is null gets the group of the
    texts equal to its own.
    """
    similarity = percent / 100
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    every = docs.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, digest binary, sketch array<long>"
                            ).checkpoint()
    texts = every.filter("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")).checkpoint()
    texts = _list_values(texts, similarity).checkpoint()
    links = _verified(docs, _central_candidates(texts, similarity), shingle_words, percent).checkpoint()
    labels = connected_components(links).checkpoint()
    large = labels.groupBy("label").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") >= LARGE)
    named = (
        texts.join(labels.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("label", F.coalesce("label", "id")).join(large, "label", "left").fillna(0, ["members"]).checkpoint()
    )
    near = _near_large(named, similarity)
    links = links.unionByName(_links_near_large(docs, near, labels, shingle_words, percent)).checkpoint()
    # Pairs that met in a block are not candidates again.
    rest = named.filter("members = 0").join(near.groupBy("id").agg(F.collect_set("target").alias("near")), "id", "left")
    found = _verified(docs, _candidates(rest, similarity), shingle_words, percent)
    labels = connected_components(links.unionByName(found))
    groups = every.groupBy("digest").agg(F.min("doc_id").alias("id"))
    groups = groups.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "id", F.coalesce("label", "id"))
    return every.select("doc_id", "n_shingles", "digest").join(
        groups.filter("digest IS NOT NULL").select("digest", "id"), "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("id")).alias("component_id"))
