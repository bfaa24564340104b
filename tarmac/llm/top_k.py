"""Exact top-k search by inner product over integer vectors.

Each vector is summarised at several resolutions by the mean and the deviation
of its segments.  For vectors q and x these give a lower bound of the distance
|q - x|, and with the norms an upper bound of the inner product.  Coarse to
fine, candidates that cannot reach a query's k-th best score so far drop out,
and exact scores are computed for the rest.

Queries and candidates meet in blocks of bounded size, each pair of blocks in
a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries and candidates in a block.
QUERIES, CANDIDATES = 1024, 4096
#: Segments per vector at each resolution.
SEGMENTS = (1, 4, 16)


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled segment means and deviations; the product of two summaries bounds the inner product from above."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    means = [p.mean(axis=1) for p in parts]
    return np.stack([m * np.sqrt(p.shape[1]) for m, p in zip(means, parts)]
                    + [np.sqrt(((p - m[:, None]) ** 2).sum(axis=1)) for m, p in zip(means, parts)], axis=1)


def open_pairs(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which of the vectors can reach a product of ``least[i]`` with query i, by bounds from coarse to fine.

    Vectors that are out for all queries are left out of the finer rounds.
    """
    open_, left = np.ones((len(queries), len(vectors)), bool), np.arange(len(vectors))
    for segments in SEGMENTS:
        bound = _summary(queries, segments) @ _summary(vectors[left], segments).T
        open_[:, left] &= bound * (1 + 1e-9) + np.abs(bound).max() * 1e-9 + 1e-6 >= least[:, None]
        left = left[open_[:, left].any(axis=0)]
        if not len(left):
            break
    return open_


def _exact(queries: np.ndarray, vectors: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Integer inner products of the ``wanted`` pairs; floating point is used only where it is exact."""
    if wanted.mean() < 0.1:
        scores = np.zeros(wanted.shape, np.int64)
        for row in np.flatnonzero(wanted.any(axis=1)):
            scores[row, wanted[row]] = vectors[wanted[row]] @ queries[row]
        return scores
    # One multiplication of matrices is faster than many rows of their own.
    most = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if most < 2.0 ** 53:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _search_block(k: int):
    def search(block: pa.Table) -> pa.Table:
        is_query = block["is_query"].to_numpy()
        ids, least = block["vec_id"].to_numpy(), block["least"].fill_null(np.iinfo(np.int64).min).to_numpy()
        # Vectors of a block have the same length.
        vectors = block["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        q, x = order[is_query[order]], order[~is_query[order]]
        found = []
        if len(q) and len(x):
            open_ = open_pairs(vectors[q], vectors[x], least[q].astype(float)) & (ids[q][:, None] != ids[x][None, :])
            scores = _exact(vectors[q], vectors[x], open_)
            open_ &= scores >= least[q][:, None]
            for row in np.flatnonzero(open_.any(axis=1)):
                at = np.flatnonzero(open_[row])
                at = at[np.argsort(-scores[row, at], kind="stable")[:k]]
                found.append((np.full(len(at), ids[q[row]]), ids[x[at]], scores[row, at]))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return search


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products with other vectors.

    ``vectors`` has ``vec_id`` (integer, unique) and ``v`` (array of long).
    Ties go to the smaller ``vec_id``.  Null ids or vectors take no part, nor
    do vectors that are empty or hold a null; only vectors of equal length are compared.  Products
    must fit into 64 bits.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull())
    rows = vectors.filter(usable).select(
        F.col("vec_id").cast("long"), "v", F.size("v").alias("d"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    asked, held = rows.agg(F.count_if("is_query"), F.count(F.lit(1))).first()
    q_blocks, x_blocks = max(1, -(-asked // QUERIES)), max(1, -(-held // CANDIDATES))
    place = F.xxhash64("vec_id")
    queries = rows.filter("is_query").withColumn("q", F.pmod(place, F.lit(q_blocks)).cast("int"))
    candidates = rows.withColumn("is_query", F.lit(False)).withColumn("x", F.pmod(place, F.lit(x_blocks)).cast("int"))

    def search(asking: DataFrame, others: DataFrame) -> DataFrame:
        both = asking.select("d", "q", "x", "vec_id", "v", "is_query", "least").unionByName(
            others.select("d", "q", "x", "vec_id", "v", "is_query", F.lit(None).cast("long").alias("least")))
        return both.groupBy("d", "q", "x").applyInArrow(_search_block(k), "query_id long, vec_id long, score long")

    # One block of candidates gives each query a first k-th best score.
    first = search(queries.withColumn("x", F.col("q") % x_blocks).withColumn("least", F.lit(None).cast("long")),
                   candidates.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
                   .filter(F.col("q") % x_blocks == F.col("x")))
    least = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= k).select(F.col("query_id").alias("vec_id"), "least")
    found = search(
        queries.join(least, "vec_id", "left").withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(x_blocks - 1)))),
        candidates.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def quantised(embedding: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if any component is null, infinite or not a number."""
    usable = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))
