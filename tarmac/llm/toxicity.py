"""Toxicity scores from a linear classifier over character n-grams.

Training follows the naive-Bayes-weighted linear model: every n-gram
gets the log-ratio of its frequency in toxic and in clean documents, a
document's features are the n-grams it holds scaled by those ratios, and a
regularised logistic regression is fitted on them.  N-grams whose ratio is
within chance are left out, so long clean texts do not add up noise.

N-grams are told apart by 64-bit hashes: with fewer bits a long text would hit
weighted n-grams that it does not hold.  Counting, selection and feature
extraction run in Spark over a bounded sample of labelled texts; what reaches
the driver is the selected n-grams and those of them in each sampled document.
Scoring reads every text whole, in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import frees_memory, labelled_texts

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: N-grams that a counting task holds before it passes on their counts.
_HELD = 2_000_000
#: Characters of a text that are hashed at a time.
_WINDOW = 1 << 16


@dataclass(frozen=True)
class ToxicityModel:
    """``weights[i]`` is the weight of the n-gram with the hash ``grams[i]`` (ascending); ``bias`` the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float
    sizes: tuple[int, int]


def ngram_hashes(text: str, sizes: tuple[int, int]) -> Iterator[np.ndarray]:
    """64-bit hashes of all character n-grams of a text, lower-cased and padded with a space, window by window."""
    text = f" {text.lower()} "
    for at in range(0, max(len(text) - sizes[0] + 1, 1), _WINDOW):
        # Windows overlap, so that every n-gram starts in one and lies in it whole.
        codes = np.frombuffer(text[at:at + _WINDOW + sizes[1] - 1].encode("utf-32-le", "surrogatepass"), "<u4").astype(
            np.uint64) + np.uint64(1)
        rolling = codes
        for n in range(2, min(sizes[1], len(codes)) + 1):
            rolling = rolling[:-1] * _MULTIPLIER + codes[n - 1:]
            if n >= sizes[0]:
                starts = rolling[:_WINDOW]
                yield ((starts ^ (starts >> np.uint64(29))) * _MULTIPLIER).view(np.int64)


def _places(grams: np.ndarray, sizes: tuple[int, int]):
    """A function that tells where the n-grams of a text stand in ``grams``, each place once."""
    # Most n-grams are ruled out by their first bits.
    slots = np.zeros(1 << 18, bool)
    slots[grams.view(np.uint64) >> np.uint64(46)] = True

    def places(text: str) -> np.ndarray:
        found = [np.zeros(0, np.int64)]
        for own in ngram_hashes(text, sizes) if len(grams) else ():
            own = own[slots[own.view(np.uint64) >> np.uint64(46)]]
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            found.append(at[grams[at] == own])
        return np.unique(np.concatenate(found))
    return places


def _count(sizes: tuple[int, int]):
    def counted(held: list[np.ndarray], toxic: bool) -> Iterator[pa.RecordBatch]:
        grams, docs = np.unique(np.concatenate(held), return_counts=True)
        for at in range(0, len(grams), 50_000):
            part, none = docs[at:at + 50_000], np.zeros(len(grams[at:at + 50_000]), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (grams[at:at + 50_000], part if toxic else none, none if toxic else part)],
                ["gram", "toxic", "clean"])

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bool, list[np.ndarray]] = {True: [], False: []}
        size = 0
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                own = np.unique(np.concatenate([np.zeros(0, np.int64), *ngram_hashes(text.as_py(), sizes)]))
                held[label.as_py() > 0].append(own)
                size += len(own)
                if size >= _HELD:
                    yield from flushed(held)
                    size = 0
        yield from flushed(held)

    def flushed(held: dict[bool, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for toxic, own in held.items():
            if own:
                yield from counted(own, toxic)
                own.clear()
    return count


def _features(grams: np.ndarray, sizes: tuple[int, int]):
    @frees_memory
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _places(grams, sizes)
        for batch in batches:
            rows = [places(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(rows, pa.list_(pa.int32()))],
                                             ["label", "features"])
    return features


def _fit_logistic(rows: list[np.ndarray], y: np.ndarray, scale: np.ndarray, l2: float, steps: int):
    """Weights and bias of an L2-regularised logistic regression on sparse rows (Adam, full batch)."""
    # A part of the rows at a time, so that what a step computes stays small.
    ends = np.cumsum([len(r) for r in rows])
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1], 500_000), side="right"))
    parts = [(slice(a, b), np.concatenate(rows[a:b]), np.repeat(np.arange(b - a, dtype=np.int32), [len(r) for r in rows[a:b]]))
             for a, b in zip(cuts, [*cuts[1:], len(rows)])]
    w = np.append(np.zeros(len(scale)), np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error, slope, scaled = 1 / (1 + np.exp(-w[-1])) - y, np.zeros(len(scale)), scale * w[:-1]
        for docs, col, row in parts:
            margin = np.bincount(row, scaled[col], docs.stop - docs.start) + w[-1]
            error[docs] = 1 / (1 + np.exp(-np.clip(margin, -40, 40))) - y[docs]
            slope += np.bincount(col, error[docs][row], len(scale))
        slope = np.append(scale * slope / len(y) + l2 * w[:-1], error.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        rate = 0.05 * (1 - step / (steps + 1))
        w = w - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", max_rows: int = 16_000,
        sizes: tuple[int, int] = (4, 7), min_docs: int = 4, min_z: float = 5.0, l2: float = 1e-4,
        steps: int = 200) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents (see ``labelled_texts``).

    ``min_docs`` and ``min_z`` set the evidence an n-gram needs: documents
    holding it, and standard errors between its share of toxic documents and
    chance, by the likelihood ratio, which also holds for n-grams that one
    class lacks.  Without
    labelled rows, or with one class only, the model scores every text with
    the smoothed share of toxic labels.
    """
    sample = labelled_texts(docs, labels, label, max_rows)
    toxic, total = sample.agg(F.count(F.when(F.col("label") > 0, 1)), F.count("*")).first()
    clean = total - toxic
    bias, none = float(np.log((toxic + 1) / (clean + 1))), np.zeros(0, np.int64)
    if not toxic or not clean:
        return ToxicityModel(none, none, min(bias, -0.1), sizes)
    p, q = F.col("toxic"), F.col("clean")

    def surplus(held: Column, share: float) -> Column:
        # The logarithm of zero is null.
        return F.coalesce(held * F.log(held / ((p + q) * share)), F.lit(0.0))

    chosen = (
        sample.coalesce(8).mapInArrow(_count(sizes), "gram long, toxic long, clean long")
        .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((p + q >= min_docs) & (2 * (surplus(p, toxic / total) + surplus(q, clean / total)) >= min_z ** 2))
        .select("gram", (F.log((p + 0.5) / (toxic + 1)) - F.log((q + 0.5) / (clean + 1))).alias("ratio"))
        .toArrow().sort_by("gram")
    )
    grams, ratio = chosen["gram"].to_numpy(), chosen["ratio"].to_numpy()
    if not len(grams):
        return ToxicityModel(none, none, bias, sizes)
    rows = sample.mapInArrow(_features(grams, sizes), "label double, features array<int>").toArrow()
    found = [r.values.to_numpy() if r.is_valid else np.zeros(0, np.int32) for r in rows["features"]]
    w, bias = _fit_logistic(found, (rows["label"].to_numpy() > 0).astype(float), ratio, l2, steps)
    return ToxicityModel(grams, w * ratio, bias, sizes)


def score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic.  Null counts as empty, and an empty text gets the bias alone."""
    @F.arrow_udf("double")
    @frees_memory
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        places = _places(model.grams, model.sizes)
        for texts in batches:
            sums = np.full(len(texts), model.bias)
            for i, value in enumerate(texts):
                sums[i] += model.weights[places(value.as_py() or "")].sum()
            yield pa.array(1 / (1 + np.exp(-np.clip(sums, -40, 40))))
    return toxicity(text)
