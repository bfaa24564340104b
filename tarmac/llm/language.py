"""Languages of texts and of the spans inside mixed texts.

A word's script first narrows the languages it can belong to; character
trigrams then score it in each of these, and a Viterbi pass over the whole
text finds the most likely sequence of languages, where every switch costs a
penalty.  The text's language is the one most of its letters are in.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import labelled_texts

#: First code points of script ranges, in order, with the script that starts there.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other Indic"), (0x0E00, "Thai"),
    (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "other"),
    (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"),
]
_STARTS, _NAMES = [s for s, _ in SCRIPTS], sorted({n for _, n in SCRIPTS})
_LETTERS = re.compile(r"[^\W\d_]+")
_BITS = 16
#: A text without letters.
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigram slots, and of scripts, per language (rows)."""

    languages: tuple[str, ...]
    slots: np.ndarray
    scripts: np.ndarray


def script(word: str) -> int:
    """Index of the script that a word's first letter belongs to."""
    return _NAMES.index(SCRIPTS[bisect_right(_STARTS, ord(word[0])) - 1][1])


def _trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash slot of each trigram of the lower-cased words, spaces around them included, and its word's index."""
    codes = np.frombuffer(f" {' '.join(words)} ".lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77C2B2AE63) + codes[2:]
    inside = codes[1:-1] != 32
    slots = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)
    return slots[inside].astype(np.int64), np.cumsum(codes == 32)[1:-1][inside] - 1


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, language in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            if words := _LETTERS.findall(text):
                counts = held.setdefault(language, np.zeros((1 << _BITS) + len(_NAMES), np.int64))
                counts[:1 << _BITS] += np.bincount(_trigrams(words)[0], minlength=1 << _BITS)
                counts[1 << _BITS:] += np.bincount([script(w) for w in words], minlength=len(_NAMES))
    for language, counts in held.items():
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at), pa.array(counts[at])],
                                         ["language", "slot", "n"])


def fit(docs: DataFrame, labelled: DataFrame, *, language: str = "lang", max_rows: int = 10_000) -> LanguageModel:
    """Learn from the texts of at most ``max_rows`` rows of ``labelled`` (``doc_id`` and the language column).

    The model holds 65,536 trigram slots for each language found there.
    """
    counts = (
        labelled_texts(docs, labelled, language, max_rows, "string").coalesce(8)
        .mapInArrow(_count, "language string, slot long, n long").groupBy("language", "slot").agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(counts["language"].to_pylist()))
    table = np.zeros((len(languages), (1 << _BITS) + len(_NAMES)))
    rows = [languages.index(x) for x in counts["language"].to_pylist()]
    table[rows, counts["slot"].to_numpy()] = counts["n"].to_numpy()
    slots, scripts = table[:, :1 << _BITS] + 0.1, table[:, 1 << _BITS:]
    return LanguageModel(tuple(languages), np.log(slots / slots.sum(axis=1, keepdims=True)).astype(np.float32),
                         scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1))


class _WordScores:
    """Scores by word, one row each; languages that hardly use a word's script are ruled out."""

    def __init__(self, model: LanguageModel, most_words: int = 500_000):
        self._model, self._most = model, most_words
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((0, len(model.languages)), np.float32)
        self._barred = np.where(model.scripts >= 0.001, 0, -1000).astype(np.float32).T
        self._barred[(self._barred < 0).all(axis=1)] = 0

    def of(self, texts: list[list[str]]) -> np.ndarray:
        if len(self._rows) > self._most:
            self._rows, self._scores = {}, self._scores[:0]
        if new := list(set().union(*texts).difference(self._rows)):
            slots, owners = _trigrams(new)
            scores = np.stack([np.bincount(owners, table[slots], len(new)) for table in self._model.slots], axis=1)
            scores += self._barred[[script(w) for w in new]]
            self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new))))
            self._scores = np.concatenate([self._scores, scores.astype(np.float32)])
        return self._scores[np.fromiter((self._rows[w] for t in texts for w in t), np.int64)]


def best_paths(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Language index per word: for each text the sequence with the highest sum of scores less switching penalties.

    The words of all texts stand one after another in ``scores``; step t of
    the recursion handles word t of every text that has one.
    """
    order = np.argsort(-lengths, kind="stable")
    at = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    total, own = scores[at], np.arange(scores.shape[1], dtype=np.int16)
    came = np.zeros(scores.shape, np.int16)
    for t in range(1, len(active)):
        now, here = total[:active[t]], at[:active[t]] + t
        best = now.argmax(axis=1)
        switched = now.max(axis=1)[:, None] - penalty
        came[here] = np.where(now >= switched, own, best[:, None])
        total[:active[t]] = np.maximum(now, switched) + scores[here]
    path, state = np.zeros(len(scores), np.int16), total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        here = at[:active[t]] + t
        path[here] = state[:active[t]]
        state[:active[t]] = came[here, state[:active[t]]]
    return path


def identify(text: Column, model: LanguageModel, *, penalty: float = 12.0) -> Column:
    """Struct of ``lang``, ``score`` (share of letters in that language) and ``spans`` of a text.

    A span has ``lang``, ``start`` and ``end`` (character offsets); spans meet
    where a word of another language starts.  Null texts and texts without a
    letter are ``und`` with score 0 and no spans.
    """
    span = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def spans_of(value: str, path: np.ndarray) -> list[dict]:
        turns = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist()]
        starts = [0]
        if len(turns) > 1:
            places = [m.start() for m in _LETTERS.finditer(value)]
            starts += [places[t] for t in turns[1:]]
        return [{"lang": model.languages[path[t]], "start": a, "end": b}
                for t, a, b in zip(turns, starts, [*starts[1:], len(value)])]

    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<lang: string, start: int, end: int>>>")
    def languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        memory = _WordScores(model) if model.languages else None
        for batch in batches:
            values = batch.to_pylist()
            texts = [_LETTERS.findall(v) if v and memory else [] for v in values]
            texts = [t if any(c.isalpha() for w in t for c in w) else [] for t in texts]
            lengths = np.array([len(t) for t in texts])
            found = [i for i, t in enumerate(texts) if t]
            lang, score, spans = [UNDETERMINED] * len(values), np.zeros(len(values)), [[] for _ in values]
            if found:
                path = best_paths(memory.of([texts[i] for i in found]), lengths[found], penalty)
                letters = np.fromiter((len(w) for i in found for w in texts[i]), np.int64)
                start = 0
                for i in found:
                    own = slice(start, start := start + lengths[i])
                    share = np.bincount(path[own], letters[own])
                    lang[i], score[i] = model.languages[share.argmax()], share.max() / share.sum()
                    spans[i] = spans_of(values[i], path[own])
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(spans, span)],
                                             ["lang", "score", "spans"])
    return languages(text)
