"""Token ids of whole texts, encoded a batch at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Text bytes that are encoded together; a longer document is encoded on its own.
BATCH_BYTES = 4 << 20
#: Words of lower-case Latin letters, which may end in punctuation, and that punctuation.
_PLAIN, _ENDS = r"^[a-zß-öø-ÿ]+[.,;:!?]*$", ".,;:!?"


class Encoder:
    """Token ids by word, remembered between batches and tasks.

    The tokenizer must drop white space, ignore case, split letters from
    punctuation and mark the last token of a word with ``word_end``: then the
    ids of a text are those of its lower-cased words.  Each distinct word of a
    batch is looked up once.  Two generations of words are kept: when the
    younger holds ``most_words``, it becomes the older one, and of that only
    words met again stay.
    """

    def __init__(self, tokenizer_file: str, most_words: int = 150_000, mark: str = "|", word_end: str = "</w>"):
        self._any = Tokenizer.from_file(tokenizer_file)
        # Plain words need no normalising and no pattern to split them.
        self._letters = Tokenizer(self._any.model)
        self._letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._any.get_vocab()
        self._is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._is_last[[i for token, i in vocabulary.items() if token.endswith(word_end)]] = True
        self._younger: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._most, self._mark = most_words, mark
        (self._mark_id,) = self._encode(self._any, mark)

    @staticmethod
    def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray, gap: int) -> None:
        """Remember the ids of words that were encoded together, with ``gap`` ids between two words."""
        data, ends = ids.tobytes(), (4 * ends).tolist()
        starts = [0, *(end + 4 * gap for end in ends[:-1])]
        self._younger.update(zip(words, [data[a:b] for a, b in zip(starts, ends)], strict=True))

    def _learn(self, words: list[str]) -> None:
        table = pa.array(words, pa.string())
        is_plain = pc.match_substring_regex(table, _PLAIN)
        plain, others = table.filter(is_plain), set(table.filter(pc.invert(is_plain)).to_pylist())
        stems = pc.utf8_rtrim(plain, _ENDS)
        ended = pc.not_equal(plain, stems)
        ended = list(zip(plain.filter(ended).to_pylist(), stems.filter(ended).to_pylist()))
        letters = [s for s in stems.unique().to_pylist() if s not in self._younger]
        others |= {word[len(stem):] for word, stem in ended}
        for at in range(0, len(letters), 10_000):
            part = letters[at:at + 10_000]
            ids = self._encode(self._letters, " ".join(part))
            self._keep(part, ids, np.flatnonzero(self._is_last[ids]) + 1, 0)
        for word in (w for w in others if self._mark in w):
            self._younger[word] = self._encode(self._any, word).tobytes()
        marked = [w for w in others if self._mark not in w]
        for at in range(0, len(marked), 10_000):
            part = marked[at:at + 10_000]
            ids = self._encode(self._any, f" {self._mark} ".join([*part, ""]))
            self._keep(part, ids, np.flatnonzero(ids == self._mark_id), 1)
        for word, stem in ended:
            self._younger[word] = self._younger[stem] + self._younger[word[len(stem):]]

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if len(self._younger) > self._most:
            self._younger, self._older = {}, self._younger
        found = list(map(self._younger.get, words))
        new = [word for word, ids in zip(words, found) if ids is None]
        if not new:
            return found
        known = {word: ids for word, ids in zip(new, map(self._older.get, new)) if ids is not None}
        self._younger.update(known)
        self._learn([word for word in new if word not in known])
        return list(map(self._younger.__getitem__, words))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, each closed by ``end_id``, and where each text ends.

        A null or empty text is ``end_id`` alone.
        """
        # These functions know ASCII only, which is what separates words here.
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        ids = [*self._ids_of(coded.dictionary.to_pylist()), np.array([end_id], "<u4").tobytes()]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        ends = words.offsets.to_numpy()[1:].astype(np.int64) - words.offsets[0].as_py()
        order = np.insert(coded.indices.to_numpy(), ends, len(ids) - 1)
        counts = lengths[order]
        after = np.cumsum(counts)
        at = np.repeat(starts[order] - (after - counts), counts) + np.arange(counts.sum())
        return np.frombuffer(b"".join(ids), "<u4")[at], after[ends + np.arange(len(ends))]


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encoder:
    """The encoder of this Python worker."""
    return Encoder(tokenizer_file)


def parts(batch: pa.RecordBatch, column: str, most: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose ``column`` (strings) takes at most ``most`` bytes (``BATCH_BYTES``), or of one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + (most or BATCH_BYTES), side="right")))
        yield batch.slice(start, stop - start)
        start = stop
