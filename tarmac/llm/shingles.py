"""Hashed words and word shingles of whole texts, computed without a loop over words."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: Bytes of a text that are hashed at a time; longer words are hashed on their own.
_WINDOW = 1 << 16
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(b" \t\n\x0b\f\r")] = False
#: A number for every byte value, and the powers of an odd number with their inverses modulo 2**64.
_VALUES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_POWERS = np.cumprod(np.full(_WINDOW, _STEP))
_INVERSES = np.cumprod(np.full(_WINDOW, np.uint64(pow(int(_STEP), -1, 1 << 64))))


def word_hashes(text: bytes | None) -> np.ndarray:
    """Unsigned 64-bit hashes of the words of a UTF-8 text, in order.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A word's hash is the sum of its bytes' numbers times rising
    powers, taken from running sums over the text.
    """
    text = (text or b"").lower()
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_IS_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):
        at = starts[first]
        last = np.searchsorted(ends, at + _WINDOW, side="right")
        if last > first:
            sums = np.append(np.uint64(0), np.cumsum(_VALUES[data[at:ends[last - 1]]] * _POWERS[:ends[last - 1] - at]))
            a, b = starts[first:last] - at, ends[first:last] - at
            hashes[first:last] = (sums[b] - sums[a]) * _INVERSES[a]
        first = max(last, first + 1)
    for long in np.flatnonzero(ends - starts > _WINDOW // 2):
        hashes[long] = xxhash.xxh3_64_intdigest(text[starts[long]:ends[long]])
    return (hashes ^ (hashes >> np.uint64(31))) * _MIX


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles of a UTF-8 text.

    A text with fewer words is one shingle, one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return np.zeros(0, np.int64)
    size = min(size, len(hashes))
    rolled = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * _STEP + hashes[i:len(hashes) - size + 1 + i]
    rolled = (rolled ^ (rolled >> np.uint64(31))) * _MIX
    return np.unique((rolled ^ (rolled >> np.uint64(30))).view(np.int64))
