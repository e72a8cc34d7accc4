"""Hashes of word n-grams for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
_LENGTH = np.uint64(0xD1B54A32D192ED03)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word in a byte array, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data),), "<u8", padded.tobytes(), strides=(1,))
    # The length is spread over all bits, so that it can't cancel out against the bytes.
    hashes = length.astype(np.uint64) * _LENGTH
    todo, at, left = np.arange(len(start)), start, length
    while len(todo):
        mixed = (hashes[todo] ^ (eights[at] & _MASKS[np.minimum(left, 8)])) * _MIX
        hashes[todo] = mixed ^ (mixed >> np.uint64(32))
        more = left > 8
        todo, at, left = todo[more], at[more] + 8, left[more] - 8
    return hashes


def split_words(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts together, the start and end of each word in them, and how many words come before each text."""
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    space = np.concatenate([[True], _SPACE[data]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    limits = np.cumsum([0] + [len(p) + 1 for p in parts])
    return data, start, end, np.searchsorted(start, limits)


def shingle_hashes(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``words`` words, text after text, and the number of them in each text.

    A shorter text is one shingle as a whole, so every text has at least one. Words are what ASCII white space
    separates.
    """
    data, start, end, first = split_words([t.encode(errors="replace") for t in texts])
    hashes = word_hashes(data, start, end - start)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    rolled = np.zeros(len(hashes), np.uint64)
    for n in range(words):
        rolled = (rolled ^ padded[n:n + len(hashes)]) * _MIX
        rolled ^= rolled >> _SHIFT
    parts, counts = [], np.maximum(np.diff(first) - (words - 1), 1)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            parts.append(rolled[a:b - words + 1])
            continue
        whole = np.uint64(b - a)
        with np.errstate(over="ignore"):
            for h in hashes[a:b]:
                whole = (whole ^ h) * _MIX
                whole ^= whole >> _SHIFT
        parts.append(np.array([whole], np.uint64))
    return (np.concatenate(parts) if parts else np.empty(0, np.uint64)), counts
