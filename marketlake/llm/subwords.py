"""Subword ids of many texts at once.

``SubwordEncoder`` gives the ids that the ``tokenizers`` library gives for a lower-casing BPE file with word ends, but
encodes each distinct word of a batch once. Words are cut with numpy over the bytes of the whole batch; the merges of
the distinct ones run in ``tiktoken``, whose ranks come from the same file. Texts with characters outside ASCII and
Latin-1 letters, for which normalisation is not a plain lower-casing, go through ``tokenizers`` itself.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pandas as pd

from marketlake.llm.shingles import word_hashes

END_OF_WORD = "</w>"
# Bytes of text whose words are made distinct together. Encoding takes some 25 times as much memory.
BATCH_BYTES = 3 << 20

_OTHER = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]")
# An apostrophe starts a contraction unless it continues a run of punctuation.
_CONTRACTION = re.compile(rb"(?<![!-/:-@\[-`{-~])'(?:s|t|re|ve|m|ll|d)")
_SPACE, _LETTER, _DIGIT, _PUNCTUATION = range(4)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _PUNCTUATION, np.uint8)
    classes[list(b" \t\n\v\f\r")] = _SPACE
    classes[list(b"0123456789")] = _DIGIT
    classes[ord("a"):ord("z") + 1] = classes[ord("A"):ord("Z") + 1] = classes[128:] = _LETTER
    return classes


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level BPE files write for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class SubwordEncoder:
    """Encodes lists of texts with the file at ``path``; special tokens in a text are ordinary text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        self.exact.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.size = max(vocabulary.values()) + 1
        letters, ranks = byte_letters(), {}
        for token, rank in vocabulary.items():
            word = token.removesuffix(END_OF_WORD) if token != END_OF_WORD else token
            if all(c in letters for c in word) and not token.startswith("<|"):
                # A space never occurs inside a word, so it can stand for the end of one.
                ranks[bytes(letters[c] for c in word) + b" " * (word != token)] = rank
        self.merges = tiktoken.Encoding("subwords", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        ends = [v for t, v in vocabulary.items() if t.endswith(END_OF_WORD)]
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[ends] = True
        self.classes = _byte_classes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as int32."""
        found: list[np.ndarray | None] = [None] * len(texts)
        batch, size = [], 0
        for n, text in enumerate(texts):
            if _OTHER.search(text):
                found[n] = np.array(self.exact.encode(text, add_special_tokens=False).ids, np.int32)
                continue
            batch.append(n)
            size += len(text)
            if size >= BATCH_BYTES:
                self._encode_plain(texts, batch, found)
                batch, size = [], 0
        self._encode_plain(texts, batch, found)
        return found

    def _encode_plain(self, texts: list[str], batch: list[int], found: list) -> None:
        if not batch:
            return
        parts = [texts[n].lower().encode() for n in batch]
        joined = b"\n".join(parts) + b"\n"
        data = np.frombuffer(joined, np.uint8)
        kind = self.classes[data]
        edge = np.ones(len(data) + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=edge[1:-1])
        edge[:-1] |= kind == _DIGIT
        if b"'" in joined:
            for match in _CONTRACTION.finditer(joined):
                edge[match.start() + 1:match.end()] = False
                edge[[match.start(), match.end()]] = True
        edges = np.flatnonzero(edge)
        word = np.flatnonzero(kind[edges[:-1]] != _SPACE)
        start, end = edges[word], edges[word + 1]
        codes, _ = pd.factorize(word_hashes(data, start, end - start))
        first = np.zeros(codes.max() + 1 if len(codes) else 0, np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        distinct = b" ".join([joined[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]) + b" "
        ids = np.array(self.merges.encode_ordinary(distinct.decode()) if len(first) else [], np.int32)
        stop = np.flatnonzero(self.ends_word[ids]) + 1
        begin = np.concatenate([[0], stop[:-1]]).astype(np.int64)
        count = (stop - begin)[codes]
        after = np.cumsum(count)
        place = np.arange(after[-1] if len(after) else 0) + np.repeat(begin[codes] - after + count, count)
        limits = np.searchsorted(start, np.cumsum([len(p) + 1 for p in parts]))
        after = np.concatenate([[0], after])
        for n, ids_of in zip(batch, np.split(ids[place], after[limits[:-1]])):
            found[n] = ids_of


@functools.cache
def encoder(path: str) -> SubwordEncoder:
    """One encoder per file and Python worker."""
    return SubwordEncoder(path)
