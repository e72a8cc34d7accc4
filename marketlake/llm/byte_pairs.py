"""Encoding texts with a byte-level BPE file, and decoding them again.

Merging bytes pair by pair is slow, but its result is easy to check: a row of tokens is what merging gives exactly when
each pair of neighbours is what merging gives for the two together. So the longest known token is taken at each place
first, all pairs of neighbours in a batch are checked at once, and only words with a failing pair are merged for real.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.subwords import byte_letters

# How byte-level files cut a text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters of text whose words are made distinct together; bounds the memory of a batch.
BATCH = 4 << 20
# Words whose tokens a worker remembers, and the bytes up to which words are merged many at a time.
REMEMBERED = 1 << 19
SHORT = 64
NEVER = np.int64(1) << 62


class BytePairs:
    """The vocabulary and merges of one file.

    A token's age is the number of the merge that made it, -1 for single bytes. Parts of a token are older than it is.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        vocabulary = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, number in vocabulary.items():
            self.bytes[number] = bytes(letters[c] for c in token)
        for token, number in self.special.items():
            self.bytes[number] = token.encode()
        self.single = {self.bytes[n][0]: n for n in vocabulary.values() if len(self.bytes[n]) == 1}
        self.age = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for age, merge in enumerate(content["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            left, right, made = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.age[made], self.left[made], self.right[made] = age, left, right
            self.merges[left, right] = age, made
        pairs = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_age = pairs[order], np.array([age for age, _ in self.merges.values()], np.int64)[order]
        self.made = np.array([made for _, made in self.merges.values()])
        self.of_byte = np.array([self.single.get(b, 0) for b in range(256)])
        # The start of every token, with the token that it is itself, or -1.
        self.starts: dict[bytes, int] = {}
        for number in vocabulary.values():
            token = self.bytes[number]
            for end in range(1, len(token)):
                self.starts.setdefault(token[:end], -1)
            self.starts[token] = number
        self.forget()
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def forget(self) -> None:
        """Start with no known words."""
        self.words: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        self.tokens, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def longest(self, word: bytes) -> list[int]:
        """The longest token at the start of the word, then at the start of the rest, and so on."""
        known, size = self.starts.get, len(word)
        whole = known(word, -1)
        if whole >= 0:
            return [whole]
        found, at = [], 0
        while at < size:
            for end in range(at + 1, size + 1):
                number = known(word[at:end])
                if number is None:
                    break
                if number >= 0:
                    best, stop = number, end
            found.append(best)
            at = stop
        return found

    def merge_age(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The age of the token that each pair merges into; NEVER if none."""
        pair = a * len(self.bytes) + b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_age[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the bytes of a and b together gives these two tokens.

        The merges that made both are taken back, youngest first. What then touches at the border must not have merged
        before the merge that was taken back; of equal merges the one further left comes first.
        """
        good = np.ones(len(a), bool)
        todo, before = np.arange(len(a)), np.full(len(a), NEVER)
        while len(todo):
            clash = self.merge_age(a, b) < before
            good[todo[clash]] = False
            left, right = self.age[a], self.age[b]
            on = ~clash & (np.maximum(left, right) >= 0)
            todo, a, b, left, right = todo[on], a[on], b[on], left[on], right[on]
            undo_left = left > right
            before = np.where(undo_left, left, right + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return good

    def merge_short(self, words: list[bytes]) -> list[list[int]]:
        """Merge many words at once: in each round, every word merges its pairs with its oldest merge."""
        tokens = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        age = np.full(len(tokens), NEVER)
        changed = np.flatnonzero(word[1:] == word[:-1])
        age[changed] = self.merge_age(tokens[changed], tokens[changed + 1])
        found: list[list[int]] = [[]] * len(words)
        while len(tokens):
            start = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(start, len(word)))
            oldest = np.repeat(np.minimum.reduceat(age, start), size)
            over = oldest == NEVER
            if over.any():
                ended = over[start]
                for n, part in zip(word[start[ended]].tolist(), np.split(tokens[over], np.cumsum(size[ended])[:-1])):
                    found[n] = part.tolist()
                tokens, word, age, oldest = tokens[~over], word[~over], age[~over], oldest[~over]
            at = np.flatnonzero(age == oldest)
            if not len(at):
                break
            # Of pairs that overlap, as in a row of equal tokens, every other one merges.
            row = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - row) % 2 == 0]
            tokens[at] = self.made[oldest[at]]
            kept = np.ones(len(tokens), bool)
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            tokens, word, age = tokens[kept], word[kept], age[kept]
            near = np.concatenate([at, at[at > 0] - 1])
            age[near] = NEVER
            near = near[near + 1 < len(word)]
            near = near[word[near] == word[near + 1]]
            age[near] = self.merge_age(tokens[near], tokens[near + 1])
        return found

    def merge(self, word: bytes) -> list[int]:
        """Merge the pair with the oldest merge, leftmost first, until none is left; for words of any length."""
        tokens: list[int | None] = [self.single[b] for b in word]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        waiting = [(*self.merges[pair], n, *pair) for n, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            _, made, n, left, right = heapq.heappop(waiting)
            other = after[n]
            if tokens[n] != left or other >= len(word) or tokens[other] != right:
                continue
            tokens[n], tokens[other] = made, None
            after[n] = after[other]
            if after[n] < len(word):
                before[after[n]] = n
            for first, second in ((before[n], n), (n, after[n])):
                if first >= 0 and second < len(word) and (pair := (tokens[first], tokens[second])) in self.merges:
                    heapq.heappush(waiting, (*self.merges[pair], first, *pair))
        return [t for t in tokens if t is not None]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each word."""
        proposed = [self.longest(w.encode()) for w in words]
        several = [n for n, tokens in enumerate(proposed) if len(tokens) > 1]
        if several:
            flat = np.concatenate([proposed[n] for n in several])
            word = np.repeat(several, [len(proposed[n]) for n in several])
            pair = np.flatnonzero(word[1:] == word[:-1])
            good = self.compatible(flat[pair], flat[pair + 1])
            failing = [(n, words[n].encode()) for n in np.unique(word[pair[~good]]).tolist()]
            short = [(n, w) for n, w in failing if len(w) <= SHORT]
            for (n, _), tokens in zip(short, self.merge_short([w for _, w in short])):
                proposed[n] = tokens
            for n, w in failing:
                if len(w) > SHORT:
                    proposed[n] = self.merge(w)
        return proposed

    def split(self, text: str) -> list[str]:
        """The words of a text; special tokens stay whole and end what comes before them."""
        if self.cut is None or not self.cut.search(text):
            return WORD.findall(text)
        parts = self.cut.split(text)
        return [w for n, part in enumerate(parts) for w in ([part] if n % 2 else WORD.findall(part))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The tokens of each text, as int32."""
        found, start = [], 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size + len(texts[end]) <= BATCH):
                size += len(texts[end])
                end += 1
            found += self._encode(texts[start:end])
            start = end
        return found

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.words) > REMEMBERED:
            self.forget()
        known = len(self.words)
        words = [np.fromiter(map(self.words.__getitem__, self.split(t)), np.int64) for t in texts]
        new = list(itertools.islice(self.words, known, None))
        plain = [w for w in new if w not in self.special]
        encoded = iter(self.encode_words(plain))
        each = [[self.special[w]] if w in self.special else next(encoded) for w in new]
        self.counts = np.append(self.counts, np.array([len(t) for t in each], np.int64))
        self.tokens = np.append(self.tokens, np.array([t for tokens in each for t in tokens], np.int32))
        first = np.cumsum(self.counts) - self.counts
        found = []
        for of_text in words:
            n = self.counts[of_text]
            after = np.cumsum(n)
            found.append(self.tokens[np.arange(after[-1] if len(n) else 0) + np.repeat(first[of_text] - after + n, n)])
        return found

    def decode(self, tokens: np.ndarray) -> str:
        """The text of the tokens; bytes that aren't UTF-8 become replacement characters."""
        return b"".join([self.bytes[t] for t in tokens.tolist()]).decode(errors="replace")


@functools.cache
def byte_pairs(path: str) -> BytePairs:
    """One vocabulary per file and Python worker."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, path: str, decoded: bool = False, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document doc_id and ids, the token ids of its whole text under the byte-level BPE file at ``path``.

    With ``decoded``, column ``text`` holds what the ids decode to. The file must lie at this path on every worker. A null
    or empty text has no ids, special tokens written out in a text become their own ids, repeated rows stay repeated, other
    columns are ignored, and an empty table gives an empty one.
    """
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = byte_pairs(path)
        for frame in frames:
            # A few megabytes of text at a time, so that long texts don't pile up with their ids.
            for _, part in frame.groupby(frame["text"].str.len().cumsum() // BATCH, sort=False):
                ids = pairs.encode(part["text"].tolist())
                found = pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids})
                yield found.assign(text=[pairs.decode(i) for i in ids]) if decoded else found

    # Ids of documents travel as text, which is exact for nulls and for any type.
    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    encoded = rows.mapInPandas(encode, "doc_id string, ids array<int>" + ", text string" * decoded)
    return encoded.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Rows of doc_id and ids with ``text``, what the ids stand for; no ids give an empty text."""
    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(text=[byte_pairs(path).decode(ids) for ids in frame["ids"]])

    rows = encoded.select(F.col("doc_id").cast("string"), "ids")
    found = rows.mapInPandas(decode, "doc_id string, ids array<int>, text string")
    return found.withColumn("doc_id", F.col("doc_id").cast(encoded.schema["doc_id"].dataType))
