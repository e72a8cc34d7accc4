"""Passages that repeat themselves: runs of words with a period, at least four periods long.

Short periods are found by comparing the words with themselves, shifted by each of these periods. For longer ones, each
scale looks at blocks of ``width`` words, which fit two to four times into the runs of its periods. Of all windows over
these blocks, those with the smallest hash are kept. Inside a run the same block is the smallest one period later, so two
equal blocks kept at such a distance are the seed of a run, which then grows word by word in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 6
PERIODS = 4
# Periods up to this one are found by shifting.
SHIFTS = 8
# Characters of text searched together; bounds the memory of a batch.
BATCH = 4 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:long,length:long,period:long>>"


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The places of the smallest hash in every window, the first one if several are equal."""
    bits = np.uint64(len(hashes).bit_length())
    keys = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.append(keys, np.full(-len(keys) % window, np.iinfo(np.uint64).max)).reshape(-1, window)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(onward[:len(keys) - window + 1], upto[window - 1:len(keys)])
    changes = np.append(True, lowest[1:] != lowest[:-1])
    return (lowest[changes] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _equal_until(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements are equal before the first difference; looks no further than twice that far."""
    start, size, end = 0, 64, min(len(a), len(b))
    while start < end:
        differ = np.flatnonzero(a[start:start + size][:end - start] != b[start:start + size][:end - start])
        if len(differ):
            return start + int(differ[0])
        start, size = start + size, size * 2
    return end


def _shifted(words: np.ndarray, period: int, least: int) -> list[tuple[int, int, int]]:
    same = np.concatenate([[False], words[period:] == words[:-period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2] + period
    long = end - start >= least
    return [(a, b, period) for a, b in zip(start[long].tolist(), end[long].tolist())]


def _seeded(words: np.ndarray, blocks: np.ndarray, width: int, least: int) -> list[tuple[int, int, int]]:
    window = width // 2
    if len(blocks) < width:
        return []
    places = _minimizers(blocks, window)
    order = np.argsort(blocks[places], kind="stable")
    places = places[order]
    distance = places[1:] - places[:-1]
    seeds = (blocks[places[1:]] == blocks[places[:-1]]) & (distance > window) & (distance <= width)
    found, last, end = [], 0, 0
    for period, place in sorted(zip(distance[seeds].tolist(), places[:-1][seeds].tolist())):
        if period == last and place + period < end:
            continue
        start = place - _equal_until(words[:place][::-1], words[:place + period][::-1])
        last, end = period, place + period + _equal_until(words[place:], words[place + period:])
        if end - start >= least * period:
            found.append((start, end, period))
    return found


def find_runs(words: np.ndarray, longest: int, shortest: int = SHORTEST, periods: int = PERIODS) -> list[tuple[int, int, int]]:
    """All (start, end, period) of at least ``shortest`` words and ``periods`` periods, 4 or more, sorted by start.

    ``words`` holds a number per word, from 0. Texts are kept apart by numbers that occur once; the longest one has
    ``longest`` words, which ends the search for longer periods.
    """
    found = []
    for period in range(1, min(SHIFTS, longest // periods) + 1):
        found += _shifted(words, period, max(shortest, periods * period))
    width, blocks = 1, _mixed(words.astype(np.uint64) + np.uint64(1))
    while periods * (width // 2 + 1) <= longest:
        if width > SHIFTS:
            found += [r for r in _seeded(words, blocks, width, periods) if r[1] - r[0] >= shortest]
        blocks = _mixed(blocks[:-width] * np.uint64(3) + blocks[width:]) if len(blocks) > width else blocks[:0]
        width *= 2
    # A run also repeats at multiples of its period; the smallest one counts.
    smallest: dict[tuple[int, int], int] = {}
    for start, end, period in found:
        smallest[start, end] = min(period, smallest.get((start, end), period))
    return sorted((start, end, period) for (start, end), period in smallest.items())


def _search(texts: list[str], shortest: int, periods: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """The runs (start, length, period) of each text, and the text without repetitions."""
    words = [t.encode().split() for t in texts]  # bytes split at ASCII white space only
    # Longer texts come first, so that each scale only reads those that are long enough for it.
    order = sorted(range(len(texts)), key=lambda n: -len(words[n]))
    numbers: dict[bytes, int] = {}
    flat, first = [], {}
    for n in order:
        first[n] = len(flat)
        flat += [numbers.setdefault(w, len(numbers)) for w in words[n]]
        flat.append(-1)
    flat = np.array(flat, np.int64)
    ends = np.flatnonzero(flat < 0)
    flat[ends] = len(numbers) + np.arange(len(ends))
    runs: dict[int, list] = {}
    texts_from = np.array([first[n] for n in order])
    for start, end, period in find_runs(flat, len(words[order[0]]) if order else 0, shortest, periods):
        place = int(np.searchsorted(texts_from, start, side="right")) - 1
        runs.setdefault(order[place], []).append((start - int(texts_from[place]), end - start, period))
    for n, of_text in enumerate(words):
        kept = of_text
        if n in runs:
            change = np.zeros(len(of_text) + 1, np.int64)
            for start, length, period in runs[n]:
                change[start + period] += 1
                change[start + length] -= 1
            kept = compress(of_text, (np.cumsum(change) == 0).tolist())
        yield runs.get(n, []), b" ".join(kept).decode()


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST, periods: int = PERIODS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Find where texts repeat themselves, and take the repetitions out.

    Returns per document doc_id, runs (start, length and smallest period of each run, in words from 0, sorted) and
    collapsed, the words outside the repetitions joined by single spaces; of each run its first period stays. Words are
    what ASCII white space separates. A null text counts as empty and has no runs, repeated rows stay repeated, other
    columns are ignored, and an empty table gives an empty one.
    """
    if periods < 4:
        raise ValueError("runs of fewer than four periods can escape the search")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            batch = np.cumsum(frame["text"].str.len().to_numpy(np.int64)) // BATCH
            for _, part in frame.groupby(batch, sort=False):
                found = list(_search(part["text"].tolist(), shortest, periods))
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(),
                    "runs": [[{"start": a, "length": b, "period": c} for a, b, c in runs] for runs, _ in found],
                    "collapsed": [text for _, text in found]})

    # Ids travel as text, which is exact for nulls and for any type.
    rows = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = rows.mapInPandas(search, f"doc_id string, runs {RUNS}, collapsed string")
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
