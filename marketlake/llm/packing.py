"""Best-fit packing of tokenized documents into sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import fixed, running_totals
from marketlake.llm.subwords import encoder

CAPACITY = 2048
END_OF_DOCUMENT = 0


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize every document, close it with an end id, and cut only what exceeds a sequence.

    Returns doc_id, piece, start, length and ids_crc32 (and ids), one row per piece.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = encoder(vocabulary)
        for frame in frames:
            rows = []
            for doc_id, ids in zip(frame["doc_id"], subwords.encode(frame["text"].tolist())):
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part), *([part] if keep_ids else [])))
            yield pd.DataFrame(rows, columns=names)

    # Ids travel as text, which is exact for nulls and for any type of id.
    schema = "doc_id string, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * keep_ids
    names = [c.split()[0] for c in schema.split(", ")]
    kind = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id").cast(kind))


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Sequences for ``counts[n]`` pieces of length n, as (lengths in a sequence, how many sequences like it).

    Each sequence starts with the longest piece left and is filled greedily with the longest that fits. If a gap
    remains, its smallest piece gives way to two unpacked ones that fit the wider gap more tightly, if there are such.
    The same choice holds for as many sequences as the counts allow, so the work depends on the number of distinct
    lengths, not on the number of pieces.
    """
    left, plan = counts.astype(np.int64).copy(), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            free, lengths, gap = left.copy(), [longest], capacity - longest
            free[longest] -= 1
            while gap and len(fits := np.flatnonzero(free[:gap + 1])):
                lengths.append(int(fits[-1]))
                free[fits[-1]] -= 1
                gap -= lengths[-1]
            if gap and len(lengths) > 1:
                room = gap + lengths[-1]
                first = np.flatnonzero(free[:room])
                # The longest second piece that is free beside each first one.
                second = first[np.searchsorted(first, room - first, side="right") - 1] if len(first) else first
                pair = np.where((first + second <= room) & ((first != second) | (free[first] > 1)), first + second, 0)
                if len(pair) and pair.max() > lengths[-1]:
                    best = int(pair.argmax())
                    lengths[-1:] = sorted((int(first[best]), int(second[best])), reverse=True)
            uses = Counter(lengths)
            times = int(min(left[n] // k for n, k in uses.items()))
            for n, k in uses.items():
                left[n] -= k * times
            plan.append((lengths, times))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with a ``length`` of 1 to ``capacity``.

    Only the number of pieces of each length, at most ``capacity`` numbers, goes through the driver. The pieces of one
    length are interchangeable: each takes the place that its rank within the length points to.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in pieces.groupBy("length").count().collect():
        counts[length] = number
    runs, sequence = [], 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            runs.append((length, times, sequence, offset))
            offset += length
        sequence += times
    runs = np.array(sorted(runs, key=lambda r: r[0]), np.int64).reshape(-1, 4)
    # All pieces in order of length share one numbering, and so do the places planned for them.
    first = np.cumsum(runs[:, 1]) - runs[:, 1]

    def place(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rank in frames:
            run = np.searchsorted(first, rank.to_numpy(), side="right") - 1
            yield pd.DataFrame({"sequence_id": runs[run, 2] + rank.to_numpy() - first[run], "offset": runs[run, 3]})

    order = [c for c in ("length", "doc_id", "piece", "ids_crc32", "arrival")]
    ranked = running_totals(pieces.withColumn("arrival", F.monotonically_increasing_id()), order, {"rank": F.lit(1)},
                            "pieces-by-length")
    placed = ranked.withColumn("place", F.pandas_udf(place, "sequence_id long, offset long")(F.col("rank").cast("long")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY,
                     keep_ids: bool = False, **columns: str) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    Returns per piece doc_id, piece, start, length, ids_crc32, sequence_id and offset, and with ``keep_ids`` the ids.
    A null or empty text is one piece that holds only the end id; repeated rows are packed separately; an empty table
    gives no pieces; other columns are ignored. ``vocabulary`` is a BPE file with word ends, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names, which every worker must be able to read.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(fixed(token_pieces(docs, vocabulary, capacity, keep_ids=keep_ids, **columns), "pieces"), capacity)


def sequence_ids(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed with their ids; a sequence fits one row by design."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
