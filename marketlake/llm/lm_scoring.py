"""Log-probabilities of whole texts under a language model learnt from the corpus, beside a word-count baseline."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.attention import BATCH, STEP, LanguageModel, Trainer
from marketlake.llm.frames import fixed
from marketlake.llm.shingles import split_words, word_hashes
from marketlake.llm.subwords import SubwordEncoder, encoder

# A task trains on about so many windows in a round, and takes so many steps if its batches don't get too small for it.
ROUNDS = 3
TASK_WINDOWS = 131_072
TASK_STEPS = 1000
LEAST_BATCH = 8
RATE = 0.01
# Weights averaged together.
BLOCK = 4096
# Words that make up at least one in so many tokens travel to all tasks, so there are at most so many of them.
FREQUENT = 2_000_000
SMOOTHING = 0.1
# Characters encoded together; bounds the memory of a task.
TEXT_BATCH = 3 << 20
ID_BATCH = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def encode_words(subwords: SubwordEncoder, texts: list[str]) -> list[np.ndarray]:
    """Subword ids of each text's words, A-Z in lower case; equal words have equal ids, and only they do."""
    found: list[np.ndarray] = []
    sizes = np.cumsum([len(t) for t in texts]) // TEXT_BATCH
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes)) + 1) if texts else []:
        lower = [texts[n].encode(errors="replace").lower() for n in part]
        data, start, end, first = split_words(lower)
        codes, _ = pd.factorize(word_hashes(data, start, end - start))
        seen = np.zeros(codes.max() + 1 if len(codes) else 0, np.int64)
        seen[codes[::-1]] = np.arange(len(codes))[::-1]
        joined = data.tobytes()
        words = b" ".join([joined[a:b] for a, b in zip(start[seen].tolist(), end[seen].tolist())]) + b" "
        ids = np.array(subwords.merges.encode_ordinary(words.decode()) if len(seen) else [], np.uint16)
        stop = np.flatnonzero(subwords.ends_word[ids]) + 1
        begin = np.concatenate([[0], stop[:-1]]).astype(np.int64)
        count = (stop - begin)[codes]
        after = np.concatenate([[0], np.cumsum(count)])
        place = np.arange(after[-1]) + np.repeat(begin[codes] - after[:-1], count)
        found += np.split(ids[place], after[first[1:-1]])
    return found


def word_keys(ids: np.ndarray, ends_word: np.ndarray) -> np.ndarray:
    """A 64-bit key of each word in a row of ids that ends with a word."""
    if not len(ids):
        return np.empty(0, np.int64)
    stop = np.flatnonzero(ends_word[ids]) + 1
    start = np.concatenate([[0], stop[:-1]])
    place = np.arange(len(ids)) - np.repeat(start, stop - start)
    mixed = (ids.astype(np.uint64) + 1 + (place.astype(np.uint64) << np.uint64(20))) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), start) * _MIX
    return (keys ^ (keys >> np.uint64(31))).view(np.int64)


def _parts(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows whose ids are few enough to work on at once, and these ids."""
    for frame in frames:
        ids = [np.frombuffer(x, np.uint16) for x in frame["ids"]]
        part = np.cumsum([len(x) for x in ids]) // ID_BATCH
        for start, stop in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(ids)]):
            if stop > start:
                yield frame.iloc[start:stop], ids[start:stop]


def _count(keys: np.ndarray, kind: int) -> pd.DataFrame:
    values, n = np.unique(keys, return_counts=True)
    return pd.DataFrame({"kind": kind, "key": values.astype(np.int64), "n": n})


def _averaging(start: Broadcast) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Joins the tasks' values of one block of weights, which were all trained from ``start``."""
    def average(frame: pd.DataFrame) -> pd.DataFrame:
        place = int(frame["place"].iloc[0])
        old = start.value[place:place + BLOCK]
        change = np.stack([np.frombuffer(v, np.float32) for v in frame["value"]]) - old
        # Embeddings of rare subwords change in few tasks, and only these count.
        mean = old + change.sum(axis=0) / np.maximum((change != 0).sum(axis=0), 1)
        return pd.DataFrame({"place": [place], "value": [mean.astype(np.float32).tobytes()]})

    return average


def _learn(encoded: DataFrame, counts: DataFrame, ids: int, end: int) -> LanguageModel:
    """The model: subword frequencies from all training documents, weights from every window of theirs.

    Each round trains on its share of the documents, in tasks that start from the same weights; their results are averaged.
    """
    spark = encoded.sparkSession
    single = np.zeros(ids)
    for key, n in counts.where("kind = 1").select("key", "n").collect():
        single[key] = n
    model = LanguageModel(single)
    shared = spark.sparkContext.broadcast(model)
    learnt = encoded.where("train").select("row_id", "ids")
    windows = learnt.agg(F.coalesce(F.sum(F.ceil((F.length("ids") / 2 + 1) / STEP)), F.lit(0))).first()[0]
    tasks = -(-windows // (ROUNDS * TASK_WINDOWS))
    size = windows // (ROUNDS * max(tasks, 1) * TASK_STEPS)
    for turn in range(ROUNDS if tasks else 0):
        start = spark.sparkContext.broadcast(model.weights.flat())

        def fit(frames: Iterator[pd.DataFrame], start=start, turn=turn) -> Iterator[pd.DataFrame]:
            trainer = Trainer(shared.value.weights.filled(start.value), RATE / (turn + 1))
            for _, texts in _parts(frames):
                windows, targets, _ = shared.value.windows(texts, end)
                order = np.random.default_rng(len(windows)).permutation(len(windows))
                trainer.train(windows[order], targets[order], min(max(size, LEAST_BATCH), BATCH))
            if trainer.step:
                values = trainer.weights.flat()
                places = np.arange(0, len(values), BLOCK)
                yield pd.DataFrame({"place": places, "value": [values[p:p + BLOCK].tobytes() for p in places]})

        mixed = F.xxhash64("row_id")
        part = learnt.where(F.pmod(mixed, F.lit(ROUNDS)) == turn).repartition(tasks).sortWithinPartitions(mixed)
        found = (part.mapInPandas(fit, "place int, value binary").groupBy("place")
                 .applyInPandas(_averaging(start), "place int, value binary").toPandas().sort_values("place"))
        if len(found):
            model.weights = model.weights.filled(np.frombuffer(b"".join(found["value"]), np.float32))
    return model


def text_log_probabilities(docs: DataFrame, train_on: Column, vocabulary: str | None = None, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Score every whole text with a model learnt from the documents for which ``train_on`` holds.

    Tokens are words, A-Z in lower case, and one end per document. ``score`` is the log10 probability of the text under
    a causal self-attention model over the subwords of these words. ``base_score`` sums
    log10((c + 0.1) / (N + 0.1 * (V + 1))) over the tokens, c being a token's count, N the number and V the number of
    distinct tokens in the training documents.

    Returns doc_id, train, n_tokens, n_known (tokens with c > 0), train_tokens (N), base_score and score, one row per
    input row. A null text counts as empty and is an end alone, a null ``train_on`` as false; without any training
    documents the model falls back to even odds. Other columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    subwords = encoder(vocabulary)
    end = subwords.size
    ends_word = np.append(subwords.ends_word, True)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = encode_words(encoder(vocabulary), frame["text"].tolist())
            yield frame.drop(columns="text").assign(ids=[x.tobytes() for x in ids])

    kind = docs.schema[id_col].dataType.simpleString()
    encoded = fixed(docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
        F.coalesce(train_on, F.lit(False)).alias("train"), F.coalesce(text_col, F.lit("")).alias("text"),
    ).mapInPandas(encode, f"row_id long, doc_id {kind}, train boolean, ids binary"), "subwords")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for _, texts in _parts(frames):
            found.append(_count(word_keys(np.concatenate(texts), ends_word), 0))
            found.append(_count(np.concatenate([*texts, np.full(len(texts), end)]), 1))
            if sum(map(len, found)) > 2 * ID_BATCH:
                found = [pd.concat(found).groupby(["kind", "key"], as_index=False, sort=False).sum()]
                if len(found[0]) > ID_BATCH:
                    yield found.pop()
        yield from found

    learnt = encoded.where("train")
    counts = fixed(learnt.select("ids").mapInPandas(count, "kind int, key long, n long").groupBy("kind", "key")
                   .agg(F.sum("n").alias("n")), "counts")
    model = spark.sparkContext.broadcast(_learn(encoded, counts, end + 1, end))

    words = counts.where("kind = 0").select(F.col("key").alias("word"), "n")
    ends = learnt.count()
    found = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = found[0] + ends, found[1] + (ends > 0)
    room = total + SMOOTHING * (distinct + 1)
    frequent = words.where(F.col("n") * FREQUENT >= total).toPandas().sort_values("word")
    known = spark.sparkContext.broadcast((frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.float64)))
    end_score = float(np.log10((ends + SMOOTHING) / room))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, number = known.value
        for frame, texts in _parts(frames):
            rows = []
            for text in texts:
                word = word_keys(text, ends_word)
                at = np.minimum(np.searchsorted(keys, word), max(len(keys) - 1, 0))
                common = keys[at] == word if len(keys) else np.zeros(len(word), bool)
                rows.append((len(word) + 1, int(common.sum()) + (ends > 0), word[~common],
                             end_score + float(np.log10((number[at[common]] + SMOOTHING) / room).sum())))
            yield frame.drop(columns="ids").assign(
                **dict(zip(("n_tokens", "common", "rare", "common_score"), map(list, zip(*rows)))),
                score=model.value.score(texts, end))

    scored = fixed(encoded.mapInPandas(
        score, f"row_id long, doc_id {kind}, train boolean, n_tokens long, common long, rare array<long>, "
        "common_score double, score double"), "scores")
    rare = (scored.select("row_id", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row_id")
            .agg(F.count("n").alias("known"),
                 F.sum(F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / room)).alias("rare_score")))
    return scored.drop("rare").join(rare, "row_id", "left").select(
        "doc_id", "train", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")
