"""Texts that share most of their word n-grams: a forest of MinHash prefix tries with exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import components
from marketlake.llm.frames import fixed, numbered
from marketlake.llm.shingles import WORDS, shingle_hashes

SIMILARITY = 0.8
# Trees that every text stands in, and those for texts whose prefixes are shared by too many others.
TREES, MORE_TREES = 24, 96
LONGEST_PREFIX = 12
RECALL = 0.999
# Texts whose pairs one task verifies: a larger group is dealt out as pairs of blocks of this size.
BLOCK = 1024
# Texts of small groups that share a task, and shingles compared at once.
TASK_TEXTS = 4096
COLUMNS = 8192
# Texts hashed together.
BATCH = 512


def prefix_length(similarity: float, trees: int = TREES, recall: float = RECALL) -> int:
    """The longest prefix at which a pair of this similarity still meets in some tree with the wanted probability."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def _prefixes(hashes: np.ndarray, counts: np.ndarray, trees: int, length: int) -> np.ndarray:
    """Per text and tree, the hash of the signature's prefix; ``hashes`` are the texts' shingles, ``counts`` how many each has."""
    first = np.cumsum(counts) - counts
    multipliers = np.random.default_rng(20).integers(0, 2**63, (trees, length), dtype=np.uint64) * 2 + 1
    keys = np.empty((len(counts), trees), np.uint64)
    for tree in range(trees):
        key = np.full(len(counts), tree + 1, np.uint64)
        for multiplier in multipliers[tree]:
            key = (key ^ np.minimum.reduceat(hashes * multiplier, first)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        keys[:, tree] = key
    return keys.view(np.int64)


def _similar(sets: list[np.ndarray], side: np.ndarray, similarity: float) -> np.ndarray:
    """Which texts are similar; if they come from two blocks, sides 1 and -1, only across these."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    _, column, held = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = held[column] > 1
    row, (_, column) = row[shared], np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        width = min(COLUMNS, int(column[-1]) + 1 - start)
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[row[a:b], column[a:b] - start] = 1
        common += matrix @ matrix.T
    size = np.array([len(s) for s in sets], np.float64)
    similar = common >= similarity * (size[:, None] + size - common) - 1e-6
    np.fill_diagonal(similar, False)
    return similar & (side[:, None] != side) if side.any() else similar


def _lowest(similar: np.ndarray) -> np.ndarray:
    """For each text, the first one that it is connected to."""
    lowest = np.arange(len(similar))
    while True:
        reached = np.where(similar, lowest, len(similar)).min(axis=1, initial=len(similar))
        lower = np.minimum(lowest, reached)
        lower = lower[lower]
        if (lower == lowest).all():
            return lowest
        lowest = lower


def _signer(words: int, trees: int, length: int):
    """Replace the texts of a partition by their signatures' prefixes."""
    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BATCH):
                part = frame.iloc[start:start + BATCH]
                found = _prefixes(*shingle_hashes(part["text"].tolist(), words), trees, length)
                yield part.drop(columns="text").assign(prefixes=list(found))
    return sign


def _set_signer(trees: int, length: int):
    """Replace the sets of shingles of a partition by their signatures' prefixes."""
    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BATCH):
                part = frame.iloc[start:start + BATCH]
                found = _prefixes(np.concatenate(part["shingles"].tolist()).view(np.uint64), part["shingles"].map(len).to_numpy(),
                                  trees, length)
                yield part.drop(columns="shingles").assign(prefixes=list(found))
    return sign


def _shingler(words: int):
    """Replace the texts of a partition by their sets of shingles."""
    def shingle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BATCH):
                part = frame.iloc[start:start + BATCH]
                hashes, counts = shingle_hashes(part["text"].tolist(), words)
                yield part.drop(columns="text").assign(
                    shingles=[np.unique(s).view(np.int64) for s in np.split(hashes, np.cumsum(counts)[:-1])])
    return shingle


def _with_text(wanted: DataFrame, texts: DataFrame, contents: DataFrame) -> DataFrame:
    """Add its text to each ``node``; one whose rows repeat both id and text may come more than once."""
    found = wanted.join(texts.select(F.col("text_id").alias("node"), F.col("digest").alias("_digest"),
                                     F.col("id").alias("_id")), "node")
    same = (F.col("digest") == F.col("_digest")) & F.col("id").eqNullSafe(F.col("_id"))
    return contents.join(found, same).select(*wanted.columns, "text")


def _links(signed: DataFrame, crowd: int | None = None) -> DataFrame:
    """Link each ``node`` (a) to the first one (b) that has the same prefix in some tree.

    A line per text and tree, never a pair per couple. ``crowded`` tells whether more than ``crowd`` texts share the prefix.
    """
    places = signed.select("node", F.explode("prefixes").alias("prefix"))
    heads = places.groupBy("prefix").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    return fixed(places.join(heads, "prefix").select(
        F.col("node").alias("a"), "b", (F.col("n") > crowd if crowd else F.lit(False)).alias("crowded")), "matches")


def _forest(met: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) that connect all texts which meet in the forest; ``met`` has those by the first prefixes.

    Prefixes are shortened until a similar text is met with the target recall. Where more than a block of texts share such a
    prefix, most of them have no more than a passage in common. These texts keep longer prefixes and stand in more trees
    instead, which gives the same recall.
    """
    edges = met.where("not crowded").select("a", "b")
    crowded = met.where("crowded").select(F.col("a").alias("node")).distinct()
    if crowded.isEmpty():
        return edges
    signed = fixed(sets.join(crowded, "node").mapInPandas(
        _set_signer(MORE_TREES, prefix_length(similarity, MORE_TREES)), "node long, prefixes array<long>"), "signatures")
    return edges.union(_links(signed).select("a", "b"))


def _rare_groups(sets: DataFrame, similarity: float) -> DataFrame:
    """Split groups (node, root, shingles) where no similar pair can be, exactly: node and root of those that remain.

    Two similar sets have one of their rarest shingles in common, as each may lack only a few of the other's. So what many
    texts of a group share connects nobody.
    """
    held = sets.select("node", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    counts = held.groupBy("root", "shingle").agg(F.count("*").alias("n"))
    ranked = held.join(counts, ["root", "shingle"]).groupBy("node", "root", "size").agg(
        F.sort_array(F.collect_set(F.struct("n", "shingle"))).alias("ranked"))
    kept = (F.col("size") - F.ceil(F.col("size") * similarity - 1e-6) + 1).cast("int")
    rare = fixed(ranked.select("node", "root", F.explode(F.slice("ranked", 1, kept)).alias("s")).where("s.n > 1").select(
        "node", "root", F.col("s.shingle").alias("shingle")), "rare")
    heads = rare.groupBy("root", "shingle").agg(F.min("node").alias("head"))
    return components(rare.join(heads, ["root", "shingle"]).select(F.col("node").alias("a"), F.col("head").alias("b")), roots=True)


def _candidates(met: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Groups (node, root) outside of which no text has a similar one."""
    groups = components(_forest(met, sets, similarity), roots=True)
    large = fixed(groups.groupBy("root").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK).select("root"), "large")
    if large.isEmpty():
        return groups
    crowds = sets.join(groups.join(large, "root"), "node").select("node", "root", "shingles")
    return groups.join(large, "root", "left_anti").select("node", "root").union(_rare_groups(crowds, similarity))


def _classes(rows: DataFrame, similarity: float, words: int) -> DataFrame:
    """Per row of (row_id, id, text): class_row and class_id, the smallest row and id of its class, links and copies."""
    rows = rows.select("row_id", "id", F.unhex(F.sha2("text", 256)).alias("digest"), "text")
    kind = rows.schema["id"].dataType.simpleString()
    signed = fixed(rows.mapInPandas(_signer(words, TREES, prefix_length(similarity)),
                                    f"row_id long, id {kind}, digest binary, prefixes array<long>"), "signatures")
    # Copies share their digest, so one row stands for all of them from here on.
    texts = fixed(signed.groupBy("digest").agg(F.min("row_id").alias("text_id"), F.min("id").alias("id"),
                                               F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")),
                  "texts")

    contents = rows.drop("row_id")
    met = _links(texts.select(F.col("text_id").alias("node"), "prefixes"), BLOCK)
    sets = fixed(_with_text(met.select(F.col("a").alias("node")).distinct(), texts, contents).mapInPandas(
        _shingler(words), "node long, shingles array<long>"), "shingles")
    members = _candidates(met, sets, similarity)
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    tasks = F.ceil(F.lit(members.count()) / TASK_TEXTS)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .select("node", "root", "blocks", "block"))
    pairs = sets.join(dealt, "node").withColumn("other", other).select(
        "node", "root", "shingles", F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
        F.when(F.col("blocks") == 1, F.struct(F.pmod(F.xxhash64("root"), tasks).alias("task"), F.lit(-1).alias("a"), F.lit(-1).alias("b")))
        .otherwise(F.struct(F.col("root").alias("task"), F.least("block", "other").alias("a"),
                            F.greatest("block", "other").alias("b"))).alias("task"))

    def verify(frame: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in frame.drop_duplicates("node").groupby("root", sort=False):
            similar = _similar(group["shingles"].tolist(), group["side"].to_numpy(), similarity)
            node = group["node"].to_numpy()
            found.append(pd.DataFrame({"node": node, "links": similar.sum(axis=1), "joined": node[_lowest(similar)]}))
        return pd.concat(found)

    verified = fixed(pairs.groupBy("task").applyInPandas(verify, "node long, links long, joined long"), "links")
    links = verified.groupBy(F.col("node").alias("text_id")).agg(F.sum("links").alias("links"))
    joined = components(verified.select(F.col("node").alias("a"), F.col("joined").alias("b")))
    classes = (texts.select("digest", "text_id", "id", "copies").join(links, "text_id", "left")
               .join(joined.withColumnRenamed("node", "text_id"), "text_id", "left")
               .withColumn("class_row", F.coalesce("root", "text_id")))
    first = classes.groupBy("class_row").agg(F.min("id").alias("class_id"))
    classes = classes.join(first, "class_row").select("digest", "class_row", "class_id", "copies",
                                                      F.coalesce("links", F.lit(0)).alias("links"))
    return signed.select("row_id", "id", "digest").join(classes, "digest").drop("digest")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Join documents whose sets of word n-grams have a Jaccard similarity of ``similarity`` or more.

    Texts meet in a forest of prefix tries over their signatures, at prefixes as short as the target recall asks for. Those
    that meet form candidate groups. Large groups are split where their texts share only common shingles; then all pairs of
    a group are compared exactly, block by block.

    Returns per document doc_id, class_id (the smallest id among all documents that it is connected to), links (other
    texts similar to its own) and copies (documents with its very text). A null text counts as empty, a text with fewer
    words than an n-gram is one n-gram, repeated rows are copies, and other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    return _classes(rows, similarity, words).select(F.col("id").alias("doc_id"), "class_id", "links", "copies")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One document of each class, all columns as they came."""
    table = numbered(docs, "documents")
    rows = table.select("row_id", F.col("doc")[id_col].alias("id"), F.coalesce(F.col("doc")[text_col], F.lit("")).alias("text"))
    dropped = _classes(rows, similarity, words).where("row_id != class_row").select("row_id")
    return table.join(dropped, "row_id", "left_anti").select("doc.*")
