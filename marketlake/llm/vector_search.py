"""Exact top-k inner products over buckets of vectors of similar length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.frames import fixed, shuffle_partitions

# Queries that travel to all buckets at once, and vectors from which their first thresholds come.
QUERY_BLOCK = 16_384
SEEDS = 4096
# Queries whose products with a bucket are held in memory together.
ROWS_AT_ONCE = 256
# From this local cosine threshold on, ranges of single coordinates leave out more vectors than lengths do.
COORDINATES_FROM = 0.6
FOCUS = 3
SLACK = 1e-9


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floats hold them as long as no sum of magnitudes passes 2**53."""
    bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if bound < 2**53:
        return a.astype(np.float64) @ b.T.astype(np.float64)
    if bound < 2**63:
        return a @ b.T
    raise OverflowError("the inner products of these vectors don't fit 64 bits")


class Bucket:
    """Vectors of similar length, longest first, with each coordinate of their directions sorted when first asked."""

    def __init__(self, row: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        self.row, self.ids, self.vectors, self.length = row[order], ids[order], vectors[order], length[order]
        self.angles: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def near(self, coordinate: int, angle: float, reach: float) -> np.ndarray:
        """Vectors whose angle to an axis is within ``reach`` of a query's."""
        if coordinate not in self.angles:
            cosine = self.vectors[:, coordinate] / np.maximum(self.length, 1e-300)
            angles = np.arccos(np.clip(cosine, -1, 1))
            order = np.argsort(angles)
            self.angles[coordinate] = angles[order], order
        angles, order = self.angles[coordinate]
        low, high = np.searchsorted(angles, [angle - reach - 1e-7, angle + reach + 1e-7])
        return order[low:high]


class TopProducts:
    """The best k products found so far for each query of a block."""

    def __init__(self, row: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None):
        self.row, self.vectors, self.k = row, vectors, k
        self.length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.least = np.full(len(row), -np.inf) if least is None else least.copy()
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))] * len(row)

    def search(self, bucket: Bucket) -> None:
        longest = bucket.length[0]
        with np.errstate(divide="ignore", invalid="ignore"):
            local = np.where(self.length * longest > 0, self.least / (self.length * longest), -np.inf)
        local[(self.length * longest == 0) & (self.least > 0)] = np.inf
        open_ = local <= 1 + SLACK
        by_coordinate = np.flatnonzero(open_ & (local >= COORDINATES_FROM))
        for q in by_coordinate:
            self._by_coordinates(q, bucket, min(1.0, local[q]))
        by_length = np.flatnonzero(open_ & (local < COORDINATES_FROM))
        for part in np.array_split(by_length, -(-len(by_length) // ROWS_AT_ONCE) or 1):
            if not len(part):
                continue
            # A vector shorter than threshold / |query| can't reach the threshold; longer ones come first.
            shortest = np.min(np.where(self.least[part] > 0, self.least[part] / np.maximum(self.length[part], 1e-300), 0))
            end = np.searchsorted(-bucket.length, -shortest * (1 - SLACK), side="right")
            for q, scores in zip(part, _products(self.vectors[part], bucket.vectors[:end])):
                self._add(q, np.flatnonzero(scores >= self.least[q]), bucket, scores)

    def _by_coordinates(self, q: int, bucket: Bucket, local: float) -> None:
        """Only vectors within arccos(local) of the query on its largest coordinates can reach the threshold."""
        direction, reach = self.vectors[q] / self.length[q], float(np.arccos(local))
        found = None
        for c in np.argsort(-np.abs(direction))[:FOCUS]:
            near = bucket.near(int(c), float(np.arccos(np.clip(direction[c], -1, 1))), reach)
            hit = np.zeros(len(bucket.row), bool)
            hit[near] = True
            found = hit if found is None else found & hit
        candidates = np.flatnonzero(found)
        if len(candidates):
            scores = np.full(len(bucket.row), -np.inf)
            scores[candidates] = _products(self.vectors[q:q + 1], bucket.vectors[candidates])[0]
            self._add(q, candidates[scores[candidates] >= self.least[q]], bucket, scores)

    def _add(self, q: int, at: np.ndarray, bucket: Bucket, scores: np.ndarray) -> None:
        at = at[bucket.row[at] != self.row[q]]
        if not len(at):
            return
        row, ids, found = (np.concatenate(x) for x in zip(self.best[q], (bucket.row[at], bucket.ids[at], scores[at])))
        keep = np.lexsort((row, ids, -found))[:self.k]
        self.best[q] = row[keep], ids[keep], found[keep]
        if len(keep) == self.k:
            self.least[q] = max(self.least[q], found[keep[-1]])


def _buckets(frames: Iterator[pd.DataFrame], size: int) -> Iterator[Bucket]:
    for frame in frames:
        frame = frame[frame["vector"].map(len) == size]
        if len(frame):
            yield Bucket(frame["row_id"].to_numpy(), frame["id"].to_numpy(), np.stack(frame["vector"].to_numpy()))


def top_products(vectors: DataFrame, k: int) -> DataFrame:
    """For each query, the k other rows with the largest inner product; ties go to the smaller id.

    ``vectors`` has id (long), vector (array of long) and is_query. Vectors are range-partitioned by length. The
    queries visit the partitions in blocks of bounded size. For each query and bucket, the score to beat, over the
    lengths of both, is a local cosine threshold: above 1 the bucket is skipped, high ones leave only vectors close to
    the query on its largest coordinates, low ones leave only vectors that are long enough. What remains is multiplied
    out exactly.

    Returns query_id, rank (from 1), vec_id and score. Fewer than k rows come back if there are no more candidates.
    Rows with a null id, vector or component take no part, a query only meets vectors with as many components, and
    repeated rows each count.
    """
    spark = vectors.sparkSession
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    rows = vectors.where(whole).select(F.monotonically_increasing_id().alias("row_id"), "id", "vector", "is_query",
                                       F.size("vector").alias("size"), square.alias("square"))
    rows = fixed(rows, "vectors")
    buckets = fixed(rows.repartitionByRange(shuffle_partitions(spark), F.desc("square"), "row_id")
                    .sortWithinPartitions(F.desc("square")), "buckets").select("row_id", "id", "vector")
    found = []
    sizes = rows.where("is_query").groupBy("size").count().collect()
    for size, number in sorted(sizes):
        same = rows.where(F.col("size") == size)
        seeds = same.orderBy(F.desc("square"), "row_id").limit(SEEDS).select("row_id", "id", "vector").toPandas()
        blocks = -(-number // QUERY_BLOCK)
        for block in range(blocks):
            part = same.where(F.col("is_query") & (F.pmod(F.xxhash64("row_id"), F.lit(blocks)) == block))
            queries = part.select("row_id", "vector").toPandas()
            if queries.empty:
                continue
            first = TopProducts(queries["row_id"].to_numpy(), np.stack(queries["vector"].to_numpy()), k)
            for bucket in _buckets(iter([seeds]), size):
                first.search(bucket)
            shared = spark.sparkContext.broadcast((first.row, first.vectors, first.least))

            def search(frames: Iterator[pd.DataFrame], shared=shared, size=size) -> Iterator[pd.DataFrame]:
                row, queries, least = shared.value
                top = TopProducts(row, queries, k, least)
                for bucket in _buckets(frames, size):
                    top.search(bucket)
                rows_, ids, scores = (np.concatenate(x) for x in zip(*top.best))
                yield pd.DataFrame({"query_row": np.repeat(row, [len(b[0]) for b in top.best]), "row_id": rows_,
                                    "vec_id": ids, "score": scores.astype(np.int64)})

            found.append(buckets.mapInPandas(search, "query_row long, row_id long, vec_id long, score long"))
    empty = spark.createDataFrame([], "query_row long, row_id long, vec_id long, score long")
    together = empty
    for part in found:
        together = together.union(part)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row_id")
    ranked = together.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    ids = rows.where("is_query").select(F.col("row_id").alias("query_row"), F.col("id").alias("query_id"))
    return ranked.join(ids, "query_row").select("query_id", "rank", "vec_id", "score")
