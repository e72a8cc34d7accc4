"""Connected components of a graph of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import fixed

# Edges that a task joins at once; bounds its memory.
CHUNK = 1 << 19


def _stars(edges: pd.DataFrame) -> pd.DataFrame:
    """As few edges as connect the same nodes: from each node to the smallest one that these edges connect it to."""
    nodes, ends = np.unique(edges[["a", "b"]].to_numpy().T, return_inverse=True)
    a, b = ends.reshape(2, -1)
    lowest = np.arange(len(nodes))
    while (lowest[a] != lowest[b]).any():
        low, high = np.minimum(lowest[a], lowest[b]), np.maximum(lowest[a], lowest[b])
        np.minimum.at(lowest, high, low)
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
    inner = lowest != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[inner], "b": nodes[lowest[inner]]})


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn the edges that a task holds into stars."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= CHUNK:
            yield _stars(pd.concat(held))
            held = []
    if held:
        yield _stars(pd.concat(held))


def _fewer(edges: DataFrame) -> DataFrame:
    """The same components by fewer edges: those that a task holds are joined, and what is left once more in fewer tasks."""
    first = fixed(edges.mapInPandas(_joined, "a long, b long"), "edges")
    tasks = first.count() // CHUNK + 1
    return fixed(first.coalesce(tasks).mapInPandas(_joined, "a long, b long"), "edges")


def components(edges: DataFrame, roots: bool = False) -> DataFrame:
    """For each node of the edges (a, b), both long, the smallest node of its component: node and root.

    Every task joins the edges that it holds into stars, so few are left to compare across tasks. A node whose edges lead
    to several smaller ones then links these to the smallest, and an edge to a node that has a smaller neighbour moves on
    to that one, until each component is a star. The edges stay in tables; the driver only learns how many there are and
    whether any is left to change. Roots are listed only if ``roots`` is set.
    """
    edges = _fewer(edges.select("a", "b"))
    while True:
        ends = edges.select("a", "b", F.explode(F.array("a", "b")).alias("node")).select(
            "node", F.when(F.col("node") == F.col("a"), F.col("b")).alias("low"))
        nodes = ends.groupBy("node").agg(F.min("low").alias("root"), F.max("low").alias("other"),
                                         F.max(F.col("low").isNull()).alias("head"))
        loose = fixed(nodes.where("root is not null and (head or root != other)").select("node", "root"), "loose")
        if loose.isEmpty():
            break
        lowest = edges.join(loose.toDF("a", "low"), "a", "left").withColumn("low", F.coalesce("low", "b")).select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = _fewer(lowest.join(loose.toDF("b", "low"), "b", "left").select("a", F.coalesce("low", "b").alias("b")))
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return fixed((found.union(edges.select("b", "b")) if roots else found).distinct(), "components")
