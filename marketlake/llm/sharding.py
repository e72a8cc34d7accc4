"""Contiguous shards of near-equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import new_folder, running_totals

RECORD_OVERHEAD = 8


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    carry: list[str] | None = None) -> DataFrame:
    """Cut the documents, in order of their id, into ``shards`` runs of near-equal size.

    A document weighs its text's UTF-8 bytes plus a fixed record overhead. It goes to the shard in which its middle
    byte falls, so a shard is off its target by at most one document; a document larger than a shard's target may
    leave a neighbour empty. Only ids, sizes and checksums are shuffled, plus the columns named in ``carry``.

    Returns doc_id, size, text_crc32, shard (from 0), slot (place in the shard, gapless from 0) and ``row``, a struct
    of the carried columns, if any. A null text counts as empty, null ids come first, repeated rows each get a slot
    of their own, an empty table gives an empty result, and other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("arrival"),
        *([F.struct(*carry).alias("row")] if carry else []),
    )
    placed = running_totals(rows, ["doc_id", "size", "text_crc32", "arrival"], {"before": "size", "index": F.lit(1)},
                            "shard-blocks")
    middle = (2 * F.col("before") + F.col("size")).cast("decimal(38,0)")
    sharded = placed.withColumn("shard", F.floor(middle * shards / (2 * F.col("before_total"))).cast("int"))
    first = sharded.groupBy("shard").agg(F.min("index").alias("first"))
    # One row per shard.
    return sharded.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("index") - F.col("first")).alias("slot"),
        *(["row"] if carry else []))


def write_shards(docs: DataFrame, shards: int, path: str | None = None, **columns: str) -> str:
    """Write the documents as one folder per shard, rows in slot order, and return the path."""
    path = path or new_folder(docs.sparkSession, "shards")
    placed = balanced_shards(docs, shards, carry=docs.columns, **columns)
    (placed.select("shard", "slot", "row").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    return path
