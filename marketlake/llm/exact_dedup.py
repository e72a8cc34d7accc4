"""Exact deduplication by a tree of merges over sorted runs of digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.frames import fixed, numbered

# Runs merged at once: three binomial rounds in one exchange.
FAN_IN = 8


def _merge(runs: DataFrame, best: Column) -> DataFrame:
    """Merge the entries of equal texts within each run.

    The survivor is held as a struct, for which Spark aggregates by sorting: every task reads and writes runs in
    digest order. Entries only meet if digest, length and a second hash agree.
    """
    return runs.groupBy("run", "digest", "length", "check").agg(best.alias("best"), F.sum("copies").alias("copies"))


def equal_texts(rows: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text: its digest, the surviving entry (``best``: id, row_id) and the number of copies.

    ``rows`` holds row_id, id, digest, length, check and run, the number of the partition a row was read in. In each
    round, ``fan_in`` neighbouring runs merge into one until a single run is left. A text held by a third of all rows
    is one entry per run from the first merge on, so no task ever gathers its copies.
    """
    missing = F.col("id").isNull()
    if keep == "smallest":
        best, entry = F.min("best"), F.struct(missing.alias("missing"), "id", "row_id")
    elif keep == "largest":
        best, entry = F.max("best"), F.struct((~missing).alias("present"), "id", "row_id")
    else:
        raise ValueError("keep is 'smallest' or 'largest'")
    runs = rows.select("run", "digest", "length", "check", entry.alias("best"), F.lit(1).cast("long").alias("copies"))
    left = (rows.agg(F.max("run")).first()[0] or 0) + 1
    merged = _merge(runs, best)
    while left > 1:
        left = -(-left // fan_in)
        merged = _merge(merged.withColumn("run", F.expr(f"cast(run div {fan_in} as int)")), best)
    return merged.select("digest", "length", "check", "best", "copies")


def _fingerprints(row_id: Column, id_: Column, text: Column) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    return [row_id.alias("row_id"), id_.alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("length"), F.xxhash64(text).alias("check"), F.spark_partition_id().alias("run")]


def _survivors(rows: DataFrame, keep: str) -> DataFrame:
    copied = equal_texts(rows, keep).where("copies > 1")
    return rows.join(copied, ["digest", "length", "check"], "left").select(
        "row_id", F.col("id").alias("doc_id"),
        F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("best.row_id") == F.col("row_id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """For every document, which copy of its text stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input row. Texts are equal when every byte
    is; a null text counts as empty. The row with the smallest (or largest) id stays; rows without an id stay only if
    no copy has one, and of fully repeated rows exactly one stays. Other columns are ignored.
    """
    rows = fixed(docs.select(*_fingerprints(F.monotonically_increasing_id(), F.col(id_col), F.col(text_col))),
                 "digests")
    return _survivors(rows, keep).drop("row_id")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents, all columns as they came, without the copies that ``exact_duplicates`` doesn't keep."""
    table = numbered(docs, "documents")
    rows = fixed(table.select(*_fingerprints(F.col("row_id"), F.col("doc")[id_col], F.col("doc")[text_col])), "digests")
    dropped = _survivors(rows, keep).where(~F.col("kept")).select("row_id")
    return table.join(dropped, "row_id", "left_anti").select("doc.*")
