"""Helpers shared by the operators: fixed tables, row numbers and running totals over any number of tasks."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, under the shared folder; Spark's writers create it."""
    return f"{checkpoint_root(spark).rstrip('/')}/marketlake-llm/{name}-{uuid.uuid4().hex}"


def fixed(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back, so that later steps and lost executors all see the same rows."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Columns ``row_id`` (unique, no meaning) and ``doc`` (the row as it came), fixed.

    Wrapping the row keeps its columns apart from whatever an operator adds, and the number tells repeated rows apart.
    """
    return fixed(docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("doc")), name)


def running_totals(rows: DataFrame, order: list[Column | str], sums: dict[str, Column | str], name: str) -> DataFrame:
    """Add, for each ``sums`` entry n: x, the sum of x over all rows before this one (n) and over all rows (n_total).

    ``order`` must be a total order. The rows are range-sorted into blocks of even size, each block is summed, and only
    those sums, one row per block, pass through a single task; the rest runs block by block.
    """
    spark = rows.sparkSession
    inputs = {f"_{n}": F.expr(x) if isinstance(x, str) else x for n, x in sums.items()}
    ranged = rows.withColumns(inputs).repartitionByRange(shuffle_partitions(spark), *order)
    blocks = fixed(ranged.withColumn("_block", F.spark_partition_id()), name)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = blocks.groupBy("_block").agg(*[F.sum(c).alias(c) for c in inputs])
    offsets = totals.select(
        "_block",
        *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}_offset") for n in sums],
        *[F.sum(f"_{n}").over(everything).alias(f"{n}_total") for n in sums],
    )
    within = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = {n: F.col(f"_{n}_offset") + F.coalesce(F.sum(f"_{n}").over(within), F.lit(0)) for n in sums}
    # One row per shuffle partition, whatever the size of the data.
    return blocks.join(F.broadcast(offsets), "_block").select(
        *rows.columns, *[c.alias(n) for n, c in before.items()], *[f"{n}_total" for n in sums])
