"""Quotes whose price is far from what their coin usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import checkpoint_root


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of ``value`` per key, the mean of the two middle values where their number is even.

    Distinct values are range-sorted, so a key with very many of them spreads over several tasks. Each task counts its own
    part; how many values of a key come before it follows from the parts' totals.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    counted = rows.groupBy(key, value).agg(F.count("*").alias("_n"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Fixed, as a second sort could cut the parts elsewhere.
    parts = counted.repartitionByRange(tasks, key, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    everything = Window.partitionBy(key)
    earlier = everything.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = parts.groupBy("_part", key).agg(F.sum("_n").alias("_sum")).select(
        "_part", key, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_sum").over(everything).alias("_total"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_part", key).orderBy(value))
    placed = parts.join(totals, ["_part", key]).withColumn("_upto", upto)

    def holds(place):
        return F.col("_upto").between(place, place + F.col("_n") - 1).cast("int")

    middles = placed.withColumn("_middles", holds(F.floor((F.col("_total") + 1) / 2)) + holds(F.floor(F.col("_total") / 2) + 1))
    return middles.where("_middles > 0").groupBy(key).agg(
        (F.sum(F.col(value) * F.col("_middles")) / 2).alias(f"median_{value}"))


def implausible_prices(quotes: DataFrame, factor: float) -> DataFrame:
    """Quotes (ingestion_id, coin_id, price) more than ``factor`` times above or below their coin's median price."""
    compared = quotes.join(exact_medians(quotes, "coin_id", "price"), "coin_id")
    return compared.where((F.col("price") > F.col("median_price") * factor)
                          | (F.col("price") < F.col("median_price") / factor)).select(
        "ingestion_id", "coin_id", "price", "median_price")
