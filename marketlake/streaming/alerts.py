"""Price alerts from the landing stream: a coin's price has moved by a given share since its last alert."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import layers, quality
from marketlake.operators.reports import price_change_pct
from marketlake.streaming.landing import drain, file_stream

# Alerts, and one row per coin with the state after the batch: when it was last seen, and its reference price.
SCHEMA = ("coin_id string, is_alert boolean, ingestion_id long, extraction_timestamp timestamp_ntz, "
          "reference_price decimal(20,8), current_price decimal(20,8)")
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]


def _follow(move: int):
    """Follow each coin's price through rows sorted by coin and id, where a coin's state comes before its quotes."""
    def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coin = seen = reference = None
        for frame in frames:
            found = []
            for row in frame.itertuples(index=False):
                if row.coin_id != coin:
                    if coin is not None:
                        found.append((coin, False, 0, seen, reference, None))
                    coin, seen, reference = row.coin_id, None, None
                if row.is_state:
                    seen, reference = row.extraction_timestamp, row.reference_price
                elif seen is None or row.extraction_timestamp > seen:
                    seen, price = row.extraction_timestamp, row.current_price
                    if price > 0 and reference is None:
                        reference = price
                    elif price > 0 and abs(price - reference) * 100 >= reference * move:
                        found.append((coin, True, row.ingestion_id, seen, reference, price))
                        reference = price
            yield pd.DataFrame(found, columns=COLUMNS)
        if coin is not None:
            yield pd.DataFrame([(coin, False, 0, seen, reference, None)], columns=COLUMNS)
    return follow


def price_alert_stream(spark: SparkSession, source: str, checkpoint: str, table: str, move: int = 10,
                       max_files: int | None = None) -> DataFrame:
    """Raise an alert when a coin's price differs by ``move`` percent or more from its price at the last alert.

    Quotes must arrive in the order of their ids. Those extracted no later than an earlier one of the coin, late or landed
    again, raise nothing. Each micro-batch writes its alerts and every coin's state into a folder of its own and starts from
    the state of the one before, so a batch repeated after a stop gives the same alerts once. Quotes are read in sorted
    order, one at a time: a task holds a single coin's state, however many quotes the coin has.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        quotes = layers.project_quotes(quality.validate(batch.select("ingestion_id", "payload", "extraction_timestamp")),
                                       extra=("extraction_timestamp",))
        rows = quotes.select("coin_id", F.lit(False).alias("is_state"), "ingestion_id", "extraction_timestamp",
                             F.lit(None).cast("decimal(20,8)").alias("reference_price"), "current_price")
        if batch_id > 0:
            before = batch.sparkSession.read.schema(SCHEMA).parquet(f"{table}/batch={batch_id - 1}").where("not is_alert")
            rows = rows.unionByName(before.drop("is_alert").withColumn("is_state", F.lit(True)))
        ordered = rows.repartition("coin_id").sortWithinPartitions("coin_id", F.desc("is_state"), "ingestion_id")
        ordered.mapInPandas(_follow(move), SCHEMA).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    query = (file_stream(spark, source, "quote_log", max_files).writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(query)
    return read_alerts(spark, table)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts raised so far."""
    change = price_change_pct(F.col("current_price"), F.col("reference_price")).alias("change_pct")
    return spark.read.schema(f"{SCHEMA}, batch int").parquet(table).where("is_alert").select(
        "ingestion_id", "coin_id", "extraction_timestamp", "reference_price", "current_price", change)
