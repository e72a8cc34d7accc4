"""Continuous ingestion with Structured Streaming: the landing log read as a stream.

* :func:`run_landing_stream` lands each micro-batch and runs every stage on
  it (quality, bronze, silver, gold) from the warehouse cursors;
* :func:`latest_state_stream` keeps the latest-state table current, one keyed
  upsert per micro-batch;
* :func:`window_metrics_stream` keeps per-window validation metrics current
  with a stateful aggregation and a keyed upsert of the changed windows.

State lives in the warehouse tables and in the query checkpoint, so
``foreachBatch`` needs no state store of its own. Micro-batches are
delivered at least once; every write they make is idempotent (landing,
staging and rejects per id, metrics per key, cursors
forward only), so a batch replayed after a stop changes nothing twice. No
event-time watermark is used: a late record is processed in the run that
consumes it, as in the batch runs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryException

from marketlake.functions.clock import run_window
from marketlake.operators import cursors as C
from marketlake.operators import layers, quality
from marketlake.operators.merge import insert_missing, upsert
from marketlake.plans import run as RUN
from marketlake.plans.stages import StageStop
from marketlake.sources.tables import INPUT_SCHEMAS, Warehouse, bronze_bucket

log = logging.getLogger(__name__)


def table_files(folder: str, name: str) -> str:
    """The path of a Parquet table for a file stream, whether the table is one file or a folder of files."""
    # A stream takes a single file only through a pattern; this one matches the table's own name and no other.
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def file_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """Files of an input table as a stream with the declared schema, oldest files first.

    Each micro-batch takes ``max_files`` files, by default all that have arrived.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)


def drain(query: StreamingQuery) -> None:
    """Wait until a stream has taken in everything that was there, and raise what stopped it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_landing_stream(wh: Warehouse, source: str, checkpoint: str, config: RUN.RunConfig | None = None,
                       stop_hook=None, max_files: int | None = None) -> list:
    """Land and fully process every micro-batch of the landing stream until it is drained.

    The rows of each micro-batch that the landing table lacks are added to it, then one audited run consumes it with
    ``now`` = the batch's latest landing time. Stages read above their cursors; when new rows have lower ids, as in a file
    that arrives late, the cursors first go back to them, so that files may arrive in any order. What has landed since is
    then read again, and counted again in the late run's quality metrics. A failed quality gate is recorded by
    the run and does not stop the stream; the held-back rows are merged by
    the next run. ``stop_hook(step)`` may raise to simulate a stop.
    """
    results = []

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        now, low, high = batch.agg(F.max("created_at"), F.min("ingestion_id"), F.max("ingestion_id")).first()
        if now is None:
            return
        # A landing batch can span two micro-batches, so rows are added by id and no partition is replaced.
        landed = wh.read("landing.raw").where(F.col("ingestion_id").between(low, high))
        new = insert_missing(landed, batch, ["ingestion_id"])
        lowest = new.agg(F.min("ingestion_id")).first()[0]
        if lowest is not None:
            # Before the rows land: after a stop in between, the repeated micro-batch still finds them missing.
            passed = C.reopen(wh.read("audit.cursors"), lowest, now).collect()
            if passed:
                wh.write("audit.cursors", wh.spark.createDataFrame(passed, INPUT_SCHEMAS["stage_cursors"]))
        wh.append("landing.raw", new)
        if stop_hook is not None:
            stop_hook(f"batch{batch_id}:landed")
        results.append(RUN.run_increment(wh, now, config, stop_hook=stop_hook))

    query = (file_stream(wh.spark, source, "quote_log", max_files).writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(query)
    return results


def run_landing_stream_with_restart(wh: Warehouse, source: str, checkpoint: str, stop_at: str,
                                    config: RUN.RunConfig | None = None, max_files: int | None = None) -> list:
    """Run the stream, stop it at ``stop_at``, then restart it from the same checkpoint and drain."""
    def stop(step: str) -> None:
        if step == stop_at:
            raise StageStop(step)

    try:
        run_landing_stream(wh, source, checkpoint, config, stop_hook=stop, max_files=max_files)
    except (StreamingQueryException, StageStop) as exc:
        log.info("landing stream stopped: %s", str(exc).splitlines()[0])
    return run_landing_stream(wh, source, checkpoint, config, max_files=max_files)


def merge_latest_forward(bronze: DataFrame, incoming: DataFrame, now) -> DataFrame:
    """Latest-state upsert that only moves a coin forward: an older quote never replaces a newer one.

    This makes the result independent of how the stream is cut into
    micro-batches and of the order they arrive in.
    """
    guarded = incoming.alias("s").join(bronze.select("coin_id", F.col("ingestion_id").alias("_old")), "coin_id",
                                       "left").where(F.col("_old").isNull() | (F.col("ingestion_id") > F.col("_old")))
    return layers.merge_latest(bronze, guarded.drop("_old"), now)


def latest_state_stream(wh: Warehouse, source: str, checkpoint: str, max_files: int | None = None) -> None:
    """Validate each micro-batch and upsert its latest valid quote per coin into the latest-state table."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max("created_at")).first()[0]
        if now is None:
            return
        incoming = layers.latest_quotes(layers.project_quotes(quality.validate(batch.select(
            "ingestion_id", "payload"))))
        buckets = F.col("bucket").isin([r.b for r in incoming.select(
            bronze_bucket(F.col("coin_id"), wh.bronze_buckets).alias("b")).distinct().collect()])
        target = wh.read("bronze.latest").where(buckets).drop("bucket")
        merged = merge_latest_forward(target, incoming, now)
        wh.write("bronze.latest", merged.withColumn("bucket", bronze_bucket(F.col("coin_id"), wh.bronze_buckets)))

    query = (file_stream(wh.spark, source, "quote_log", max_files).writeStream.foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(query)


METRICS_COLUMNS = ("window_start", "total_records", "valid_records", "invalid_records", "quality_score")


def window_metrics_stream(spark: SparkSession, source: str, checkpoint: str, table: str,
                          max_files: int | None = None) -> None:
    """Per six-hour landing window: running validation counts, upserted into ``table`` per micro-batch.

    The counts are a stateful streaming aggregation (update mode), so a
    window split across micro-batches accumulates in the checkpointed state
    and each batch rewrites only the windows it changed.
    """
    v = quality.validate(file_stream(spark, source, "quote_log", max_files).select("ingestion_id", "payload", "created_at"))
    counts = (v.withColumn("window_start", run_window(F.col("created_at")))
              .groupBy("window_start")
              .agg(F.count(F.lit(1)).alias("total_records"), F.count_if("is_valid").alias("valid_records")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.withColumn("invalid_records", F.col("total_records") - F.col("valid_records"))
                .withColumn("quality_score", quality.score(F.col("valid_records"), F.col("total_records")))
                .withColumn("window_date", F.to_date("window_start")))
        schema = rows.select(*METRICS_COLUMNS, "window_date").schema
        try:
            current = spark.read.schema(schema).parquet(table)
        except Exception:  # the table does not exist before the first batch
            current = spark.createDataFrame([], schema)
        current = current.join(rows.select("window_date").distinct(), "window_date", "left_semi")
        merged = upsert(current.select(*METRICS_COLUMNS, "window_date"), rows.select(*METRICS_COLUMNS, "window_date"),
                        ["window_start"], ["total_records", "valid_records", "invalid_records", "quality_score"])
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_date").parquet(table))

    query = (counts.writeStream.outputMode("update").foreachBatch(per_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    drain(query)
