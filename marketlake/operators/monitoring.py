"""Monitoring of the landing log: replays, late batches, payload schema drift, cheap counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import payload as P
from marketlake.functions.clock import run_window, whole_seconds_between

LATE_AFTER_SECONDS = 6 * 3600


def replayed_payloads(landing: DataFrame) -> DataFrame:
    """Payload texts (compared byte for byte) that landed in two or more batches.

    Most payloads are unique, so a first pass groups only a 64-bit hash and
    the text length to find candidate groups; only candidates' full texts
    are then shuffled for the exact grouping. Both passes combine map-side,
    so a payload repeated very many times does not overload one task.
    """
    keyed = landing.select("ingestion_id", "batch_id", "payload",
                           F.xxhash64("payload").alias("_h"), F.length("payload").alias("_len"))
    candidates = (keyed.groupBy("_h", "_len")
                  .agg(F.min("batch_id").alias("_b0"), F.max("batch_id").alias("_b1"))
                  .where(F.col("_b0") != F.col("_b1")).select("_h", "_len"))
    rows = keyed.join(candidates, ["_h", "_len"], "left_semi")
    per_batch = rows.groupBy("_h", "payload", "batch_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ingestion_id").alias("_first"))
    groups = per_batch.groupBy("_h", "payload").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("batches"),
        F.min(F.struct("_first", "batch_id")).alias("_f"))
    return groups.where(F.col("batches") >= 2).select(
        F.col("_f._first").alias("first_ingestion_id"), F.col("_f.batch_id").alias("first_batch_id"),
        F.col("copies").cast("bigint").alias("copies"), F.col("batches").cast("bigint").alias("batches"))


def late_landings(landing: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Batches that landed more than one run window after their extraction."""
    per_batch = landing.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("extraction_timestamp").alias("extracted_at"),
        F.min("created_at").alias("landed_at"))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("extracted_at"), F.col("landed_at"))
    late = per_batch.where(delay_us > F.lit(late_after_seconds * 1000000))
    return late.select("batch_id", "row_count", "extracted_at", "landed_at",
                       whole_seconds_between(F.col("extracted_at"), F.col("landed_at")).alias("delay_seconds"),
                       (F.to_date("landed_at") != F.to_date("extracted_at")).alias("changes_day"))


def payload_key_profile(landing: DataFrame) -> DataFrame:
    """Per landing day, top-level key and JSON type: how many payloads hold that key with that type."""
    parsed = P.parse_column(landing.select("created_at", "payload"), "payload", "_doc")
    objects = parsed.where(F.col("payload").rlike(r"^\s*\{"))
    keys = objects.select(F.to_date("created_at").alias("landing_date"),
                          F.explode(F.try_variant_get("_doc", "$", "map<string,variant>")).alias("json_key", "_v"))
    typed = keys.select("landing_date", "json_key", P.json_value_kind(P.json_type(F.col("_v"))).alias("json_type"))
    return typed.groupBy("landing_date", "json_key", "json_type").agg(F.count(F.lit(1)).alias("payload_count"))


def approx_coins_per_day(valid_quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct coins with a valid quote per extraction day (HyperLogLog++)."""
    return valid_quotes.groupBy(F.to_date("extraction_timestamp").alias("quote_date")).agg(
        F.approx_count_distinct("coin_id", rsd).cast("double").alias("coins_estimate"))


def stale_coins(bronze: DataFrame, quotes: DataFrame, landing: DataFrame, max_runs: int) -> DataFrame:
    """Coins that more than ``max_runs`` runs have left as they were: last_update and runs_since_update per coin.

    ``quotes`` are the valid quotes (coin_id, ingestion_id, created_at) merged into the latest state ``bronze``. A run is a
    six-hour window in which anything landed.
    """
    latest = quotes.groupBy("coin_id").agg(F.max_by("created_at", "ingestion_id").alias("_quoted"))
    updates = bronze.select("coin_id", "updated_at").join(latest, "coin_id", "full_outer").select(
        "coin_id", F.coalesce("_quoted", "updated_at").alias("last_update"))
    dated = updates.withColumn("slot", run_window(F.col("last_update")))
    runs = landing.select(run_window(F.col("created_at")).alias("slot")).distinct().withColumn("_runs", F.lit(1))
    # One row per slot that holds an update or a run, at most four a day.
    slots = dated.select("slot").distinct().join(runs, "slot", "full_outer")
    later = Window.orderBy("slot").rowsBetween(1, Window.unboundedFollowing)
    counted = slots.select("slot", F.coalesce(F.sum("_runs").over(later), F.lit(0)).alias("runs_since_update"))
    return dated.join(counted, "slot").where(F.col("runs_since_update") > max_runs).select(
        "coin_id", "last_update", "runs_since_update")
