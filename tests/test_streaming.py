"""Streams equal their batch counterparts, and a restarted stream equals an uninterrupted one."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from marketlake.operators import cursors, layers
from marketlake.plans import feed_jobs, log_jobs
from marketlake.plans.landing import land_feed
from marketlake.sources.tables import INPUT_SCHEMAS, Warehouse, read_input
from marketlake.streaming import jobs as stream_jobs
from marketlake.streaming.landing import run_landing_stream
from marketlake.streaming.pages import page_landing_stream

LATEST = ["coin_id", "symbol", "coin_name", "current_price", "market_cap", "market_cap_rank", "ingestion_id"]


def rows(df, cols=None):
    return Counter(map(tuple, (df.select(*cols) if cols else df).collect()))


def expected_latest(spark, folder):
    """coin_latest with every coin that has valid quotes replaced by its highest-id valid quote."""
    latest = log_jobs.latest_state_from_log(spark, folder).select(*LATEST)
    kept = read_input(spark, folder, "coin_latest").join(latest.select("coin_id"), "coin_id", "left_anti")
    return kept.select(*LATEST).unionByName(latest)


def test_stream_metrics_equal_batch(spark, sf001):
    stream = stream_jobs.stream_quality_metrics(spark, sf001)
    batch = log_jobs.batch_quality_metrics(spark, sf001)
    assert rows(stream) == rows(batch.select(*stream.columns))


def test_stream_latest_state(spark, sf001):
    assert rows(stream_jobs.stream_latest_state(spark, sf001)) == rows(expected_latest(spark, sf001))


def test_stream_page_landing_equals_batch_landing(spark, sf001):
    def key(r):
        return r.source_name, r.extraction_timestamp, json.dumps(json.loads(r.payload), sort_keys=True)

    stream = stream_jobs.stream_page_landing(spark, sf001).collect()
    batch = feed_jobs.land_feed_pages(spark, sf001).collect()
    assert Counter(map(key, stream)) == Counter(map(key, batch))
    assert len({r.ingestion_id for r in stream}) == len(stream)


def test_page_landing_does_not_depend_on_the_micro_batches(spark, sf001, tmp_path):
    fetched = read_input(spark, sf001, "feed_pages")
    for part in range(3):
        fetched.where(F.col("page_key") % 3 == part).coalesce(1).write.mode("append").parquet(str(tmp_path / "pages"))
    cut, whole = Warehouse(spark, str(tmp_path / "cut")), Warehouse(spark, str(tmp_path / "whole"))
    page_landing_stream(cut, str(tmp_path / "pages"), str(tmp_path / "state"), max_files=1)
    land_feed(whole, fetched, "2025-03-08 00:00:00")
    columns = ["source_name", "extraction_timestamp", "payload"]
    assert rows(cut.read("landing.raw"), columns) == rows(whole.read("landing.raw"), columns)


def test_restarted_stream_equals_uninterrupted(spark, sf001):
    plain = stream_jobs.stream_landing_runs(spark, sf001)
    restarted = stream_jobs.stream_restart_checkpoint(spark, sf001)
    assert rows(plain) == rows(restarted)
    assert rows(plain) == rows(expected_latest(spark, sf001))


def test_batch_split_across_micro_batches_lands_whole(spark, sf0001, tmp_path):
    log = read_input(spark, sf0001, "quote_log")
    batch = log.groupBy("batch_id").agg(F.count("*").alias("n"), F.min("ingestion_id").alias("first")).orderBy(F.desc("n")).first()
    few = log.where(F.col("ingestion_id").between(batch["first"] - 3, batch["first"] + batch["n"] + 3)).cache()
    cut = batch["first"] + batch["n"] // 2
    for part in (F.col("ingestion_id") <= cut, F.col("ingestion_id") > cut):
        few.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write("audit.cursors", cursors.seed(wh.read("audit.cursors"), "2025-01-01 00:00:00"))
    run_landing_stream(wh, str(tmp_path / "log"), str(tmp_path / "state"), max_files=1)
    assert rows(wh.read("landing.raw"), ["ingestion_id"]) == rows(few, ["ingestion_id"])


def test_history_rebuild_keys_are_unique(spark, sf001):
    snaps = log_jobs.history_snapshots(spark, sf001)
    assert snaps.count() == snaps.select("coin_id", "snapshot_date").distinct().count()
    assert snaps.where(F.col("current_price").isNull()).count() == 0
    assert set(snaps.columns) >= set(layers.QUOTE_COLUMNS)


def test_files_that_arrive_out_of_order_give_the_same_tables(spark, tmp_path):
    """The quotes are made up for the test; the file with the lowest ids arrives last."""
    at = dt.datetime(2025, 3, 1, 6)
    files = {"one": [(5, "a", 5), (6, "b", 6)], "two": [(7, "a", 7)], "late": [(2, "c", 2), (3, "b", 3)]}
    whs = {}
    for name, order in (("cut", list(files)), ("whole", [None])):
        wh = whs[name] = Warehouse(spark, str(tmp_path / name / "wh"))
        wh.write("audit.cursors", cursors.seed(wh.read("audit.cursors"), at))
        for part in order:
            quotes = files[part] if part else sum(files.values(), [])
            rows = [(n, n, "markets", at, json.dumps({"id": c, "symbol": c, "name": c, "current_price": p, "market_cap": 10,
                                                      "market_cap_rank": 1}), at) for n, c, p in quotes]
            source = tmp_path / name / "files"
            spark.createDataFrame(rows, INPUT_SCHEMAS["quote_log"]).coalesce(1).write.mode("append").parquet(str(source))
            run_landing_stream(wh, str(source), str(tmp_path / name / "state"))
    for table in ("landing.raw", "bronze.latest", "silver.daily", "gold.summary", "gold.dominance"):
        columns = [c for c in whs["cut"].read(table).columns if c != "ingestion_id" or table != "silver.daily"]
        assert rows_of(whs["cut"], table, columns) == rows_of(whs["whole"], table, columns)
    assert {r.coin_id: r.ingestion_id for r in whs["cut"].read("bronze.latest").collect()} == {"a": 7, "b": 6, "c": 2}
    staged = whs["cut"].read("staging.valid").select("ingestion_id").collect()
    assert sorted(r[0] for r in staged) == [2, 3, 5, 6, 7]


def rows_of(wh, table, columns):
    return rows(wh.read(table), columns)
