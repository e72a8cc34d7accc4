"""Recovered and withdrawn quotes correct the days that they belong to, once.

All quotes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from marketlake.operators import layers, quality
from marketlake.plans.history_jobs import history_warehouse, reporting_delay, withdraw_implausible_quotes
from marketlake.plans.recovery import recover_quotes, withdraw_quotes
from marketlake.plans.stages import refresh_dominance, refresh_performers, refresh_summary
from marketlake.sources.tables import INPUT_SCHEMAS, bronze_bucket

T0 = dt.datetime(2025, 1, 1)
NOW = "2025-03-01 00:00:00"


def payload(coin, price, cap=10, **others):
    return json.dumps({"id": coin, "symbol": coin, "name": coin, "current_price": price, "market_cap": cap,
                       "market_cap_rank": 1} | others)


# id, day, payload
ROWS = [
    (1, 0, payload("a", 1)), (2, 0, payload("a", "2.5")),              # replaces the day's snapshot
    (3, 1, payload("a", "3")), (4, 1, payload("a", 4)),                # a later valid quote stays
    (5, 2, payload("a", "4e-3", "7")),                                 # fills a missing day
    (6, 3, payload("a", " 5")), (7, 3, payload("a", "5,0")), (8, 3, payload("a", "0")), (9, 3, payload("a", "5", name="")),
    (10, 3, payload("a", "5\n")), (11, 3, payload("a", "-5")), (12, 3, payload("a", "05")), (13, 3, "broken"),
]


def content(wh, *tables):
    return [sorted(map(str, wh.read(t).collect())) for t in tables]


def test_recovery_corrects_history_once(spark, tmp_path):
    log = [(n, n, "markets", T0 + dt.timedelta(days=d), p, T0) for n, d, p in ROWS]
    spark.createDataFrame(log, INPUT_SCHEMAS["quote_log"]).write.parquet(str(tmp_path / "quote_log.parquet"))
    wh = history_warehouse(spark, str(tmp_path), "recovery-test")
    found = recover_quotes(wh, NOW).collect()
    assert {(r.snapshot_date.day, r.ingestion_id, float(r.current_price), r.replaced) for r in found} == {
        (1, 2, 2.5, True), (3, 5, 0.004, False)}
    assert {r.ingestion_id for r in wh.read("staging.valid").collect()} == {1, 2, 3, 4, 5}
    assert {r.ingestion_id for r in wh.read("rejected.records").collect()} == {6, 7, 8, 9, 10, 11, 12, 13}
    assert {(r.snapshot_date.day, r.ingestion_id) for r in wh.read("silver.daily").collect()} == {(1, 2), (2, 4), (3, 5)}
    tables = ("staging.valid", "rejected.records", "silver.daily")
    before = content(wh, *tables)
    assert recover_quotes(wh, NOW).isEmpty() and content(wh, *tables) == before


def test_a_day_without_rejected_rows_left_is_emptied(spark, tmp_path):
    log = [(1, 1, "markets", T0, payload("a", "1"), T0)]
    spark.createDataFrame(log, INPUT_SCHEMAS["quote_log"]).write.parquet(str(tmp_path / "quote_log.parquet"))
    wh = history_warehouse(spark, str(tmp_path), "recovery-test")
    recover_quotes(wh, NOW)
    assert wh.read("rejected.records").isEmpty() and wh.read("silver.daily").count() == 1


def test_text_numbers_count_only_when_asked_for(spark):
    rows = spark.createDataFrame([(1, payload("a", "2.5"))], "ingestion_id long, payload string")
    assert layers.project_quotes(quality.validate(rows)).isEmpty()
    assert layers.project_quotes(quality.validate(rows, text_numbers=True)).count() == 1


# id, coin, day, price; quotes 3, 4, 6, 8 and 9 are withdrawn.
PRICES = [(1, "a", 0, 10), (2, "a", 1, 11), (3, "a", 1, 999), (4, "a", 2, 999), (5, "a", 3, 12), (6, "b", 0, 999),
          (7, "b", 0, 5), (8, "c", 4, 999), (9, "b", 5, 999), (10, "a", 6, 13)]
WRONG = {3, 4, 6, 8, 9}
REPORTS = ("gold.summary", "gold.dominance", "gold.performers")


def full_warehouse(spark, folder, rows):
    """All layers, as they are when every day has been through a run."""
    log = [(n, n, "markets", T0 + dt.timedelta(days=d), payload(c, p), T0) for n, c, d, p in rows]
    spark.createDataFrame(log, INPUT_SCHEMAS["quote_log"]).write.parquet(f"{folder}/quote_log.parquet")
    wh = history_warehouse(spark, folder, "withdrawal-test")
    latest = layers.merge_latest(wh.empty("bronze.latest").drop("bucket"), layers.latest_quotes(wh.read("staging.valid")), NOW)
    wh.write("bronze.latest", latest.withColumn("bucket", bronze_bucket(latest["coin_id"], wh.bronze_buckets)))
    daily = wh.read("silver.daily")
    wh.start_carried(daily)
    dates = [r[0] for r in daily.select("snapshot_date").distinct().collect()]
    for table, report in zip(REPORTS, (refresh_summary(daily, dates, NOW), refresh_dominance(daily, dates, NOW),
                                       refresh_performers(daily, daily, NOW))):
        wh.write(table, report)
    return wh


def test_withdrawal_leaves_what_the_other_quotes_give(spark, tmp_path):
    wh = full_warehouse(spark, str(tmp_path / "all"), PRICES)
    wrong = spark.createDataFrame([(n,) for n in WRONG], "ingestion_id long")
    found = withdraw_quotes(wh, wrong, "wrong price", NOW).collect()
    assert {(r.coin_id, r.snapshot_date.day, r.removed, r.ingestion_id, r.previous_price and int(r.previous_price),
             r.performance_label) for r in found} == {
        ("a", 2, False, 2, 10, "gainer"), ("a", 3, True, None, None, None), ("a", 4, False, 5, 11, "gainer"),
        ("c", 5, True, None, None, None), ("b", 6, True, None, None, None)}
    assert {(r.ingestion_id, r.rejection_reason) for r in wh.read("rejected.records").collect()} == {
        (n, "wrong price") for n in WRONG}
    clean = full_warehouse(spark, str(tmp_path / "clean"), [r for r in PRICES if r[0] not in WRONG])
    tables = ("staging.valid", "bronze.latest", "silver.daily", "silver.carried", *REPORTS)
    for table, mine, other in zip(tables, content(wh, *tables), content(clean, *tables)):
        assert mine == other, table
    assert withdraw_quotes(wh, wrong, "wrong price", NOW).isEmpty() and content(wh, *tables) == content(clean, *tables)


def test_quotes_wait_for_a_run_that_passes(spark, tmp_path):
    def at(hour):
        return T0 + dt.timedelta(hours=hour)

    # id, coin, hours of extraction and landing; a broken payload makes its run fail.
    rows = [(1, "a", 0, 1), (2, "b", 0, 2), (3, "a", 6, 7), (4, None, 6, 8), (5, "a", 6, 13), (6, "b", 7, 14),
            (7, "a", 25, 25), (8, None, 25, 26)]
    log = [(n, n, "markets", at(e), payload(c, 1) if c else "broken", at(c_)) for n, c, e, c_ in rows]
    spark.createDataFrame(log, INPUT_SCHEMAS["quote_log"]).write.parquet(str(tmp_path / "quote_log.parquet"))
    found = sorted(tuple(r) for r in reporting_delay(spark, str(tmp_path)).collect())
    # Quote a of 06:00 landed in a failed run and is taken up at 14:00, eight hours later.
    assert found == [(dt.date(2025, 1, 1), 4, 2, 0, 8 * 3600), (dt.date(2025, 1, 2), 1, 0, 1, None)]


def test_a_withdrawal_checks_the_log_once(spark, tmp_path, monkeypatch):
    log = [(n, n, "markets", T0 + dt.timedelta(days=n), payload("a", 1000 if n == 2 else 1), T0) for n in range(4)]
    spark.createDataFrame(log, INPUT_SCHEMAS["quote_log"]).write.parquet(str(tmp_path / "quote_log.parquet"))
    spark.createDataFrame([], INPUT_SCHEMAS["coin_daily"]).write.parquet(str(tmp_path / "coin_daily.parquet"))
    validate, calls = quality.validate, []
    monkeypatch.setattr(quality, "validate", lambda *args, **options: calls.append(args) or validate(*args, **options))
    found = withdraw_implausible_quotes(spark, str(tmp_path)).collect()
    assert {(r.snapshot_date.day, r.removed) for r in found} == {(3, True), (4, False)}
    assert len(calls) == 1
