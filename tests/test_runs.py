"""Multi-run scenarios on a small made-up landing log: both refresh modes, replay and recovery.

Every quote here is made up for the tests: coins A-D, written as (rank, price, cap).
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.operators import cursors as C
from marketlake.plans import history_jobs as H
from marketlake.plans import run as RUN
from marketlake.plans import stages as S
from marketlake.sources.tables import INPUT_SCHEMAS, Warehouse

RUNS = [
    ("2025-01-01 00:00:00", [("A", 1, 100, 600), ("B", 2, 10, 300), ("C", 11, 1, 100)]),
    ("2025-01-01 06:00:00", [("A", 1, 110, 660), ("B", 2, 9, 270), ("C", 11, 1, 100)]),
    ("2025-01-01 12:00:00", [("A", 1, 110, 660), ("B", 2, 9, 270), ("D", 51, 2, 50)]),
    ("2025-01-03 00:00:00", [("A", 1, 121, 726), ("B", 2, 6, 180), ("D", 51, 2, 50)]),
]


def payload(coin, rank, price, cap):
    return json.dumps({"id": coin, "symbol": coin.lower(), "name": f"Coin {coin}", "current_price": price,
                       "market_cap": cap, "market_cap_rank": rank})


def landing_rows(spark, run_no, now, quotes, first_id):
    import datetime as dt
    ts = dt.datetime.fromisoformat(now)
    rows = [(first_id + i, run_no, "markets", ts, p if isinstance(p, str) else payload(*p), ts)
            for i, p in enumerate(quotes)]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["quote_log"])


def fresh_warehouse(spark) -> Warehouse:
    root = os.path.join(tempfile.gettempdir(), f"marketlake-runs-{uuid.uuid4().hex[:8]}")
    wh = Warehouse.create(spark, root, bronze_buckets=4)
    wh.write("audit.cursors", C.seed(wh.read("audit.cursors"), "2024-12-31 00:00:00"))
    return wh


def run_scenario(spark, refresh, upto_run=4, stop_hook=None):
    wh = fresh_warehouse(spark)
    next_id = 1
    for n, (now, quotes) in enumerate(RUNS[:upto_run], start=1):
        wh.write("landing.raw", landing_rows(spark, n, now, quotes, next_id))
        next_id += len(quotes)
        RUN.run_increment(wh, now, RUN.RunConfig(refresh=refresh), stop_hook=stop_hook)
    return wh


def summary(wh, day):
    r = wh.read("gold.summary").where(F.col("snapshot_date") == day).collect()
    if not r:
        return None
    r = r[0]
    return (r.total_coins, r.total_market_cap, r.avg_price, r.highest_price, r.lowest_price, r.top_coin_id,
            r.top_coin_market_cap)


def dominance(wh, day):
    rows = wh.read("gold.dominance").where(F.col("snapshot_date") == day).collect()
    return {r.coin_id: r.dominance_pct for r in rows}


def gold_cursor(wh):
    return C.get_cursor(wh.read("audit.cursors"), "gold")


D = Decimal


@pytest.mark.parametrize("runs,expected_summary,expected_dom,cursor", [
    (1, (3, D("1000"), D("37"), D("100"), D("1"), "A", D("600")), {"A": D("60"), "B": D("30"), "C": D("10")}, 3),
    (2, (3, D("1030"), D("40"), D("110"), D("1"), "A", D("660")),
     {"A": D("64.0777"), "B": D("26.2136"), "C": D("9.7087")}, 6),
    (3, (4, D("1080"), D("30.5"), D("110"), D("1"), "A", D("660")),
     {"A": D("61.1111"), "B": D("25"), "C": D("9.2593"), "D": D("4.6296")}, 9),
])
def test_touched_dates_refresh(spark, runs, expected_summary, expected_dom, cursor):
    wh = run_scenario(spark, "touched_dates", runs)
    day = "2025-01-01"
    assert summary(wh, day) == expected_summary
    assert dominance(wh, day) == expected_dom
    assert gold_cursor(wh) == cursor


@pytest.mark.parametrize("runs,expected_summary,expected_dom,cursor", [
    (2, (3, D("1000"), D("37"), D("100"), D("1"), "A", D("600")), {"A": D("60"), "B": D("30"), "C": D("10")}, 3),
    (3, (1, D("50"), D("2"), D("2"), D("2"), "A", D("660")),
     {"A": D("60"), "B": D("30"), "C": D("10"), "D": D("100")}, 9),
])
def test_new_rows_refresh(spark, runs, expected_summary, expected_dom, cursor):
    wh = run_scenario(spark, "new_rows", runs)
    day = "2025-01-01"
    assert summary(wh, day) == expected_summary
    assert dominance(wh, day) == expected_dom
    assert gold_cursor(wh) == cursor


@pytest.fixture(scope="module")
def four_runs(spark):
    return run_scenario(spark, "touched_dates", 4)


def test_fourth_run(four_runs):
    wh = four_runs
    assert summary(wh, "2025-01-03") == (3, D("956"), D("43"), D("121"), D("2"), "A", D("726"))
    assert dominance(wh, "2025-01-03") == {"A": D("75.9414"), "B": D("18.8285"), "D": D("5.2301")}
    assert gold_cursor(wh) == 12


def test_silver_first_and_last_ids(four_runs):
    rows = {r.coin_id: r for r in four_runs.read("silver.daily").where(F.col("snapshot_date") == "2025-01-01")
            .collect()}
    assert {c: r.ingestion_id for c, r in rows.items()} == {"A": 1, "B": 2, "C": 3, "D": 9}
    assert {c: r.last_ingestion_id for c, r in rows.items()} == {"A": 7, "B": 8, "C": 6, "D": 9}


def test_performers_across_a_missing_day(four_runs):
    perf = {(r.coin_id, str(r.snapshot_date)): r for r in four_runs.read("gold.performers").collect()}
    for coin in "ABCD":
        row = perf[(coin, "2025-01-01")]
        assert row.performance_label == "neutral" and row.previous_price is None
    assert (perf[("A", "2025-01-03")].price_change_pct, perf[("A", "2025-01-03")].performance_label) == (
        D("10.0000"), "gainer")
    assert (perf[("B", "2025-01-03")].price_change_pct, perf[("B", "2025-01-03")].performance_label) == (
        D("-33.3333"), "loser")
    assert (perf[("D", "2025-01-03")].price_change_pct, perf[("D", "2025-01-03")].performance_label) == (
        D("0.0000"), "neutral")
    bronze = {r.coin_id: r.ingestion_id for r in four_runs.read("bronze.latest").collect()}
    assert bronze["C"] == 6
    assert ("C", "2025-01-03") not in perf


def test_rerun_changes_nothing(spark, four_runs):
    wh = four_runs
    before = {t: sorted(map(tuple, wh.read(t).drop("generated_at").collect()))
              for t in ("staging.valid", "bronze.latest", "silver.daily", "gold.summary", "audit.cursors")}
    result = RUN.run_increment(wh, "2025-01-03 06:00:00")
    assert not any(result.ran.values())
    after = {t: sorted(map(tuple, wh.read(t).drop("generated_at").collect())) for t in before}
    assert before == after


STOPS = ["quality:staging", "quality:metrics", "bronze:data", "silver:data", "gold:summary", "gold:dominance"]


@pytest.mark.parametrize("stop_at", STOPS)
def test_stop_between_writes_then_rerun_equals_clean_run(spark, four_runs, stop_at):
    wh = fresh_warehouse(spark)
    now, quotes = RUNS[0]
    wh.write("landing.raw", landing_rows(spark, 1, now, quotes, 1))

    def stop(step):
        if step == stop_at:
            raise S.StageStop(step)

    with pytest.raises(S.StageStop):
        RUN.run_increment(wh, now, stop_hook=stop)
    RUN.run_increment(wh, now)
    clean = run_scenario(spark, "touched_dates", 1)
    for table in ("staging.valid", "rejected.records", "audit.quality", "bronze.latest", "silver.daily",
                  "gold.summary", "gold.dominance", "gold.performers", "audit.cursors"):
        # Clock columns and the audit run id differ by design: the resumed history has one more run.
        drop = [c for c in ("generated_at", "updated_at", "created_at", "rejected_at", "run_id")
                if c in wh.read(table).columns]
        got = sorted(map(tuple, wh.read(table).drop(*drop).collect()))
        want = sorted(map(tuple, clean.read(table).drop(*drop).collect()))
        assert got == want, table


def test_metrics_cover_rows_that_land_between_a_stop_and_the_rerun(spark):
    wh = fresh_warehouse(spark)
    (now, quotes), (later, more) = RUNS[:2]
    wh.write("landing.raw", landing_rows(spark, 1, now, quotes, 1))

    def stop(step):
        if step == "quality:metrics":
            raise S.StageStop(step)

    with pytest.raises(S.StageStop):
        RUN.run_increment(wh, now, stop_hook=stop)
    wh.write("landing.raw", landing_rows(spark, 2, later, more, len(quotes) + 1))
    RUN.run_increment(wh, later)
    metrics = wh.read("audit.quality").collect()
    assert [m.total_records for m in metrics] == [len(quotes) + len(more)]


def test_gate_failure_holds_rows_for_the_next_run_and_replay_matches(spark):
    # Made-up log: the second window has one bad quote in two and fails the 95% gate.
    windows = [
        ("2025-01-01 00:10:00", [("A", 1, 100, 600), ("B", 2, 10, 300)]),
        ("2025-01-01 06:10:00", [("A", 1, 105, 630), '{"id": "B", "current_price": "oops"}']),
        ("2025-01-01 12:10:00", [("B", 2, 11, 330), ("C", 3, 1, 90)]),
        ("2025-01-02 00:10:00", [("A", 1, 90, 540)]),
        ("2025-01-02 06:10:00", ['{"id": ""}']),
    ]
    wh = fresh_warehouse(spark)
    next_id = 1
    parts = []
    for n, (now, quotes) in enumerate(windows, start=1):
        parts.append(landing_rows(spark, n, now, quotes, next_id))
        next_id += len(quotes)
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    wh.write("landing.raw", log)
    results = H.replay_runs(wh, H.run_windows(wh.read("landing.raw")))
    assert [r.status for r in results] == ["success", "failed", "success", "success", "failed"]
    sequential = sorted(map(tuple, wh.read("silver.daily").select(
        "coin_id", "snapshot_date", "symbol", "coin_name", "current_price", "market_cap", "market_cap_rank",
        "ingestion_id", "last_ingestion_id", "processed_at").collect()))
    set_based = sorted(map(tuple, H.replayed_snapshots(log).collect()))
    assert sequential == set_based
    a_day1 = [r for r in sequential if r[0] == "A" and str(r[1]) == "2025-01-01"][0]
    assert a_day1[7] == 1 and a_day1[8] == 3  # first id from the first run, last from the held-back quote
