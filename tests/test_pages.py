"""Feed pages to landed records, and quality scores at their rounding edges.

All pages and quotes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.operators import cursors, quality
from marketlake.plans.landing import land_feed, register_fetches, run_feed, run_feed_windows
from marketlake.plans.run import RunConfig
from marketlake.plans.stages import bronze_stage, quality_stage
from marketlake.sources import feed
from marketlake.sources import pages as P
from marketlake.sources.tables import INPUT_SCHEMAS, Warehouse


def quote(coin, rank=1):
    return {"id": coin, "symbol": coin, "name": coin.title(), "current_price": 1.5, "market_cap": 10,
            "market_cap_rank": rank}


T0 = dt.datetime(2025, 3, 1, 0, 0, 5)
T1 = dt.datetime(2025, 3, 1, 0, 30, 0)
T2 = dt.datetime(2025, 3, 1, 6, 0, 5)

PAGES = [
    # page_key, requested_at, page_no, status, body
    (1, T0, 1, 200, json.dumps([quote("a"), quote("b", 2)])),
    (2, T1, 1, 200, json.dumps([quote("a"), quote("b", 2), quote("c", 3)])),   # later refetch wins
    (3, T0, 2, 500, '{"error": "server"}'),
    (4, T0, 3, 200, "[]"),
    (5, T2, 1, 200, '[{"id": "a", "id": "a", "symbol": "a"}, null, "text", 7, [1]]'),
    (6, T2, 2, 200, '[{"id": "x", "sym'),                                        # truncated
    (7, T2, 3, 429, None),
    (8, T2, 4, 200, '[{"id": "a"}] junk ]'),                                     # text after the array
    (9, T2, 5, 200, '[{"id": "a", "id": "b"}] junk ]'),
]


@pytest.fixture()
def pages(spark):
    rows = [(k, "markets", t, n, 250, s, 10, b) for k, t, n, s, b in PAGES]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["feed_pages"])


def test_split_keeps_order_and_odd_elements(pages):
    out = {(r.page_key, r.element_no): r.record for r in P.split_records(pages).collect()}
    assert json.loads(out[(2, 3)])["id"] == "c"
    assert out[(5, 1)] == '{"id":"a","id":"a","symbol":"a"}'
    assert [out[(5, i)] for i in range(2, 6)] == ["null", '"text"', "7", "[1]"]
    assert not any(k in (3, 4, 6, 7, 8, 9) for k, _ in out)


def test_guard_flags_groups_without_usable_fetch(pages):
    g = {(str(r.window_start), r.page_no): r for r in P.extract_guard(pages).collect()}
    assert (g[("2025-03-01 00:00:00", 1)].fetches, g[("2025-03-01 00:00:00", 1)].records) == (2, 3)
    assert g[("2025-03-01 00:00:00", 2)].fails and g[("2025-03-01 00:00:00", 3)].fails
    assert not g[("2025-03-01 06:00:00", 1)].fails
    assert g[("2025-03-01 06:00:00", 2)].fails and g[("2025-03-01 06:00:00", 3)].fails


def test_ids_follow_window_page_position_and_ignore_partitioning(pages):
    ids = {(r.page_key, r.element_no): r.ingestion_id for r in P.assign_ids(pages, 100, 9).collect()}
    assert ids == {(2, 1): 101, (2, 2): 102, (2, 3): 103, (5, 1): 104, (5, 2): 105, (5, 3): 106, (5, 4): 107,
                   (5, 5): 108}
    shuffled = {(r.page_key, r.element_no): r.ingestion_id
                for r in P.assign_ids(pages.repartition(5, "page_no"), 100, 9).collect()}
    assert shuffled == ids


def test_landing_rows_and_batches(pages):
    rows = P.assign_ids(pages, 100, 9).collect()
    assert {r.batch_id for r in rows} == {10, 11}
    assert all(r.extraction_timestamp in (T1, T2) for r in rows)


@pytest.mark.parametrize("valid,total,score,passed", [
    (19, 20, Decimal("95.00"), True), (18, 20, Decimal("90.00"), False), (1, 32, Decimal("3.12"), False),
    (0, 5, Decimal("0.00"), False), (5, 5, Decimal("100.00"), True),
])
def test_quality_score_rounding(spark, valid, total, score, passed):
    df = spark.createDataFrame([(i < valid,) for i in range(total)], "is_valid boolean")
    row = quality.gate(quality.quality_metrics(df), 95.0).first()
    assert (row.valid_records, row.invalid_records, row.quality_score, row.passed) == (
        valid, total - valid, score, passed)


def test_empty_batch_gives_no_metrics_row(spark):
    df = spark.createDataFrame([], "is_valid boolean")
    assert quality.quality_metrics(df).count() == 0
    assert quality.quality_metrics(df.withColumn("k", F.lit(1)), by=["k"]).count() == 0


LANDED = ["ingestion_id", "batch_id", "source_name", "extraction_timestamp", "payload"]


@pytest.fixture()
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def fetches(spark, *rows):
    """Successful fetches given as (page_key, requested_at, page_no, coins)."""
    return spark.createDataFrame([(key, "markets", at, page, 250, 200, 10, json.dumps([quote(c) for c in coins]))
                                  for key, at, page, coins in rows], INPUT_SCHEMAS["feed_pages"])


def landed(wh):
    return sorted(map(tuple, wh.read("landing.raw").select(*LANDED).collect()))


def coins(wh):
    return {r.ingestion_id: json.loads(r.payload)["id"] for r in wh.read("landing.raw").collect()}


def test_landing_the_same_pages_again_changes_nothing(wh, pages):
    first, _ = land_feed(wh, pages, "2025-03-01 07:00:00")
    once = sorted(map(tuple, first.select(*LANDED).collect()))
    _, failed = land_feed(wh, pages, "2025-03-01 07:05:00")
    assert len(once) == 8 and landed(wh) == once
    assert failed.count() == 6


def test_pages_fetched_at_one_time_all_land(spark, wh):
    land_feed(wh, fetches(spark, (1, T0, 1, "ab")), T0)
    land_feed(wh, fetches(spark, (2, T0, 2, "c")), T0)
    assert coins(wh) == {1: "a", 2: "b", 3: "c"}


def test_an_old_window_landed_again_keeps_its_ids(spark, wh):
    old, new = fetches(spark, (1, T0, 1, "ab")), fetches(spark, (2, T2, 1, "cd"))
    for pages in (old, new, old):
        land_feed(wh, pages, T2)
    assert coins(wh) == {1: "a", 2: "b", 3: "c", 4: "d"}


def test_a_later_fetch_replaces_the_landed_one_and_an_older_does_not(spark, wh):
    first, later = fetches(spark, (1, T0, 1, "ab"), (2, T0, 2, "x")), fetches(spark, (3, T1, 1, "abc"))
    for pages in (first, later, first):
        land_feed(wh, pages, T1)
    assert coins(wh) == {3: "x", 4: "a", 5: "b", 6: "c"}


def test_a_stop_before_the_records_land_is_repaired_by_landing_again(spark, wh):
    pages = fetches(spark, (1, T0, 1, "ab"))
    register_fetches(wh, P.chosen_fetches(pages))
    assert coins(wh) == {}
    land_feed(wh, fetches(spark, (2, T2, 1, "c")), T2)
    land_feed(wh, pages, T2)
    assert coins(wh) == {1: "a", 2: "b", 3: "c"}


def test_landing_keeps_one_folder_per_day(spark, wh, tmp_path):
    day = dt.timedelta(days=1)
    land_feed(wh, fetches(spark, *[(n, T0 + day * (n % 2), n, "ab") for n in range(20)]), T0)
    assert len(list((tmp_path / "wh" / "landing" / "raw").glob("day=*"))) == 2


def test_a_run_starts_with_the_pages_of_the_feed(spark, wh, tmp_path):
    wh.write("audit.cursors", cursors.seed(wh.read("audit.cursors"), T0))
    for page, names in enumerate(("ab", "c"), start=1):
        (tmp_path / f"page-{page}.json").write_text(json.dumps([quote(c) for c in names]))
    feed.register(spark)
    fetched = spark.read.format("marketfeed").option("url", f"file://{tmp_path}/page-{{page}}.json")
    now = dt.datetime(2025, 3, 1, 12)
    # The source stamps every read with its own time, so the pages are fixed before they are landed.
    fetched.option("pages", "1,2").load().write.parquet(str(tmp_path / "fetched"))
    result = run_feed(wh, spark.read.parquet(str(tmp_path / "fetched")), now)
    assert result.status == "success"
    assert {r.coin_id for r in wh.read("bronze.latest").collect()} == {"a", "b", "c"}


def test_a_run_fails_when_no_page_is_usable(wh, pages):
    with pytest.raises(RuntimeError, match="no usable records"):
        run_feed(wh, pages.where("page_no > 1"), "2025-03-01 12:00:00")


def test_a_failed_extract_is_recorded_and_no_stage_runs(wh, pages):
    wh.write("audit.cursors", cursors.seed(wh.read("audit.cursors"), T0))
    with pytest.raises(P.EmptyExtractError):
        run_feed(wh, pages.where("page_no > 1"), T2)
    run = wh.read("audit.runs").first()
    assert run.status == "failed" and run.error_message.startswith("[task: extract] the feed read")
    assert wh.read("audit.quality").isEmpty()


def test_feed_windows_run_once_each(spark, wh):
    """Window 2 has no usable page; window 3 fails the gate, and window 4 takes up its valid quotes."""
    wh.write("audit.cursors", cursors.seed(wh.read("audit.cursors"), T0))
    at = [T0 + dt.timedelta(hours=6 * n) for n in range(4)]
    broken = json.dumps([quote("c"), quote("d") | {"current_price": "many"}])
    rows = [(1, at[0], 1, 200, json.dumps([quote("a"), quote("b", 2)])), (2, at[1], 1, 500, "{}"), (3, at[2], 1, 200, broken),
            (4, at[3], 1, 200, json.dumps([quote("a")]))]
    fetched = spark.createDataFrame([(k, "markets", t, n, 250, s, 10, b) for k, t, n, s, b in rows], INPUT_SCHEMAS["feed_pages"])
    results = run_feed_windows(wh, fetched)
    assert [r.status for r in results.values()] == ["success", "failed", "success"]
    assert [r.status for r in wh.read("audit.runs").orderBy("run_id").collect()] == ["success", "failed", "failed", "success"]
    tables = ["landing.raw", "staging.valid", "rejected.records", "bronze.latest", "silver.daily", "gold.summary",
              "gold.performers", "gold.dominance", "audit.cursors", "audit.quality", "audit.runs"]

    def content():
        return {t: sorted(map(str, wh.read(t).collect())) for t in tables}

    before = content()
    assert {r.coin_id for r in wh.read("silver.daily").collect()} == {"a", "b", "c"}
    assert run_feed_windows(wh, fetched) == {} and content() == before


TABLES_OF_RUNS = ("landing.raw", "landing.fetches", "staging.valid", "rejected.records", "bronze.latest", "silver.daily",
                  "silver.carried", "gold.summary", "gold.performers", "gold.dominance", "audit.cursors", "audit.quality", "audit.runs")


def started_warehouse(spark, path):
    """One landed quote waits for the quality stage and another one, in the latest state, for the silver stage."""
    wh = Warehouse(spark, str(path))
    wh.write("audit.cursors", cursors.seed(wh.read("audit.cursors"), T0))
    wh.start_carried(wh.read("silver.daily"))
    land_feed(wh, fetches(spark, (1, T0 - dt.timedelta(days=2), 1, "xy")), T0)
    quality_stage(wh, T0)
    bronze_stage(wh, T0)
    land_feed(wh, fetches(spark, (2, T0 - dt.timedelta(days=1), 1, "xz")), T0)
    return wh


def test_feed_windows_done_together_leave_what_single_runs_leave_with_fewer_jobs(spark, tmp_path):
    """Made-up windows over three days: ranks and prices change, coins come later, a page fails and two runs fail the gate."""
    def row(n, *quotes, status=200):
        return n + 10, "markets", T0 + dt.timedelta(hours=6 * n), 1, 250, status, 10, json.dumps(quotes)

    bad = quote("c") | {"current_price": "many"}
    rows = [row(0, quote("a", 1), quote("b", 2)), row(1, status=500), row(2, quote("c", 3), bad),
            row(3, quote("a", 2) | {"current_price": 7}, quote("d", 1)), row(5, quote("a", 6), quote("c", 1)),
            row(9, quote("e", 3), bad)]

    def jobs():
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup())

    def content(wh):
        return {t: sorted(map(str, wh.read(t).collect())) for t in TABLES_OF_RUNS}

    schema = INPUT_SCHEMAS["feed_pages"]
    wh, one_by_one = started_warehouse(spark, tmp_path / "together"), started_warehouse(spark, tmp_path / "single")
    start = jobs()
    results = run_feed_windows(wh, spark.createDataFrame(rows, schema))
    together = jobs() - start
    for r in rows:
        try:
            run_feed(one_by_one, spark.createDataFrame([r], schema), r[2], RunConfig(pipeline_name="market_feed"))
        except P.EmptyExtractError:
            pass
    single = jobs() - start - together
    expected, found = content(one_by_one), content(wh)
    for table in TABLES_OF_RUNS:
        assert found[table] == expected[table], table
    assert [r.status for r in results.values()].count("failed") == 2
    assert together < single / 2
