"""Reports over the landing log and the daily snapshots, on small tables with values worked out by hand.

All quotes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlake.operators import layers, monitoring, outliers, quality, reports
from marketlake.plans import log_jobs
from marketlake.sources.tables import INPUT_SCHEMAS
from tests.conftest import scale_dir

DAY = dt.datetime(2025, 1, 1)


def payload(coin, price, cap=100, rank=1):
    return json.dumps({"id": coin, "symbol": coin, "name": coin, "current_price": price, "market_cap": cap,
                       "market_cap_rank": rank})


def landing(spark, *rows):
    """A landing log of (ingestion_id, extracted, landed, payload), times in hours after the first day's start."""
    hour = dt.timedelta(hours=1)
    return spark.createDataFrame([(n, n, "markets", DAY + hour * e, p, DAY + hour * c) for n, e, c, p in rows],
                                 INPUT_SCHEMAS["quote_log"])


def snapshots(spark, rows):
    """Daily snapshots of (coin, day, price, cap, rank)."""
    return spark.createDataFrame([(c, "s", "n", Decimal(p), Decimal(m), r, DAY.date() + dt.timedelta(days=d), None, 1, 1)
                                  for c, d, p, m, r in rows], INPUT_SCHEMAS["coin_daily"])


def test_medians_are_exact_for_keys_of_any_size(spark):
    values = {"a": [5.0], "b": [1.0, 2.0], "c": [float(n * n % 101) for n in range(1001)], "d": [7.0] * 6 + [1.0, 9.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "coin_id string, price double")
    found = {r.coin_id: r.median_price for r in outliers.exact_medians(rows.repartition(7), "coin_id", "price").collect()}
    assert found == {k: statistics.median(v) for k, v in values.items()}


def test_implausible_prices(spark):
    prices = [(1, "a", 1.0), (2, "a", 1.0), (3, "a", 101.0), (4, "a", 100.0), (5, "a", 0.009), (6, "b", 1e9)]
    found = outliers.implausible_prices(spark.createDataFrame(prices, "ingestion_id long, coin_id string, price double"), 100)
    assert {r.ingestion_id for r in found.collect()} == {3, 5}


def test_implausible_prices_of_a_log_equal_a_plain_calculation(spark):
    folder = scale_dir("odd")
    quotes = log_jobs.validated_log(spark, folder).where("is_valid").select("ingestion_id", "coin_id", "payload").collect()
    prices = [(r.ingestion_id, r.coin_id, float(json.loads(r.payload)["current_price"])) for r in quotes]
    by_coin: dict = {}
    for _, coin, price in prices:
        by_coin.setdefault(coin, []).append(price)
    medians = {c: statistics.median(p) for c, p in by_coin.items()}
    expected = {(n, c, p, medians[c]) for n, c, p in prices if p > 100 * medians[c] or p < medians[c] / 100}
    assert {tuple(r) for r in log_jobs.implausible_prices(spark, folder).collect()} == expected


def test_stale_coins_count_only_windows_with_rows(spark):
    log = landing(spark, (1, 0, 1, payload("a", 1)), (2, 0, 7, payload("b", 1)), (3, 0, 31, "broken"), (4, 0, 37, "{}"))
    bronze = spark.createDataFrame([("a", DAY), ("old", DAY - dt.timedelta(days=9)), ("late", DAY + dt.timedelta(days=9))],
                                   "coin_id string, updated_at timestamp_ntz")
    quotes = layers.project_quotes(quality.validate(log), extra=("created_at",))
    found = monitoring.stale_coins(bronze, quotes, log, 1).collect()
    assert {(r.coin_id, r.runs_since_update) for r in found} == {("a", 3), ("b", 2), ("old", 4)}


def test_candles_ignore_repeated_landings(spark):
    rows = [(1, 9, 9, payload("a", 5)), (2, 9, 9, payload("a", 6)), (3, 1, 20, payload("a", 2)), (4, 30, 30, payload("a", 9)),
            (5, 12, 12, payload("a", 1)), (6, 15, 15, payload("a", 4)), (7, 3, 3, payload("a", -1))]
    once = landing(spark, *rows)
    twice = once.union(once.select(F.col("ingestion_id") + 100, *once.columns[1:]))
    for log in (once, twice):
        found = reports.price_candles(layers.project_quotes(quality.validate(log), extra=("extraction_timestamp",))).collect()
        assert {(r.quote_date.day, *map(float, r[2:6]), r.quotes) for r in found} == {(1, 2, 6, 1, 4, 4), (2, 9, 9, 9, 9, 1)}


def test_index_follows_prices_of_coins_seen_on_both_days(spark):
    rows = [("a", 0, "10", "300", 1), ("b", 0, "1", "100", 2), ("a", 2, "20", "600", 1), ("b", 2, "0.5", "50", 2),
            ("new", 2, "5", "9000", 3), ("late", 3, "1", "10", 4), ("a", 4, "30", "900", 1), ("late", 4, "3", "30", 2)]
    found = {r.snapshot_date.day: (r.coins, r.growth, r.index_value) for r in reports.market_index(snapshots(spark, rows)).collect()}
    # Day 3: a doubles with weight 300 and b halves with weight 100. Day 4 has no coin of day 3.
    assert found == {1: (0, None, 100), 3: (2, pytest.approx(1.625), pytest.approx(162.5)), 4: (0, None, pytest.approx(162.5)),
                     5: (1, 3.0, pytest.approx(487.5))}


def test_risk_of_coins(spark):
    rows = [*[("a", d, p, "100", 1) for d, p in enumerate(["10", "20", "10", "40"])],
            *[("b", d, p, "100", 2) for d, p in enumerate(["10", "10", "10", "10"])], ("once", 1, "0", "1", 3)]
    found = {r.coin_id: r for r in reports.coin_risk(snapshots(spark, rows)).collect()}
    returns = [1.0, -0.5, 3.0]
    assert found["a"].volatility == pytest.approx(statistics.stdev(returns)) and found["a"].max_drawdown == 0.5
    # The market moves half as much as a, as b stands still at the same weight.
    assert found["a"].beta == pytest.approx(2) and found["b"].beta == pytest.approx(0) and found["b"].returns == 3
    assert tuple(found["once"])[1:] == (0, None, None, 0.0)


def test_revisions_show_what_was_known_at_the_time(spark):
    log = landing(spark, (1, 1, 1, payload("same", 5)), (9, 2, 30, payload("same", 5)), (2, 1, 1, payload("new price", 5)),
                  (8, 1, 25, payload("new price", 6)), (3, 23, 24, payload("late only", 7)), (5, 1, 2, payload("older", 1)),
                  (4, 1, 40, payload("older", 2)), (6, 1, 1, payload("rank", 1)), (7, 1, 24, payload("rank", 1, rank=2)))
    quotes = layers.project_quotes(quality.validate(log), extra=("extraction_timestamp", "created_at"))
    found = {r.coin_id: r for r in layers.history_revisions(quotes).collect()}
    assert {c: (r.known_price, r.final_price, r.known_rank, r.final_rank) for c, r in found.items()} == {
        "new price": (5, 6, 1, 1), "late only": (None, 7, None, 1), "rank": (1, 1, 1, 2)}
    assert found["new price"].revised_at == DAY + dt.timedelta(hours=25)


def test_key_profile_equals_a_plain_count(spark):
    """Objects count when they parse as a whole and repeat no key."""
    folder = scale_dir("odd")
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    expected: dict = {}
    for row in log_jobs.read_input(spark, folder, "quote_log").select("created_at", "payload").collect():
        repeated = []
        try:
            pairs = json.loads(row.payload, object_pairs_hook=lambda p: repeated.append(len(dict(p)) < len(p)) or dict(p))
        except ValueError:
            continue
        for key, value in pairs.items() if isinstance(pairs, dict) and not any(repeated) else ():
            group = row.created_at.date(), key, kinds[type(value)]
            expected[group] = expected.get(group, 0) + 1
    found = {tuple(r)[:3]: r.payload_count for r in log_jobs.payload_key_profile(spark, folder).collect()}
    assert found == expected
