"""Carried prices give the same performers report as the whole history, without reading it.

All snapshots here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from marketlake.operators import reports
from marketlake.plans import stages as S
from marketlake.sources.tables import INPUT_SCHEMAS, Warehouse
from tests.test_plans import plan

NOW = "2025-02-01 00:00:00"
DAY0 = dt.date(2025, 1, 1)
KEY = ["coin_id", "snapshot_date"]


@pytest.fixture()
def wh(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), bronze_buckets=3)
    wh.start_carried(wh.read("silver.daily"))
    return wh


def day(spark, number, prices):
    rows = [(c, "s", "n", Decimal(p), Decimal(1), 1, DAY0 + dt.timedelta(days=number), dt.datetime(2025, 2, 1), number, number)
            for c, p in prices.items()]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["coin_daily"])


def carried(wh):
    return {r.coin_id: (r.snapshot_date, r.current_price, r.previous_date, r.previous_price)
            for r in wh.read("silver.carried").collect()}


def test_days_merged_in_any_order_carry_the_same_prices(spark, wh):
    draw = random.Random(2)
    days = [(n, {c: draw.randrange(1, 99) for c in "abcdef" if draw.random() < 0.6} | {"g": n + 1}) for n in range(6)]
    again = (5, {"g": 77})  # the newest day once more
    for number, prices in [*draw.sample(days, len(days)), again]:
        S.merge_snapshots(wh, day(spark, number, prices))
    history = {}
    for number, prices in [*days, again]:
        for coin, price in prices.items():
            history.setdefault(coin, {})[DAY0 + dt.timedelta(days=number)] = Decimal(price)
    expected = {}
    for coin, known in history.items():
        newest, before, *_ = *sorted(known, reverse=True), None
        expected[coin] = (newest, known[newest], before, known.get(before))
    assert carried(wh) == expected
    previous = {(r.coin_id, r.snapshot_date): r.previous_price for r in reports.performers(wh.read("silver.daily")).collect()}
    assert all(previous[coin, row[0]] == row[3] for coin, row in carried(wh).items())


def refreshed(wh, number):
    silver = wh.read("silver.daily")
    touched = silver.where(silver.snapshot_date == DAY0 + dt.timedelta(days=number))
    return S.refresh_performers_carried(silver, wh.read("silver.carried"), touched, NOW)


def test_refreshes_end_equal_to_a_full_rebuild(spark, wh):
    """Day 1 arrives late, after day 2; a and b then have a new previous price there."""
    for number, prices in [(0, {"a": 1, "b": 5}), (2, {"a": 3, "b": 5, "c": 1}), (1, {"a": 2, "b": 9, "d": 4}), (3, {"a": 4})]:
        S.merge_snapshots(wh, day(spark, number, prices))
        S.upsert_report_rows(wh, "gold.performers", refreshed(wh, number).persist(), KEY, S.PERFORMERS_UPDATE)
    columns = [*KEY, "current_price", "previous_price", "price_change_pct", "performance_label"]
    found = wh.read("gold.performers").select(columns).collect()
    assert sorted(map(str, found)) == sorted(map(str, reports.performers(wh.read("silver.daily")).select(columns).collect()))


def test_the_newest_day_is_refreshed_without_reading_the_history(spark, wh):
    for number in range(3):
        S.merge_snapshots(wh, day(spark, number, {"a": number + 1, "b": 2}))
    text = plan(refreshed(wh, 2))
    filters = [part.split("]")[0] for part in text.split("PartitionFilters: [")[1:]]
    # One scan of the carried prices, which have no days, and one of the newest day.
    assert sorted("2025-01-03" in f for f in filters) == [False, True], filters
    assert "Window" not in text
