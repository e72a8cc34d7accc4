"""Days merged one by one, newest first, end with the movements of the whole history. All prices here are made up."""

from __future__ import annotations

import datetime as dt

from marketlake.operators import reports
from marketlake.plans.history_jobs import backfill_days
from marketlake.plans.stages import prices_around, refresh_performers_of_day
from marketlake.sources.tables import INPUT_SCHEMAS, Warehouse

NOW = "2025-03-01 00:00:00"


def snapshots(spark, *rows):
    """Snapshots given as (coin, day of January 2025, price); days below 1 are in 2024."""
    first = dt.date(2025, 1, 1)
    return spark.createDataFrame(
        [(c, c, c, price, price, 1, first + dt.timedelta(days=day - 1), None, day + 100, day + 100) for c, day, price in rows],
        "coin_id string, symbol string, coin_name string, p long, m long, market_cap_rank int, snapshot_date date, "
        "processed_at timestamp, ingestion_id long, last_ingestion_id long").selectExpr(
        *[{"current_price": "cast(p as decimal(20,8)) current_price", "market_cap": "cast(m as decimal(30,2)) market_cap"}.get(f, f)
          for f in INPUT_SCHEMAS["coin_daily"].names])


def test_a_backfill_by_day_equals_a_rebuild_and_never_shuffles_the_history(spark, tmp_path):
    old = snapshots(spark, ("a", -3, 1), ("a", 0, 2), ("b", -2, 5), ("d", 0, 9))
    new = snapshots(spark, ("a", 1, 4), ("b", 1, 6), ("c", 1, 1), ("a", 2, 3), ("a", 3, 8), ("b", 3, 6), ("c", 3, 2))
    wh = Warehouse.create(spark, str(tmp_path / "wh"))
    wh.write("silver.daily", old)
    backfill_days(wh, new, [dt.date(2025, 1, d) for d in (3, 2, 1)], NOW)
    found = wh.read("gold.performers").drop("generated_at")
    expected = reports.performers(old.unionByName(new)).where("snapshot_date >= '2025-01-01'").select(*found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))

    silver, day = wh.read("silver.daily"), dt.date(2025, 1, 1)
    around = prices_around(silver, day)
    rows = refresh_performers_of_day(silver, day, around, NOW)
    assert {(r.coin_id, r.snapshot_date.day) for r in rows.collect()} == {("a", 1), ("b", 1), ("c", 1), ("a", 2), ("b", 3), ("c", 3)}
    assert "Window" not in rows._jdf.queryExecution().executedPlan().toString()
    assert "market_cap" not in around._jdf.queryExecution().executedPlan().toString()
