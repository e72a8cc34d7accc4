"""Price alerts don't depend on how the stream is cut or stopped. All quotes here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.streaming import StreamingQueryException

from marketlake.sources.tables import INPUT_SCHEMAS
from marketlake.streaming import alerts

T0 = dt.datetime(2025, 1, 1)


def quote(number, coin, hour, price):
    payload = json.dumps({"id": coin, "symbol": "s", "name": "n", "current_price": price, "market_cap": 1, "market_cap_rank": 1})
    return number, number, "markets", T0 + dt.timedelta(hours=hour), payload, T0


def land(spark, folder, quotes, parts):
    size = -(-len(quotes) // parts)
    for start in range(0, len(quotes), size):
        rows = spark.createDataFrame([quote(*q) for q in quotes[start:start + size]], INPUT_SCHEMAS["quote_log"])
        rows.coalesce(1).write.mode("append").parquet(folder)


def test_alerts_of_a_few_quotes(spark, tmp_path):
    quotes = [(1, "a", 0, 100), (2, "a", 1, 109.99999999), (3, "a", 2, 110), (4, "a", 1, 500), (5, "a", 2, 500), (6, "a", 3, 99.5),
              (7, "a", 4, 99), (8, "b", 0, 1e-9), (9, "b", 1, 2), (10, "b", 2, -5), (11, "b", 3, 1), (12, "A", 0, 7)]
    land(spark, str(tmp_path / "log"), quotes, 1)
    found = alerts.price_alert_stream(spark, str(tmp_path / "log"), str(tmp_path / "state"), str(tmp_path / "alerts"))
    assert sorted((r.ingestion_id, r.coin_id, int(r.reference_price), r.change_pct) for r in found.collect()) == [
        (3, "a", 100, Decimal("10.0000")), (7, "a", 110, Decimal("-10.0000")), (11, "b", 2, Decimal("-50.0000"))]


def test_alerts_survive_cuts_and_a_stop(spark, tmp_path, monkeypatch):
    draw = random.Random(3)
    quotes = [(n, draw.choice("abc"), n + draw.randrange(-5, 5), draw.randrange(80, 120)) for n in range(1, 200)]
    land(spark, str(tmp_path / "log"), quotes, 4)
    whole = alerts.price_alert_stream(spark, str(tmp_path / "log"), str(tmp_path / "state1"), str(tmp_path / "whole"))

    def cut():
        return alerts.price_alert_stream(spark, str(tmp_path / "log"), str(tmp_path / "state2"), str(tmp_path / "cut"), max_files=1)

    check, calls = alerts.quality.validate, []

    def fail_once(rows):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return check(rows)

    monkeypatch.setattr(alerts.quality, "validate", fail_once)
    with pytest.raises(StreamingQueryException):
        cut()
    expected = sorted(map(str, whole.collect()))
    assert len(expected) > 20 and sorted(map(str, cut().collect())) == expected
