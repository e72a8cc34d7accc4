"""The field rules on hand-made quote payloads, including malformed and oddly typed ones.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from marketlake.functions.rules import inspect_quotes

BASE = {"market_cap_rank": 37, "market_cap": 81250.5, "current_price": 0.0625, "name": "Quill Token", "symbol": "QLL",
        "id": "quill-2"}
ALL_NULL = ["coin_id is null or empty", "symbol is null or empty", "name is null or empty",
            "invalid current_price: None", "invalid market_cap: None", "invalid market_cap_rank: None"]


def with_(**changes) -> str:
    doc = dict(BASE)
    doc.update(changes)
    return json.dumps(doc)


def check(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "ingestion_id bigint, payload string")
    return {r.ingestion_id: r for r in inspect_quotes(df).collect()}


TEXT_KEYS = {"id": "coin_id", "symbol": "symbol", "name": "name"}
NUMBER_KEYS = ["current_price", "market_cap", "market_cap_rank"]

CASES = [
    *[(with_(**{key: empty}), [f"{label} is null or empty"]) for key, label in TEXT_KEYS.items() for empty in (None, "")],
    *[(with_(**{key: value}), [f"invalid {key}: {shown}"]) for key in NUMBER_KEYS
      for value, shown in ((None, "None"), (0, "0"), (-7, "-7"))],
    (with_(symbol="", market_cap=-1), ["symbol is null or empty", "invalid market_cap: -1"]),
    (with_(), []),
    (with_() + " \n", []),
    (with_() + " xyz", ALL_NULL),
    (with_() + "," + with_(), ALL_NULL),
    (with_() + "}", ALL_NULL),
    (with_() + "] junk }", ALL_NULL),
    (with_() + "]}", ALL_NULL),
    ("{}", ALL_NULL),
    (with_(name=" "), []),
    (with_(id=0), ["coin_id is null or empty"]),
    (with_(id=False), ["coin_id is null or empty"]),
    (with_(id=[]), ["coin_id is null or empty"]),
    (with_(id={}), ["coin_id is null or empty"]),
    (with_(current_price="12"), ["invalid current_price: 12"]),
    (with_(current_price=True), ["invalid current_price: true"]),
    ('{"id": "a", "symbol": "b"', ALL_NULL),
    ("[1, 2]", ALL_NULL),
    ('"text"', ALL_NULL),
    ("null", ALL_NULL),
    ('{"id":"x","id":"y","symbol":"s","name":"n","current_price":1,"market_cap":1,"market_cap_rank":1}', ALL_NULL),
    (with_(id=123), []),
    (with_(symbol="s" * 51), ["symbol is too long"]),
    (with_(symbol="s" * 50), []),
    (with_(current_price=1000000000000), ["invalid current_price: 1000000000000"]),
    (with_(current_price=4e-9), []),
    (with_(market_cap_rank=1.5), []),
]


@pytest.mark.parametrize("payload,errors", CASES)
def test_rule_messages(spark, payload, errors):
    row = check(spark, [payload])[0]
    assert row.errors == errors
    assert row.is_valid == (errors == [])


def test_typed_values(spark):
    rows = check(spark, [with_(id=123), with_(current_price=4e-9), with_(market_cap_rank=1.5),
                         with_(current_price=0.123456785, market_cap=10.005, name="Ünï ")])
    assert rows[0].coin_id == "123"
    assert rows[1].current_price == Decimal("0E-8")
    assert rows[2].market_cap_rank == 2
    assert rows[3].current_price == Decimal("0.12345679")
    assert rows[3].market_cap == Decimal("10.01")
    assert rows[3].coin_name == "Ünï "


def test_rules_keep_case_and_unicode_length(spark):
    rows = check(spark, [with_(name="é" * 200), with_(name="é" * 201)])
    assert rows[0].errors == []
    assert rows[1].errors == ["name is too long"]
