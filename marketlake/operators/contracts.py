"""Table contract checks: count constraint violations without failing the job.

Parquet accepts NOT NULL, key and length declarations but enforces none of
them, so the declared constraints of the keyed tables are checked as data:
one aggregation pass of conditional counts, plus a keyed count for duplicate
keys and a per-day count for the market-leader rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Contract:
    not_null: tuple
    keys: tuple
    max_length: dict = field(default_factory=dict)
    positive: tuple = ()
    leader_days: bool = False


# Declared constraints of the latest-state table.
LATEST_CONTRACT = Contract(
    not_null=("coin_id", "symbol", "coin_name", "current_price", "market_cap", "market_cap_rank", "last_updated",
              "ingestion_id", "created_at", "updated_at"),
    keys=("coin_id",),
    max_length={"coin_id": 100, "symbol": 50, "coin_name": 200},
    positive=("current_price", "market_cap", "market_cap_rank"))

# Declared constraints of the daily-snapshot table.
DAILY_CONTRACT = Contract(
    not_null=("coin_id", "symbol", "coin_name", "current_price", "market_cap", "market_cap_rank", "snapshot_date",
              "processed_at", "ingestion_id"),
    keys=("coin_id", "snapshot_date"),
    max_length={"coin_id": 100, "symbol": 50, "coin_name": 200},
    positive=("current_price", "market_cap", "market_cap_rank"),
    leader_days=True)


def violations(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per rule (zeros included): ``rule``, ``violations``."""
    checks = []
    for c in contract.not_null:
        checks.append((f"null:{c}", F.count_if(F.col(c).isNull())))
    for c, n in contract.max_length.items():
        checks.append((f"too_long:{c}", F.count_if(F.char_length(c) > n)))
    for c in contract.positive:
        checks.append((f"not_positive:{c}", F.count_if(F.col(c) <= 0)))
    row_checks = df.agg(*[expr.alias(f"_{i}") for i, (_, expr) in enumerate(checks)])
    stacked = row_checks.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"_{i}").cast("bigint").alias("violations"))
        for i, (name, _) in enumerate(checks)])).alias("r")).select("r.*")

    dup = (df.groupBy(*contract.keys).agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))
           .select(F.lit("duplicate_key").alias("rule"), "violations"))
    out = stacked.unionByName(dup)
    if contract.leader_days:
        per_day = df.groupBy("snapshot_date").agg(F.count_if(F.col("market_cap_rank") == 1).alias("_leaders"))
        days = per_day.agg(F.count_if(F.col("_leaders") == 0).cast("bigint").alias("no_leader_day"),
                           F.count_if(F.col("_leaders") >= 2).cast("bigint").alias("tied_leader_day"))
        out = out.unionByName(days.select(F.lit("no_leader_day").alias("rule"), F.col("no_leader_day").alias(
            "violations"))).unionByName(days.select(F.lit("tied_leader_day").alias("rule"),
                                                    F.col("tied_leader_day").alias("violations")))
    return out
