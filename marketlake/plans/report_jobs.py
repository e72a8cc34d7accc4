"""Report jobs over the daily snapshot table, and the table contract checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import contracts, reports
from marketlake.sources.tables import read_input


def daily(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "coin_daily")


def market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily coin count, total cap, mean/high/low price and the rank-1 coin."""
    return reports.market_summary(daily(spark, folder))


def market_leader(spark: SparkSession, folder: str) -> DataFrame:
    """The rank-1 coin of each day and its cap."""
    return reports.market_leader(daily(spark, folder))


def market_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total market cap and coin count of each snapshot day."""
    return reports.market_total(daily(spark, folder))


def previous_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot with the coin's price at its previous observed snapshot."""
    return reports.with_previous_price(daily(spark, folder)).select(
        "coin_id", "snapshot_date", "current_price", "previous_price")


def price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute and percent change against the previous observed snapshot."""
    p = reports.performers(daily(spark, folder))
    return p.select("coin_id", "snapshot_date", "previous_price", "price_change", "price_change_pct")


def performers(spark: SparkSession, folder: str) -> DataFrame:
    """The performers report over every snapshot."""
    return reports.performers(daily(spark, folder))


def market_dominance(spark: SparkSession, folder: str) -> DataFrame:
    """The dominance report: each coin's exact share of its day's total cap, with its tier."""
    return reports.market_dominance(daily(spark, folder))


def cap_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Cap tier of each snapshot by rank."""
    return daily(spark, folder).select("coin_id", "snapshot_date", "market_cap_rank",
                                       reports.cap_tier(F.col("market_cap_rank")).alias("market_cap_tier"))


def tier_counts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Coins and market share per day and cap tier."""
    return reports.tier_counts(daily(spark, folder))


def top_movers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The five biggest gainers and losers of each day by percent change."""
    return reports.top_movers(reports.performers(daily(spark, folder)))


def dominance_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each day's dominance shares add up to 100 within rounding."""
    return reports.dominance_sum_check(reports.market_dominance(daily(spark, folder)))


def approx_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of daily percent changes."""
    return reports.change_quantiles(reports.performers(daily(spark, folder)))


def silver_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the daily snapshot table's declared constraints."""
    return contracts.violations(daily(spark, folder), contracts.DAILY_CONTRACT)


def bronze_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the latest-state table's declared constraints."""
    return contracts.violations(read_input(spark, folder, "coin_latest"), contracts.LATEST_CONTRACT)


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """A daily index of prices weighted by market cap, 100 on the first day."""
    return reports.market_index(daily(spark, folder))


def leader_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The rank-1 coin's share of the market per day, and its change since the last day that had a leader."""
    return reports.leader_share_trend(daily(spark, folder))


def coin_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Swings, dependence on the market and deepest fall of each coin's price."""
    return reports.coin_risk(daily(spark, folder))
