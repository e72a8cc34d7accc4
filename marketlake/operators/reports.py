"""The three daily reports over the snapshot table, and the measures they are built from.

* summary: coins, total cap, mean/high/low price and the rank-1 coin per day;
* performers: every snapshot with its previous observed price, change,
  percent change and a gainer/loser/neutral label;
* dominance: every snapshot's share of its day's total cap and its cap tier.

Per-day totals are aggregated (partial aggregation before the shuffle) and
joined back on the date rather than computed with a window partitioned by
date, which would put a whole day into one task. The date table has one row
per day, so adaptive execution broadcasts it at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numeric import mean, percent

# Rank bounds of the cap tiers: up to 10 is large, up to 50 mid, beyond small.
TIER_BOUNDS = (10, 50)
TOP_MOVERS_K = 5


def cap_tier(rank: Column, bounds: tuple = TIER_BOUNDS) -> Column:
    large, mid = bounds
    return F.when(rank <= large, "large").when(rank <= mid, "mid").otherwise("small")


def _leader() -> Column:
    """The rank-1 coin of a group, the lowest coin_id on a tie, and its cap; null without one."""
    return F.min(F.when(F.col("market_cap_rank") == 1, F.struct("coin_id", "market_cap"))).alias("_leader")


LEADER_COLUMNS = {"top_coin_id": "_leader.coin_id", "top_coin_market_cap": "_leader.market_cap"}


def market_leader(silver: DataFrame) -> DataFrame:
    """Per snapshot date present: the rank-1 coin (lowest coin_id on a tie) and its cap, else nulls."""
    return silver.groupBy("snapshot_date").agg(_leader()).select(
        "snapshot_date", *[F.col(c).alias(n) for n, c in LEADER_COLUMNS.items()])


def daily_measures(silver: DataFrame) -> DataFrame:
    """Per date: coin count, total cap, exact mean price, high and low price, and the leader."""
    agg = silver.groupBy("snapshot_date").agg(
        _leader(),
        F.count(F.lit(1)).alias("total_coins"),
        F.sum("market_cap").alias("_cap_sum"),
        F.sum("current_price").alias("_price_sum"),
        F.count("current_price").alias("_price_n"),
        F.max("current_price").alias("highest_price"),
        F.min("current_price").alias("lowest_price"))
    return agg.select(
        "snapshot_date", "total_coins",
        F.col("_cap_sum").cast("decimal(30,2)").alias("total_market_cap"),
        mean(F.col("_price_sum"), F.col("_price_n"), 8, 20).alias("avg_price"),
        "highest_price", "lowest_price", *[F.col(c).alias(n) for n, c in LEADER_COLUMNS.items()])


SUMMARY_COLUMNS = ("snapshot_date", "total_coins", "total_market_cap", "avg_price", "highest_price",
                   "lowest_price", "top_coin_id", "top_coin_market_cap")


def market_summary(silver: DataFrame, leaders_from: DataFrame | None = None) -> DataFrame:
    """The summary report; the leader is looked up in ``leaders_from`` (default: the same rows)."""
    measures = daily_measures(silver)
    if leaders_from is not None:
        measures = measures.drop(*LEADER_COLUMNS).join(market_leader(leaders_from), "snapshot_date", "left")
    return measures.select(*SUMMARY_COLUMNS)


def market_total(silver: DataFrame) -> DataFrame:
    return silver.groupBy("snapshot_date").agg(
        F.sum("market_cap").cast("decimal(30,2)").alias("total_market_cap"),
        F.count(F.lit(1)).alias("coins"))


def with_previous_price(silver: DataFrame) -> DataFrame:
    """Adds the coin's price at its previous observed snapshot (missing days skipped).

    The window is partitioned by coin, so a task holds one coin's days.
    """
    w = Window.partitionBy("coin_id").orderBy("snapshot_date")
    return silver.withColumn("previous_price", F.lag("current_price").over(w))


def price_change(current: Column, previous: Column) -> Column:
    return (current - previous).cast("decimal(20,8)")


def price_change_pct(current: Column, previous: Column) -> Column:
    """Percent change to 4 places; null without a previous price, for a previous 0, or when too large."""
    return percent(current - previous, previous)


def movement_label(current: Column, previous: Column) -> Column:
    return (F.when(previous.isNull(), "neutral")
            .when(current > previous, "gainer")
            .when(current < previous, "loser")
            .otherwise("neutral"))


def performers(silver: DataFrame, extra: tuple = ()) -> DataFrame:
    """The performers report: every snapshot, unsorted and unlimited, with the columns named in ``extra``."""
    return movements(with_previous_price(silver), extra)


def movements(prev: DataFrame, extra: tuple = ()) -> DataFrame:
    """The performers rows of snapshots that come with their previous price."""
    cur, pp = F.col("current_price"), F.col("previous_price")
    return prev.select(
        "snapshot_date", "coin_id", "symbol", "coin_name", "current_price", "previous_price",
        price_change(cur, pp).alias("price_change"), price_change_pct(cur, pp).alias("price_change_pct"),
        "market_cap_rank", movement_label(cur, pp).alias("performance_label"), *extra)


def with_market_total(silver: DataFrame, totals_from: DataFrame | None = None) -> DataFrame:
    """Adds each date's total cap, summed over ``totals_from`` (default: the same rows)."""
    totals = market_total(totals_from if totals_from is not None else silver).select(
        "snapshot_date", "total_market_cap")
    return silver.join(totals, "snapshot_date")


def market_dominance(silver: DataFrame, totals_from: DataFrame | None = None) -> DataFrame:
    """The dominance report: share of the day's total cap (exact, 4 places) and cap tier."""
    withtot = with_market_total(silver, totals_from)
    return withtot.select(
        "snapshot_date", "coin_id", "symbol", "coin_name", "market_cap", "total_market_cap",
        percent(F.col("market_cap"), F.col("total_market_cap")).alias("dominance_pct"),
        "market_cap_rank", cap_tier(F.col("market_cap_rank")).alias("market_cap_tier"))


def leader_share_trend(silver: DataFrame) -> DataFrame:
    """Per date: the rank-1 coin, its share of the market, and the change against the last day that had a leader."""
    days = silver.groupBy("snapshot_date").agg(_leader(), F.sum("market_cap").cast("decimal(30,2)").alias("_total"))
    shares = days.select("snapshot_date", F.col("_leader.coin_id").alias("leader_coin_id"),
                         percent(F.col("_leader.market_cap"), F.col("_total")).alias("leader_dominance_pct"))
    # One row per day, so the window may hold them all.
    earlier = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("leader_dominance_pct", ignorenulls=True).over(earlier)
    return shares.withColumn("change_points", (F.col("leader_dominance_pct") - previous).cast("decimal(10,4)"))


def daily_growth(silver: DataFrame) -> DataFrame:
    """Snapshots that can be compared with the date before: adds growth_weight, the coin's cap on that date, and growth.

    The date before is the nearest earlier one with any snapshot. Both are null where the coin lacks it, or had no price
    or cap above zero.
    """
    order = Window.orderBy("snapshot_date")
    dates = silver.select("snapshot_date").distinct().withColumn("_before", F.lag("snapshot_date").over(order))
    coin = Window.partitionBy("coin_id").orderBy("snapshot_date")
    last = F.lag(F.struct("snapshot_date", "current_price", "market_cap")).over(coin)
    joined = silver.withColumn("_last", last).join(dates, "snapshot_date")
    counts = ((F.col("_last.snapshot_date") == F.col("_before")) & (F.col("_last.current_price") > 0)
              & (F.col("_last.market_cap") > 0))
    price, was = F.col("current_price").cast("double"), F.col("_last.current_price").cast("double")
    return joined.select(*silver.columns, F.when(counts, F.col("_last.market_cap").cast("double")).alias("growth_weight"),
                         F.when(counts, price / was).alias("growth"))


def market_index(silver: DataFrame, base: float = 100.0) -> DataFrame:
    """A chained index of prices weighted by the cap of the date before; coins that come or go don't move it."""
    days = daily_growth(silver).groupBy("snapshot_date").agg(
        F.count("growth").alias("coins"),
        (F.sum(F.col("growth_weight") * F.col("growth")) / F.sum("growth_weight")).alias("growth"))
    upto = Window.orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    chained = F.product(F.coalesce("growth", F.lit(1.0))).over(upto)
    return days.select("snapshot_date", "coins", "growth", (F.lit(base) * chained).alias("index_value"))


def coin_risk(silver: DataFrame) -> DataFrame:
    """Per coin: how strongly its price swings, how closely it follows the market, and its deepest fall."""
    compared = daily_growth(silver)
    market = compared.groupBy("snapshot_date").agg(
        (F.sum(F.col("growth_weight") * F.col("growth")) / F.sum("growth_weight") - 1).alias("_market"))
    upto = Window.partitionBy("coin_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    price = F.col("current_price").cast("double")
    fallen = compared.withColumn("_peak", F.max(price).over(upto)).withColumn(
        "_fall", F.when(F.col("_peak") > 0, 1 - price / F.col("_peak")))
    returns = F.when(F.col("growth").isNotNull(), F.col("_market"))
    risk = fallen.withColumn("growth", F.col("growth") - 1).join(market, "snapshot_date").groupBy("coin_id").agg(
        F.count("growth").alias("returns"), F.stddev_samp("growth").alias("volatility"),
        F.covar_samp("growth", returns).alias("_with_market"), F.var_samp(returns).alias("_of_market"),
        F.coalesce(F.max("_fall"), F.lit(0.0)).alias("max_drawdown"))
    enough = F.col("returns") > 1
    return risk.select("coin_id", "returns", F.when(enough, F.col("volatility")).alias("volatility"),
                       F.when(enough & (F.col("_of_market") > 0), F.col("_with_market") / F.col("_of_market")).alias("beta"),
                       "max_drawdown")


def price_candles(quotes: DataFrame) -> DataFrame:
    """Open, high, low and close price per coin and extraction day, and the number of times it was quoted.

    Of quotes extracted at one time the first one landed counts for open and close, so landing them again changes nothing.
    """
    times = quotes.groupBy("coin_id", "extraction_timestamp").agg(
        F.min_by("current_price", "ingestion_id").alias("_price"), F.max("current_price").alias("_high"),
        F.min("current_price").alias("_low"))
    days = times.groupBy("coin_id", F.to_date("extraction_timestamp").alias("quote_date"))
    return days.agg(
        F.min_by("_price", "extraction_timestamp").alias("open_price"), F.max("_high").alias("high_price"),
        F.min("_low").alias("low_price"), F.max_by("_price", "extraction_timestamp").alias("close_price"),
        F.count("*").alias("quotes"))


def tier_counts(silver: DataFrame) -> DataFrame:
    """Per date and tier present: coins, summed cap and the tier's exact share of the day."""
    tiers = (silver.withColumn("market_cap_tier", cap_tier(F.col("market_cap_rank")))
             .groupBy("snapshot_date", "market_cap_tier")
             .agg(F.count(F.lit(1)).alias("coins"), F.sum("market_cap").alias("_cap")))
    totals = tiers.groupBy("snapshot_date").agg(F.sum("_cap").alias("_total"))
    return tiers.join(totals, "snapshot_date").select(
        "snapshot_date", "market_cap_tier", "coins", F.col("_cap").cast("decimal(30,2)").alias("market_cap"),
        percent(F.col("_cap"), F.col("_total")).alias("share_pct"))


def top_movers(perf: DataFrame, k: int = TOP_MOVERS_K) -> DataFrame:
    """The k highest and k lowest percent changes per day, ties by coin_id.

    ``row_number() <= k`` lets Spark keep only k rows per day on each side of
    the shuffle.
    """
    eligible = perf.where(F.col("price_change_pct").isNotNull()).select(
        "snapshot_date", "coin_id", "price_change_pct")
    up = Window.partitionBy("snapshot_date").orderBy(F.col("price_change_pct").desc(), F.col("coin_id"))
    down = Window.partitionBy("snapshot_date").orderBy(F.col("price_change_pct").asc(), F.col("coin_id"))
    ups = (eligible.withColumn("place", F.row_number().over(up)).where(F.col("place") <= k)
           .withColumn("direction", F.lit("up")))
    downs = (eligible.withColumn("place", F.row_number().over(down)).where(F.col("place") <= k)
             .withColumn("direction", F.lit("down")))
    cols = ["snapshot_date", "direction", F.col("place").cast("int").alias("place"), "coin_id", "price_change_pct"]
    return ups.select(*cols).unionByName(downs.select(*cols))


def dominance_sum_check(dominance: DataFrame) -> DataFrame:
    """Per date: coins with a share, the exact sum of shares, and whether it is 100 within rounding."""
    agg = dominance.groupBy("snapshot_date").agg(
        F.count("dominance_pct").alias("coins"),
        F.sum("dominance_pct").cast("decimal(38,4)").alias("dominance_sum"))
    tolerance = F.col("coins").cast("decimal(20,0)") * F.lit(0.00005).cast("decimal(10,5)")
    return agg.withColumn("within_rounding", F.abs(F.col("dominance_sum") - F.lit(100)) <= tolerance)


def change_quantiles(perf: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date: exact count and approximate median and 90th percentile of percent changes."""
    pct = perf.where(F.col("price_change_pct").isNotNull())
    agg = pct.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("price_change_pct").cast("double"), [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("snapshot_date", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
