"""Keyed writes on tables without MERGE: insert-if-absent, partial upsert, last write per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not in ``target`` (the rows to append).

    Callers prune ``target`` to the key range the source can collide with,
    so the anti join reads only the overlapping files.
    """
    existing = target.select(*keys).distinct()
    return source.join(existing, list(keys), "left_anti")


def last_per_key(df: DataFrame, keys: Sequence[str], order_by, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the highest ``order_by`` value (a column name or expression).

    Expressed as an aggregation of ``max_by`` so that Spark combines rows
    map-side before the shuffle: a key holding a large share of the rows is
    reduced to one row per input partition instead of landing whole in one
    task, as a window over the key would.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c) for c in columns])
    winner = (df.groupBy(*keys)
              .agg(F.max_by(packed, F.col(order_by) if isinstance(order_by, str) else order_by).alias("_w")))
    return winner.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns])


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], update: Sequence[str],
           insert: dict[str, Column] | None = None, on_match: dict[str, Column] | None = None) -> DataFrame:
    """Full merged table: new keys inserted, listed columns changed on a match, nothing deleted.

    ``source`` holds at most one row per key. ``update`` columns take the
    source value on a match (a null source value is written as null);
    ``on_match`` gives computed values for matched rows (as expressions over
    ``s.<col>`` and ``t.<col>``); ``insert`` gives computed values for new
    rows. All other target columns keep their values. Presence flags decide
    matched/new, so a null in the source is never mistaken for absence.
    """
    insert = insert or {}
    on_match = on_match or {}
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    out_cols = []
    for name in target.columns:
        if name in keys:
            value = F.when(in_t, F.col(f"t.{name}")).otherwise(F.col(f"s.{name}"))
        else:
            if name in on_match:
                matched = on_match[name]
            elif name in update:
                matched = F.col(f"s.{name}")
            else:
                matched = F.col(f"t.{name}")
            if name in insert:
                new = insert[name]
            elif name in source.columns:
                new = F.col(f"s.{name}")
            else:
                new = F.lit(None)
            value = (F.when(in_t & in_s, matched).when(in_t, F.col(f"t.{name}")).otherwise(new))
        out_cols.append(value.cast(target.schema[name].dataType).alias(name))
    return joined.select(*out_cols)


def newest_prices(carried: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each coin's newest snapshot price and the one before it, from those carried so far and further snapshots.

    Snapshots may be of any day and come in any order; one of a day already carried replaces it.
    """
    known = carried.select("coin_id", F.explode(F.array(
        F.struct("snapshot_date", "current_price"),
        F.struct(F.col("previous_date").alias("snapshot_date"), F.col("previous_price").alias("current_price")))).alias("_s"))
    rows = known.select("coin_id", "_s.*", F.lit(0).alias("_new")).where("snapshot_date is not null").unionByName(
        snapshots.select("coin_id", "snapshot_date", "current_price", F.lit(1).alias("_new")))
    days = rows.groupBy("coin_id", "snapshot_date").agg(F.max_by("current_price", "_new").alias("current_price"))
    # A coin has at most one entry per day.
    latest = F.sort_array(F.collect_list(F.struct("snapshot_date", "current_price")), asc=False)
    return days.groupBy("coin_id").agg(latest.alias("_d")).select(
        "coin_id", F.col("_d")[0]["snapshot_date"].alias("snapshot_date"), F.col("_d")[0]["current_price"].alias("current_price"),
        F.get("_d", F.lit(1))["snapshot_date"].alias("previous_date"), F.get("_d", F.lit(1))["current_price"].alias("previous_price"))
