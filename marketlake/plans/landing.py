"""Landing fetched pages: every fetch lands once, under ids that never change.

The table ``landing.fetches`` holds one row per landed fetch: its page group
(page number and six-hour window), its batch and the id of its first record.
That row is written before any record, so landing the same pages again, after a
stop or as a replay of an old window, finds the ids it had and adds only the
records that are missing. A later fetch of a landed group gets ids of its own,
and the records of the fetch that it replaces are then removed.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.clock import RUN_WINDOW_HOURS, run_window
from marketlake.operators.merge import insert_missing
from marketlake.plans import catch_up
from marketlake.plans.catch_up import PastRun
from marketlake.plans.run import RunConfig, RunResult, run_increment
from marketlake.plans.stages import StageResult
from marketlake.session import checkpoint_root
from marketlake.sources import pages
from marketlake.sources.tables import DAY, Warehouse

log = logging.getLogger(__name__)

# Name of the runs that start at the feed, in the run audit.
FEED_PIPELINE = "market_feed"


def _same_group(left: str, right: str):
    """Page groups are equal when window and page are, nulls included."""
    return (F.col(f"{left}.window_start").eqNullSafe(F.col(f"{right}.window_start"))
            & F.col(f"{left}.page_no").eqNullSafe(F.col(f"{right}.page_no")))


def _later(left: str, right: str):
    """Whether one fetch was made after the other; page keys settle equal times."""
    return F.struct(f"{left}.requested_at", f"{left}.page_key") > F.struct(f"{right}.requested_at", f"{right}.page_key")


def register_fetches(wh: Warehouse, chosen: DataFrame) -> None:
    """Give ids to the fetches that are new or later than the landed fetch of their group."""
    known = wh.read("landing.fetches")
    landed_before = chosen.alias("c").join(known.alias("k"), _same_group("c", "k") & ~_later("c", "k"), "left_anti")
    ids = wh.read("landing.raw").agg(F.max("ingestion_id"), F.max("batch_id")).first()
    promised = known.agg(F.max(F.col("first_id") + F.col("n") - 1), F.max("batch_id")).first()
    last_id, last_batch = (max(a or 0, b or 0) for a, b in zip(ids, promised))
    wh.append("landing.fetches", pages.with_ids(landed_before, last_id, last_batch))


def remove_replaced(wh: Warehouse, groups: DataFrame) -> None:
    """Remove the records of fetches that a later fetch of the same group replaced; only their days are rewritten."""
    current = wh.read("landing.fetches").select("batch_id")
    replaced = (wh.stored("landing.fetches").alias("f").join(groups.alias("g"), _same_group("f", "g"), "left_semi")
                .join(current, "batch_id", "left_anti"))
    if not replaced.isEmpty():
        wh.remove("landing.raw", replaced.select("batch_id"), "batch_id")


def land_feed(wh: Warehouse, fetched: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Land the latest usable fetch of every page group; returns (their landed rows, groups that landed nothing).

    New ids continue after the highest landed one. ``fetched`` may repeat pages
    landed before and may come in any order: an older fetch never replaces a
    later one.
    """
    # One small row per page group, so that the bodies are parsed once for all that follows.
    checkpoint_root(wh.spark)
    return land_groups(wh, fetched, pages.fetch_groups(fetched).checkpoint(), now)


def land_groups(wh: Warehouse, fetched: DataFrame, groups: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """As :func:`land_feed`, for page groups found before; ``now`` may be a table of clocks by ``window_start``."""
    chosen = pages.chosen_of_groups(groups)
    register_fetches(wh, chosen)
    mine = wh.read("landing.fetches").join(chosen.select("page_key"), "page_key", "left_semi")
    low, high = mine.agg(F.min("first_id"), F.max(F.col("first_id") + F.col("n") - 1)).first()
    if low is not None:
        records = pages.fetched_records(fetched, mine)
        if isinstance(now, DataFrame):
            window = run_window(F.col("extraction_timestamp"))
            records = records.join(F.broadcast(now), window == F.col("window_start")).withColumnRenamed("now", "created_at")
        else:
            records = records.withColumn("created_at", F.lit(now).cast("timestamp_ntz"))
        present = wh.read("landing.raw").where(F.col("ingestion_id").between(low, high))
        wh.append("landing.raw", insert_missing(present, records, ["ingestion_id"]))
        remove_replaced(wh, chosen)
    failed = pages.guard_groups(groups).where(F.col("fails"))
    log.info("%d page groups landed nothing", failed.count())
    return wh.stored("landing.raw").drop(DAY).join(mine.select("batch_id"), "batch_id", "left_semi"), failed


def run_feed(wh: Warehouse, fetched: DataFrame, now, config: RunConfig | None = None) -> RunResult:
    """One scheduled run from the feed on: land the pages, fail when none is usable, run every stage."""
    def extract() -> StageResult:
        landed, _ = land_feed(wh, fetched, now)
        pages.require_rows(landed)
        return StageResult("extract", True)

    return run_increment(wh, now, config, extract=extract)


def due_windows(wh: Warehouse, fetched: DataFrame, groups: DataFrame, pipeline: str) -> list:
    """The six-hour windows whose run is missing or has new pages, in time order: (start, last fetch, whether a page is usable)."""
    start = run_window(F.col("requested_at")).alias("window_start")
    windows = fetched.groupBy(start).agg(F.max("requested_at").alias("now"))
    ended = wh.read("audit.runs").where((F.col("pipeline_name") == pipeline) & (F.col("status") != "running")).select(
        run_window(F.col("start_time")).alias("window_start"), F.lit(True).alias("ended")).distinct()
    landed = wh.stored("landing.fetches").select("page_key", F.lit(True).alias("landed")).distinct()
    chosen = pages.chosen_of_groups(groups).join(landed, "page_key", "left").groupBy("window_start").agg(
        F.lit(True).alias("usable"), F.count_if(F.col("landed").isNull()).alias("new"))
    due = windows.join(ended, "window_start", "left").join(chosen, "window_start", "left").where("ended is null or new > 0")
    return sorted((r.window_start, r.now, bool(r.usable)) for r in due.collect())  # four rows a day


def run_feed_windows(wh: Warehouse, fetched: DataFrame, config: RunConfig | None = None) -> dict:
    """One run per six-hour window in which pages were fetched, in time order; the result of each run by its clock.

    A run's clock is the window's last fetch. A run without a usable page is recorded as failed and the next one goes on.
    Windows that were run before are left out, unless new pages have come, so doing everything again changes nothing.
    The runs are done together, see :mod:`marketlake.plans.catch_up`. Only reports of new rows need one run after the other.
    """
    config = config or RunConfig(pipeline_name=FEED_PIPELINE)
    checkpoint_root(wh.spark)
    groups = pages.fetch_groups(fetched).checkpoint()
    windows = due_windows(wh, fetched, groups, config.pipeline_name)
    if config.refresh != "touched_dates":
        return _run_in_turn(wh, fetched, windows, config)
    if not windows:
        return {}
    runs = [PastRun(now) for _, now, _ in windows]
    landing = [run for run, (_, _, usable) in zip(runs, windows) if usable]
    catch_up.open_runs(wh, runs, config)
    try:
        for run in runs:
            if run not in landing:
                run.fail("extract", pages.NO_RECORDS)
                log.warning("the run at %s failed: %s", run.now, run.error)
        if landing:
            clocks = wh.spark.createDataFrame([w[:2] for w in windows], "window_start timestamp_ntz, now timestamp_ntz")
            mine = fetched.join(F.broadcast(clocks), run_window(F.col("requested_at")) == F.col("window_start"), "left_semi")
            land_groups(wh, mine, groups.join(F.broadcast(clocks), "window_start", "left_semi"), clocks)
            batches = wh.read("landing.fetches").join(clocks, "window_start").select("batch_id", "now")
            catch_up.run_landed(wh, landing, batches, config)
    except Exception as error:
        # As when they run in turn: the first run fails, and the others are still to come.
        runs[0].fail("catch_up", str(error).splitlines()[0])
        catch_up.close_runs(wh, runs, runs[:1], config)
        raise
    catch_up.close_runs(wh, runs, runs, config)
    return {run.now: run.result for run in landing}


def _run_in_turn(wh: Warehouse, fetched: DataFrame, windows: list, config: RunConfig) -> dict:
    results = {}
    for start, now, _ in windows:
        end = start + timedelta(hours=RUN_WINDOW_HOURS)
        mine = fetched.where((F.col("requested_at") >= start) & (F.col("requested_at") < end))
        try:
            results[now] = run_feed(wh, mine, now, config)
        except pages.EmptyExtractError as error:
            log.warning("the run at %s failed: %s", now, error)
    return results
