"""Streaming jobs over the given tables, which are read as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import run as RUN
from marketlake.session import work_dir
from marketlake.sources.tables import Warehouse, input_path
from marketlake.streaming import landing as L
from marketlake.streaming import pages as SP
from marketlake.streaming.alerts import price_alert_stream

LATEST_COLUMNS = ("coin_id", "symbol", "coin_name", "current_price", "market_cap", "market_cap_rank", "ingestion_id")


def stream_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-state table kept current from the landing stream, started from the given latest state."""
    root = work_dir(spark, "stream_latest_state")
    wh = Warehouse.from_tables(spark, f"{root}/warehouse", folder, tables=("bronze",))
    L.latest_state_stream(wh, L.table_files(folder, "quote_log"), f"{root}/checkpoint")
    return wh.read("bronze.latest").select(*LATEST_COLUMNS)


def stream_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-window validation metrics kept current from the landing stream."""
    root = work_dir(spark, "stream_quality_metrics")
    table = f"{root}/window_metrics"
    L.window_metrics_stream(spark, L.table_files(folder, "quote_log"), f"{root}/checkpoint", table)
    return spark.read.parquet(table).select(*L.METRICS_COLUMNS)


def _stream_warehouse(spark: SparkSession, folder: str, root: str) -> Warehouse:
    return Warehouse.from_tables(spark, f"{root}/warehouse", folder,
                                 tables=("bronze", "silver", "cursors", "quality", "runs"))


def _closing_run(wh: Warehouse) -> None:
    """One more run with nothing newly landed, which merges rows a failed gate held back."""
    last = wh.read("landing.raw").agg(F.max("created_at")).first()[0]
    if last is not None:
        RUN.run_increment(wh, last)


def stream_landing_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every stage per micro-batch of the landing stream; the latest-state table after draining."""
    root = work_dir(spark, "stream_landing_runs")
    wh = _stream_warehouse(spark, folder, root)
    L.run_landing_stream(wh, L.table_files(folder, "quote_log"), f"{root}/checkpoint")
    _closing_run(wh)
    return wh.read("bronze.latest").select(*LATEST_COLUMNS)


def stream_restart_checkpoint(spark: SparkSession, folder: str, stop_at: str = "silver:data") -> DataFrame:
    """Stop the landing stream between a write and the next, restart from its checkpoint, drain."""
    root = work_dir(spark, "stream_restart_checkpoint")
    wh = _stream_warehouse(spark, folder, root)
    L.run_landing_stream_with_restart(wh, L.table_files(folder, "quote_log"), f"{root}/checkpoint", stop_at)
    _closing_run(wh)
    return wh.read("bronze.latest").select(*LATEST_COLUMNS)


def price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for every move of a coin's price by a tenth since its last alert, raised while quotes land."""
    root = work_dir(spark, "price_alerts")
    return price_alert_stream(spark, L.table_files(folder, "quote_log"), f"{root}/checkpoint", f"{root}/alerts")


def stream_page_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land feed responses from a stream of fetch files after the existing landing log; the landed rows."""
    root = work_dir(spark, "stream_page_landing")
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.attach("landing.raw", input_path(folder, "quote_log"))
    SP.page_landing_stream(wh, L.table_files(folder, "feed_pages"), f"{root}/checkpoint")
    return wh.stored("landing.raw").select("ingestion_id", "source_name", "extraction_timestamp", "payload")
