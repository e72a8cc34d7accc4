"""Jobs over raw feed responses: split pages, guard empty reads, assign ids, land, read the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.operators import reports
from marketlake.plans.landing import land_feed, run_feed_windows
from marketlake.session import work_dir
from marketlake.sources import feed, pages
from marketlake.sources.tables import Warehouse, input_path, read_input

# Clock of the landing jobs: when the pending pages are landed.
LAND_NOW = "2025-03-08 00:00:00"


def split_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per array element of every successful response."""
    return pages.split_records(read_input(spark, folder, "feed_pages"))


def empty_extract_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Page groups per run window with whether their read returned nothing usable."""
    return pages.extract_guard(read_input(spark, folder, "feed_pages"))


def assign_ingestion_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids a fresh warehouse gives the landed records, in window, page and position order."""
    return pages.assign_ids(read_input(spark, folder, "feed_pages"), 0).select("page_key", "element_no",
                                                                              "ingestion_id")


def land_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the not-yet-landed feed responses after the existing landing log."""
    wh = Warehouse(spark, work_dir(spark, "land_feed_pages"))
    wh.attach("landing.raw", input_path(folder, "quote_log"))
    landed, _ = land_feed(wh, read_input(spark, folder, "feed_pages"), LAND_NOW)
    return landed.select("ingestion_id", "batch_id", "source_name", "extraction_timestamp", "payload")


def read_feed_source(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages through the feed source, one partition per page, from files of the latest responses.

    The latest successful response of each page is written as a page file
    under the work folder; the source then reads these files exactly as it
    reads the live HTTP feed.
    """
    fetched = read_input(spark, folder, "feed_pages").where((F.col("http_status") == 200) & F.col("body").isNotNull())
    latest = Window.partitionBy("page_no").orderBy(F.col("requested_at").desc(), F.col("page_key").desc())
    newest = fetched.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").select("page_no", "body")
    root = work_dir(spark, "read_feed_source")
    newest.write.mode("overwrite").partitionBy("page_no").text(f"{root}/pages")
    page_numbers = [r.page_no for r in spark.read.text(f"{root}/pages").select("page_no").distinct().collect()]
    feed.register(spark)
    source = (spark.read.format("marketfeed")
              .option("url", f"{root if ':' in root else 'file://' + root}/pages/page_no={{page}}")
              .option("pages", ",".join(str(p) for p in sorted(page_numbers)))
              .option("per_page", "250").load())
    return pages.page_elements(source).select("page_no", "per_page", "http_status",
                                              F.coalesce(F.size("elements"), F.lit(0)).cast("bigint").alias("records"), "body")


def feed_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job from the feed on, once per fetch window; the dominance report of the days with a successful run."""
    wh = Warehouse.from_tables(spark, work_dir(spark, "feed_to_reports"), folder)
    results = run_feed_windows(wh, read_input(spark, folder, "feed_pages"))
    days = sorted({now.date() for now, result in results.items() if result.status == "success"})
    return reports.market_dominance(wh.read("silver.daily").where(F.col("snapshot_date").isin(days)))
