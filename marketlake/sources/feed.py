"""A Spark data source for the paged market feed: one partition per page, read on executors.

Usage::

    spark.dataSource.register(MarketFeedSource)
    pages = (spark.read.format("marketfeed")
             .option("url", "https://host/coins/markets?page={page}&per_page={per_page}")
             .option("pages", "1,2,3").option("per_page", "250").load())

The URL is a template with ``{page}`` and ``{per_page}``; query parameters
given as ``param.<name>`` options are appended. URLs of other kinds (``file``,
``hdfs``, ``s3``, ``gs``) read page files, or the part files of a page folder,
for offline use. An HTTP error or unreadable page fails the read unless
``fail_on_error`` is ``false``, in which case the row carries the status and a
null body. Rows have the columns that landing needs; ``page_key`` joins the
time of the fetch in milliseconds with the page number.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.parse
import urllib.request

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

FEED_SCHEMA = StructType([
    StructField("page_key", LongType()), StructField("source_name", StringType()), StructField("page_no", IntegerType()),
    StructField("per_page", IntegerType()),
    StructField("requested_at", TimestampNTZType()), StructField("http_status", IntegerType()),
    StructField("elapsed_ms", IntegerType()), StructField("body", StringType()),
])

# Low bits of a page_key that hold the page number.
PAGE_BITS = 22

# Query parameters of the ranked market listing.
DEFAULT_PARAMS = {"vs_currency": "usd", "order": "market_cap_desc", "sparkline": "false"}


class PagePartition(InputPartition):
    def __init__(self, page: int):
        super().__init__(page)
        self.page = page


def _read_files(url: str) -> str:
    """The text of a page file, or of a page folder's part files in order."""
    files, path = fs.FileSystem.from_uri(url)
    info = files.get_file_info(path)
    parts = [info]
    if info.type == fs.FileType.Directory:
        listed = files.get_file_info(fs.FileSelector(path))
        parts = sorted((f for f in listed if not f.base_name.startswith((".", "_"))), key=lambda f: f.base_name)
    return "".join(files.open_input_stream(f.path).read().decode("utf-8") for f in parts)


class MarketFeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.pages = [int(p) for p in options.get("pages", "1").split(",") if p.strip()]
        self.per_page = int(options.get("per_page", "250"))
        self.source_name = options.get("source_name", "markets")
        self.timeout = float(options.get("timeout", "30"))
        self.fail_on_error = options.get("fail_on_error", "true").lower() == "true"
        params = dict(DEFAULT_PARAMS)
        params.update({k[len("param."):]: v for k, v in options.items() if k.startswith("param.")})
        self.params = params

    def partitions(self):
        return [PagePartition(p) for p in self.pages]

    def read(self, partition: PagePartition):
        url = self.url.format(page=partition.page, per_page=self.per_page)
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        status, body = 200, None
        if not url.startswith(("http://", "https://")):
            try:
                body = _read_files(url)
            except OSError:
                status = 404
        else:
            query = urllib.parse.urlencode({**self.params, "page": partition.page, "per_page": self.per_page})
            full = url + ("&" if "?" in url else "?") + query
            try:
                with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                    status, body = resp.status, resp.read().decode("utf-8")
            except urllib.error.HTTPError as exc:
                status = exc.code
        elapsed = int((dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - started).total_seconds() * 1000)
        if status != 200 and self.fail_on_error:
            raise RuntimeError(f"feed page {partition.page} failed with HTTP status {status}")
        fetched_ms = int(started.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        page_key = fetched_ms << PAGE_BITS | partition.page
        yield (page_key, self.source_name, partition.page, self.per_page, started, status, elapsed, body)


class MarketFeedSource(DataSource):
    """``format("marketfeed")``: quote pages of the ranked market listing."""

    @classmethod
    def name(cls) -> str:
        return "marketfeed"

    def schema(self):
        return FEED_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return MarketFeedReader(self.options)


def register(spark) -> None:
    """Register ``format("marketfeed")``; the source is shipped by value, so executors need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(MarketFeedSource)
