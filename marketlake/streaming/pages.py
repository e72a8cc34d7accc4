"""Landing feed responses continuously as they arrive as files.

Fetches of one page group may arrive in different micro-batches. Each
micro-batch is landed like a batch of pages (:mod:`marketlake.plans.landing`):
a later fetch replaces the one landed before, an older one changes nothing, and
a micro-batch delivered again after a stop finds its ids and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.plans.landing import land_feed
from marketlake.sources.tables import Warehouse
from marketlake.streaming.landing import drain, file_stream


def page_landing_stream(wh: Warehouse, source: str, checkpoint: str, max_files: int | None = None) -> None:
    """Land the feed responses of ``source`` until the stream is drained."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max("requested_at")).first()[0]
        if now is not None:
            land_feed(wh, batch, now)

    drain(file_stream(wh.spark, source, "feed_pages", max_files).writeStream.foreachBatch(per_batch)
          .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
