"""From raw feed responses to landed records: split pages, pick usable fetches, assign ids, land.

A fetch is usable when its status is 200 and its body is a non-empty JSON
array. Fetches are grouped by page number and six-hour run window; each group
lands the elements of its latest usable fetch, and a group without one lands
nothing and is reported.

Landing ids increase in (window, page, position) order. They are computed from
the number of elements of each page group with a prefix sum, never from a
global window over the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import payload as P
from marketlake.functions.clock import run_window


def _fallback_text(text: Column) -> Column:
    """JSON text of an element read without the variant parser (a body with a repeated key).

    Objects and arrays come back as JSON text, JSON null as null, strings
    without their quotes; scalars that are not valid JSON literals are quoted.
    """
    literal = text.rlike(r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false)$")
    structured = text.rlike(r"^\s*[\[{]")
    quoted = F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)
    return (F.when(text.isNull(), F.lit("null"))
            .when(structured | literal, text)
            .otherwise(quoted))


def page_elements(pages: DataFrame) -> DataFrame:
    """Adds ``elements``: the JSON texts of a 200 response's array elements, in order; null otherwise.

    Bodies are parsed once as VARIANT and each element re-serialised. A body
    the variant parser rejects only because an element repeats a key is read
    with the JSON reader instead, so that element keeps its repeated key and
    is quarantined downstream rather than dropped with its page.
    """
    as_variant = F.try_variant_get(F.col("_value"), "$", "array<variant>")
    # As in the strict parser: the body must be the only element before its own hash.
    enclosed = F.from_json(F.expr(P.enclosed_sql("body")), "array<string>")
    as_text = F.when(F.get(enclosed, F.lit(1)) == F.xxhash64("body").cast("string"),
                     F.from_json(F.get(enclosed, F.lit(0)), "array<string>"))
    elements = (F.when(as_variant.isNotNull(), F.transform(as_variant, lambda e: F.to_json(e)))
                .otherwise(F.transform(as_text, _fallback_text)))
    ok = (F.col("http_status") == 200) & F.col("body").rlike(r"^\s*\[")
    return P.parse_column(pages, "body", "_value").withColumn("elements", F.when(ok, elements)).drop("_value")


def split_records(pages: DataFrame) -> DataFrame:
    """One row per array element of every successful response: page_key, element_no (1-based), record."""
    withel = page_elements(pages)
    return withel.select("page_key", F.posexplode("elements").alias("_pos", "record")).select(
        "page_key", (F.col("_pos") + 1).cast("int").alias("element_no"), "record")


def fetch_groups(pages: DataFrame) -> DataFrame:
    """Per (window_start, page_no): fetch counts and the latest usable fetch with its element count."""
    withel = page_elements(pages).withColumn("window_start", run_window(F.col("requested_at")))
    usable = F.coalesce(F.size("elements") > 0, F.lit(False))
    marked = withel.withColumn("_usable", usable)
    latest = F.max_by(F.struct("page_key", "source_name", "requested_at", F.size("elements").alias("n")),
                      F.when(F.col("_usable"), F.struct("requested_at", "page_key")))
    return marked.groupBy("window_start", "page_no").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("_usable").alias("usable_fetches"), latest.alias("_latest"))


def extract_guard(pages: DataFrame) -> DataFrame:
    """Page groups with their fetch counts, landed record count, and whether the read must fail."""
    return guard_groups(fetch_groups(pages))


def guard_groups(groups: DataFrame) -> DataFrame:
    has = F.col("usable_fetches") > 0
    return groups.select(
        "window_start", "page_no", "fetches", "usable_fetches",
        F.when(has, F.col("_latest.n")).otherwise(F.lit(0)).cast("bigint").alias("records"),
        (~has).alias("fails"))


def chosen_fetches(pages: DataFrame) -> DataFrame:
    """The latest usable fetch of every page group, with its number of records ``n``."""
    return chosen_of_groups(fetch_groups(pages))


def chosen_of_groups(groups: DataFrame) -> DataFrame:
    return groups.where(F.col("usable_fetches") > 0).select("window_start", "page_no", "_latest.*")


def place_groups(chosen: DataFrame) -> DataFrame:
    """Add ``group_no`` (from 1) and ``records_before``, counted in (window, page) order.

    Groups are counted within their run window. Only the windows' totals, four rows a day, pass through one task.
    """
    pages = Window.partitionBy("window_start").orderBy("page_no")
    earlier = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    totals = chosen.groupBy("window_start").agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("records"))
    offsets = totals.select(F.col("window_start").alias("_window"),
                            F.coalesce(F.sum("groups").over(earlier), F.lit(0)).alias("_groups"),
                            F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("_records"))
    placed = (chosen.withColumn("_no", F.row_number().over(pages))
              .withColumn("_upto", F.sum("n").over(pages.rowsBetween(Window.unboundedPreceding, 0))))
    return placed.join(offsets, F.col("window_start").eqNullSafe(F.col("_window"))).select(
        *chosen.columns, (F.col("_groups") + F.col("_no")).alias("group_no"),
        (F.col("_records") + F.col("_upto") - F.col("n")).alias("records_before"))


def fetched_records(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """The records of the listed fetches, numbered from each fetch's ``first_id`` in array order.

    ``fetches`` holds page_key, batch_id, first_id, source_name and requested_at; only their bodies are parsed.
    """
    listed = fetches.select("page_key", "batch_id", "first_id", "source_name", "requested_at")
    bodies = pages.join(listed.select("page_key"), "page_key", "left_semi")
    return split_records(bodies).join(listed, "page_key").select(
        "page_key", "element_no", (F.col("first_id") + F.col("element_no") - 1).alias("ingestion_id"), "batch_id",
        "source_name", F.col("requested_at").alias("extraction_timestamp"), F.col("record").alias("payload"))


def with_ids(chosen: DataFrame, id_offset: int = 0, batch_offset: int = 0) -> DataFrame:
    """Give each fetch its batch id and the id of its first record, counted on from the offsets."""
    placed = place_groups(chosen)
    return placed.select(*chosen.columns, (F.lit(batch_offset) + F.col("group_no")).cast("bigint").alias("batch_id"),
                         (F.lit(id_offset) + F.col("records_before") + 1).cast("bigint").alias("first_id"))


def assign_ids(pages: DataFrame, id_offset: int = 0, batch_offset: int = 0) -> DataFrame:
    """Records with ``ingestion_id = id_offset + position`` in (window, page, element) order."""
    return fetched_records(pages, with_ids(chosen_fetches(pages), id_offset, batch_offset))


NO_RECORDS = "the feed read returned no usable records"


class EmptyExtractError(RuntimeError):
    """No fetched page holds a record."""


def require_rows(df: DataFrame, message: str = NO_RECORDS) -> DataFrame:
    """Fail when a read returned no records instead of landing nothing silently."""
    if df.isEmpty():
        raise EmptyExtractError(message)
    return df
