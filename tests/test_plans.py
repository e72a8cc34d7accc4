"""Plan shape: cursor filters reach the scan, no Python UDF on the data path, no window per day on records."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake.plans import log_jobs, report_jobs


def plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_is_pushed_into_the_scan(spark, sf001):
    text = plan(log_jobs.incremental_scan(spark, sf001))
    pushed = text.split("PushedFilters: ")[1].split("]")[0]
    assert "GreaterThan(ingestion_id," in pushed


def test_validation_runs_without_python(spark, sf001):
    text = plan(log_jobs.validate_quotes(spark, sf001))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "Generate inline" in text


def test_latest_quote_combines_before_the_shuffle(spark, sf001):
    text = plan(log_jobs.latest_state_from_log(spark, sf001))
    assert "partial_max_by" in text
    assert "Window" not in text


def test_daily_totals_are_aggregated_not_windowed(spark, sf001):
    text = plan(report_jobs.market_dominance(spark, sf001))
    assert "Window" not in text
    assert "partial_sum" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(report_jobs.market_total(spark, sf001))
    assert "ReadSchema: struct<market_cap:decimal(30,2),snapshot_date:date>" in text


def test_bronze_merge_reads_only_touched_buckets(spark, sf0001, tmp_path):
    from marketlake.sources.tables import Warehouse

    wh = Warehouse.from_tables(spark, str(tmp_path / "wh"), sf0001, tables=("bronze",))
    text = plan(wh.read("bronze.latest").where(F.col("bucket").isin([1, 2])))
    partition_filters = text.split("PartitionFilters: ")[1].split("]")[0]
    assert "bucket#" in partition_filters and "IN (1,2)" in partition_filters


def test_top_movers_limit_rows_before_the_shuffle(spark, sf001):
    text = plan(report_jobs.top_movers_per_day(spark, sf001))
    lines = text.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(snapshot_date" in line]
    assert exchanges and any(i > exchanges[0] for i in limits) and any(i < exchanges[0] for i in limits)


def test_validation_reads_only_the_columns_it_needs(spark, sf001):
    text = plan(log_jobs.project_quote_fields(spark, sf001))
    assert "ReadSchema: struct<ingestion_id:bigint,payload:string>" in text


def test_a_choice_of_quotes_reaches_the_scan_before_they_are_parsed(spark, sf001):
    text = plan(log_jobs.typed_quotes(spark, sf001, where=F.col("created_at") < F.lit("2025-02-01").cast("timestamp_ntz")))
    assert "LessThan(created_at," in text.split("PushedFilters: ")[1].split("]")[0]


def test_files_of_a_partitioned_table_follow_its_size(spark, sf001, tmp_path):
    from marketlake.sources.tables import Warehouse, read_input

    wh = Warehouse(spark, str(tmp_path / "wh"))
    daily = read_input(spark, sf001, "coin_daily").repartition(8)
    merging = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh.write("silver.daily", daily)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merging)
    days = daily.select("snapshot_date").distinct().count()
    assert len(list((tmp_path / "wh" / "silver" / "daily").glob("*/*.parquet"))) == days
