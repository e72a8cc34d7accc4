"""Approximate monitoring queries stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from marketlake.plans import log_jobs, report_jobs


def test_coins_per_day_within_three_percent(spark, sf001):
    approx = {r.quote_date: r.coins_estimate for r in log_jobs.approx_coins_per_day(spark, sf001).collect()}
    exact = {r.quote_date: r.n for r in log_jobs.typed_quotes(spark, sf001, "extraction_timestamp")
             .groupBy(F.to_date("extraction_timestamp").alias("quote_date"))
             .agg(F.count_distinct("coin_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.03 * exact[d] for d in exact)


def test_change_quantiles_within_rank_tolerance(spark, sf001):
    approx = {r.snapshot_date: r for r in report_jobs.approx_change_quantiles(spark, sf001).collect()}
    values = {}
    for r in report_jobs.price_change(spark, sf001).where(F.col("price_change_pct").isNotNull()).collect():
        values.setdefault(r.snapshot_date, []).append(float(r.price_change_pct))
    assert approx.keys() == values.keys()
    for day, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[day].n == n
        for q, got in ((0.5, approx[day].p50), (0.9, approx[day].p90)):
            lo = vals[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = vals[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= got <= hi


def test_source_quality_adds_up_to_daily_totals(spark, sf001):
    per_source = log_jobs.source_quality_daily(spark, sf001)
    totals = {r.landing_date: (r.t, r.v) for r in per_source.groupBy("landing_date").agg(
        F.sum("total_records").alias("t"), F.sum("valid_records").alias("v")).collect()}
    validated = log_jobs.validated_log(spark, sf001, "created_at").withColumn("landing_date", F.to_date("created_at"))
    exact = {r.landing_date: (r.t, r.v) for r in validated.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("t"), F.count_if("is_valid").alias("v")).collect()}
    assert totals == exact
    assert per_source.where(F.col("valid_records") + F.col("invalid_records") != F.col("total_records")).count() == 0
