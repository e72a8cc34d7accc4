-- Daily quality trend: runs, lowest score, exact mean score (half away from zero), runs below 95, records.
WITH d AS (
  SELECT CAST(execution_timestamp AS DATE) AS run_date, COUNT(*) AS runs, MIN(quality_score) AS min_score,
         CAST(SUM(quality_score) * 100 AS HUGEINT) AS su, COUNT(quality_score) AS n,
         COUNT(*) FILTER (WHERE quality_score < 95.00) AS runs_below_gate, SUM(total_records) AS records
  FROM quality_log GROUP BY 1
)
SELECT run_date, CAST(runs AS BIGINT) AS runs, min_score,
  CAST(CAST(sign(su) * ((2 * abs(su) + n) // (2 * n)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2))
    AS avg_score,
  CAST(runs_below_gate AS BIGINT) AS runs_below_gate, CAST(records AS BIGINT) AS records
FROM d
