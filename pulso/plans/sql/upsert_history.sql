-- history before 2026-01-01 merged with the later batch: a batch key takes the batch row
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations
), red AS (
  SELECT series_id, period, value, fetched_at, fetched_at >= TIMESTAMP '2026-01-01 00:00:00' AS is_batch FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period, fetched_at >= TIMESTAMP '2026-01-01 00:00:00'
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
)
SELECT series_id, period, value, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, period ORDER BY is_batch DESC) AS k FROM red) WHERE k = 1
