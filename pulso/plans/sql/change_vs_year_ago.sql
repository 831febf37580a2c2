-- latest point against the point exactly one year earlier
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations
), pts AS (
  SELECT series_id, period, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
), l AS (
  SELECT series_id, period, value, CAST(period - INTERVAL 12 MONTH AS DATE) AS base_period FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period DESC) AS rk FROM pts) WHERE rk = 1
), j AS (
  SELECT l.*, b.value AS base_value, (l.value / nullif(b.value, 0) - 1) * 100 AS pct
  FROM l LEFT JOIN pts b ON b.series_id = l.series_id AND b.period = l.base_period
)
SELECT series_id, period, value, base_period, base_value, pct,
       coalesce(printf('%.2f', pct), 'N/A') AS shown
FROM j
