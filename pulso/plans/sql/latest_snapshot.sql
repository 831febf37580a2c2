-- latest point of every series
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations
), pts AS (
  SELECT series_id, period, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
)
SELECT series_id, period, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period DESC) AS rk FROM pts) WHERE rk = 1
