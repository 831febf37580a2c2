-- mean of the last 252 non-null values
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations
), pts AS (
  SELECT series_id, period, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
)
SELECT series_id, period, value,
       CASE WHEN value IS NOT NULL AND count(value) OVER w = 252 THEN avg(value) OVER w END AS mean_252
FROM pts
WINDOW w AS (PARTITION BY series_id, value IS NULL ORDER BY period ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
