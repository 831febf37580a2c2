-- changes in basis points on one and twelve rows back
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
       (value - lag(value, 1) OVER w) * 100 AS bps_1,
       (value - lag(value, 12) OVER w) * 100 AS bps_12
FROM pts
WINDOW w AS (PARTITION BY series_id ORDER BY period)
