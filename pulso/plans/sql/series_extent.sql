-- date span, value range and axis bounds of every series
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations
), pts AS (
  SELECT series_id, period, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
)
SELECT series_id, min(period) AS first_period, max(period) AS last_period,
       min(value) AS min_value, max(value) AS max_value,
       floor(min(value) / 5) * 5 AS axis_low, ceil(max(value) / 5) * 5 AS axis_high,
       count(*) AS points, count(value) AS non_null
FROM pts GROUP BY series_id
