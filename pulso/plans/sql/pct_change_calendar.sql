-- change against the points exactly one and twelve calendar months back
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations
), pts AS (
  SELECT series_id, period, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
), daily AS (
  SELECT DISTINCT m.series_id FROM catalog, unnest(measures) AS u(m) WHERE freq = 'daily'
), monthly AS (
  SELECT * FROM pts
  WHERE series_id NOT IN (SELECT series_id FROM daily)
    AND series_id NOT IN (SELECT series_id FROM pts WHERE day(period) <> 1)
)
SELECT a.series_id, a.period, a.value,
       (a.value / nullif(b.value, 0) - 1) * 100 AS mom,
       (a.value / nullif(c.value, 0) - 1) * 100 AS yoy
FROM monthly a
LEFT JOIN monthly b ON b.series_id = a.series_id AND b.period = a.period - INTERVAL 1 MONTH
LEFT JOIN monthly c ON c.series_id = a.series_id AND c.period = a.period - INTERVAL 12 MONTH
