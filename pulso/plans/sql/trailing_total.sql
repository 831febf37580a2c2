-- latest month total and twelve-month total of daily catalog series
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
), d AS (
  SELECT * FROM pts WHERE series_id IN (SELECT series_id FROM daily)
), last AS (
  SELECT series_id, max(period) AS last_period FROM d GROUP BY series_id
), t AS (
  SELECT d.series_id, last.last_period,
         coalesce(sum(value) FILTER (WHERE date_trunc('month', period) = date_trunc('month', last_period)), 0) AS month_total,
         coalesce(sum(value) FILTER (WHERE date_trunc('month', period) > date_trunc('month', last_period) - INTERVAL 12 MONTH), 0) AS total_12
  FROM d JOIN last USING (series_id) GROUP BY d.series_id, last.last_period
)
SELECT series_id, last_period, month_total, total_12,
       CASE WHEN month_total > 0 THEN 'inflow' ELSE 'outflow' END AS month_direction,
       CASE WHEN total_12 > 0 THEN 'inflow' ELSE 'outflow' END AS direction_12
FROM t
