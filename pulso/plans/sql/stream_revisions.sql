-- daily values after arrivals within five days of their date
WITH daily AS (
  SELECT DISTINCT m.series_id FROM catalog, unnest(measures) AS u(m) WHERE freq = 'daily'
), c AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations
  WHERE series_id IN (SELECT series_id FROM daily) AND CAST(fetched_at AS DATE) <= period + INTERVAL 5 DAY
)
SELECT series_id, period,
       arg_max(value, (fetched_at, value)) FILTER (WHERE value IS NOT NULL) AS value,
       max(fetched_at) AS fetched_at
FROM c GROUP BY series_id, period
