-- one value per series and period: latest fetch wins, then a value, then the greatest value
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at, source
  FROM observations
  WHERE series_id IS NOT NULL AND trim(series_id) <> '' AND period IS NOT NULL AND fetched_at IS NOT NULL
    AND source IS NOT NULL AND trim(source) <> ''
)
SELECT series_id, period, value, fetched_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, period
                               ORDER BY fetched_at DESC, value IS NULL, value DESC, source DESC) AS rn
  FROM obs) WHERE rn = 1
