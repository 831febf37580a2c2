-- last non-null value of each year, every year from first to last
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations
), pts AS (
  SELECT series_id, period, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
), span AS (
  SELECT series_id, year(min(period)) AS y0, year(max(period)) AS y1 FROM pts GROUP BY series_id
), years AS (
  SELECT series_id, unnest(range(y0, y1 + 1)) AS y FROM span
), last_nn AS (
  SELECT series_id, year(period) AS y, arg_max(value, period) AS value
  FROM pts WHERE value IS NOT NULL GROUP BY series_id, year(period)
)
SELECT years.series_id, make_date(CAST(years.y AS INTEGER), 12, 31) AS year_end, last_nn.value
FROM years LEFT JOIN last_nn USING (series_id, y)
