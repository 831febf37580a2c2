-- monthly totals of daily catalog series, empty months as zero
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
), span AS (
  SELECT series_id, date_trunc('month', min(period)) AS m0, date_trunc('month', max(period)) AS m1 FROM d GROUP BY series_id
), months AS (
  SELECT series_id, CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
), sums AS (
  SELECT series_id, CAST(date_trunc('month', period) AS DATE) AS month, sum(value) AS total FROM d GROUP BY ALL
)
SELECT months.series_id, last_day(months.month) AS month_end, coalesce(sums.total, 0) AS total
FROM months LEFT JOIN sums USING (series_id, month)
