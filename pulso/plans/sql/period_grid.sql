-- tick dates of line charts
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations
), pts AS (
  SELECT series_id, period, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
), meas AS (
  SELECT indicator_id, source, report_kind, chart_kind, freq, unit, multiplier, transform,
         CAST(u.i AS INTEGER) AS pos, measures[u.i].label AS label, measures[u.i].series_id AS series_id
  FROM catalog, unnest(range(1, len(measures) + 1)) AS u(i)
), sp AS (
  SELECT meas.*, pts.period, pts.value * meas.multiplier AS value
  FROM meas JOIN pts USING (series_id)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY indicator_id, pos ORDER BY period DESC) AS rk
  FROM sp WHERE report_kind IN ('rates', 'index')
), rng AS (
  SELECT indicator_id, min(period) AS a, max(period) AS b FROM r
  WHERE rk <= CASE WHEN report_kind = 'rates' THEN 61 ELSE 60 END GROUP BY indicator_id
), t AS (
  SELECT indicator_id, a AS d FROM rng UNION SELECT indicator_id, b FROM rng
  UNION SELECT indicator_id, CAST(unnest(generate_series(date_trunc('month', a), b, INTERVAL 4 MONTH)) AS DATE) FROM rng
)
SELECT t.indicator_id, list(DISTINCT d ORDER BY d) AS ticks
FROM t JOIN rng USING (indicator_id) WHERE d >= a GROUP BY t.indicator_id
