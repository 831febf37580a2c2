-- builder and status per catalog indicator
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
), hp AS (
  SELECT meas.indicator_id, bool_or(pts.value IS NOT NULL) AS has_points
  FROM meas LEFT JOIN pts USING (series_id) GROUP BY meas.indicator_id
)
SELECT c.indicator_id,
  CASE WHEN c.report_kind IN ('rates','components','fiscal','balance','percent','flow','stock','index','grouped','counts')
       THEN c.report_kind END AS builder,
  c.chart_kind, coalesce(hp.has_points, false) AS has_points,
  CASE WHEN c.report_kind NOT IN ('rates','components','fiscal','balance','percent','flow','stock','index','grouped','counts')
       THEN 'error' WHEN NOT coalesce(hp.has_points, false) THEN 'no_data' ELSE 'ok' END AS status
FROM catalog c LEFT JOIN hp USING (indicator_id)
