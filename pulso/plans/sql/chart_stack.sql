-- credit chart rows
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations
), pts AS (
  SELECT series_id, period, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
), meas AS (
  SELECT indicator_id, source, report_kind, unit, multiplier, CAST(u.i AS INTEGER) AS pos,
         measures[u.i].label AS label, measures[u.i].series_id AS series_id
  FROM catalog, unnest(range(1, len(measures) + 1)) AS u(i)
), sp AS (
  SELECT meas.*, pts.period, pts.value * meas.multiplier AS value
  FROM meas JOIN pts USING (series_id)
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY indicator_id ORDER BY period DESC) AS prk FROM sp
), r AS (SELECT * FROM ranked WHERE report_kind = 'components' AND prk <= 13)
SELECT a.indicator_id, 'stack' AS panel, a.label AS measure, a.period, a.value,
       CASE WHEN a.pos = 2 THEN 0.0 ELSE coalesce(m2.value, 0) END AS base,
       CASE WHEN a.pos = 2 THEN 0.0 ELSE coalesce(m2.value, 0) END + a.value / 2 AS label_pos,
       m1.value AS total
FROM r a
LEFT JOIN r m2 ON m2.indicator_id = a.indicator_id AND m2.period = a.period AND m2.pos = 2
LEFT JOIN r m1 ON m1.indicator_id = a.indicator_id AND m1.period = a.period AND m1.pos = 1
WHERE a.pos IN (2, 3)
