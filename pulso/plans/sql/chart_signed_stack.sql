-- fiscal chart rows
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
), r AS (
  SELECT *, CASE WHEN pos IN (1, 3) THEN 'monthly' WHEN pos IN (2, 4) THEN 'twelve_months' END AS panel,
         CASE WHEN pos <= 2 THEN 1 ELSE 2 END AS part
  FROM ranked WHERE report_kind = 'fiscal' AND prk <= 13 AND pos <= 4
), b AS (
  SELECT a.*, CASE WHEN a.part = 1 THEN 0.0 ELSE least(coalesce(f.value, 0), 0) END AS base
  FROM r a LEFT JOIN r f ON f.indicator_id = a.indicator_id AND f.panel = a.panel AND f.period = a.period AND f.part = 1
)
SELECT indicator_id, panel, label AS measure, period, value, base,
       CASE WHEN abs(value) > 10 THEN base + value ELSE 0.0 END AS label_pos, CASE WHEN value > 0 THEN 'positive' WHEN value < 0 THEN 'negative' WHEN value = 0 THEN 'zero' END AS sign_class
FROM b
