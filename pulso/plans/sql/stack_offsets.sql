-- base of each stacked bar part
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
), parts AS (
  SELECT *,
    CASE WHEN report_kind = 'components' AND pos IN (2, 3) THEN 'level'
         WHEN report_kind = 'fiscal' AND pos IN (1, 3) THEN 'monthly'
         WHEN report_kind = 'fiscal' AND pos IN (2, 4) THEN 'twelve_months' END AS panel,
    CASE WHEN report_kind = 'components' THEN pos - 1 WHEN pos <= 2 THEN 1 ELSE 2 END AS part
  FROM sp WHERE report_kind IN ('components', 'fiscal')
)
SELECT a.indicator_id, a.panel, a.label, a.period, a.value,
  CASE WHEN a.part = 1 THEN 0.0
       WHEN a.report_kind = 'fiscal' THEN least(coalesce(b.value, 0), 0)
       ELSE coalesce(b.value, 0) END AS base
FROM parts a LEFT JOIN parts b
  ON b.indicator_id = a.indicator_id AND b.panel = a.panel AND b.period = a.period AND b.part = 1
WHERE a.panel IS NOT NULL
