-- credit report figures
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
), m AS (
  SELECT *, CASE WHEN pos > 1 THEN (value / nullif(lag(value, 1) OVER w, 0) - 1) * 100 END AS pct_1,
         CASE WHEN pos > 1 THEN (value / nullif(lag(value, 12) OVER w, 0) - 1) * 100 END AS pct_12,
         row_number() OVER (PARTITION BY indicator_id, pos ORDER BY period DESC) AS rk
  FROM sp WHERE report_kind = 'components'
  WINDOW w AS (PARTITION BY indicator_id, pos ORDER BY period),
       w1 AS (PARTITION BY indicator_id, pos ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
       w0 AS (PARTITION BY indicator_id, pos ORDER BY period ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING)
)
SELECT indicator_id, pos, label, period, value AS level, pct_1, pct_12,
       CASE WHEN pct_1 > 0 THEN 'up' WHEN pct_1 <= 0 THEN 'down' END AS direction, NULL AS text
FROM m WHERE rk = 1
