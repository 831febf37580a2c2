-- money stock report figures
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
), s AS (
  SELECT *, lag(value) OVER (PARTITION BY indicator_id ORDER BY period) AS prev,
         row_number() OVER (PARTITION BY indicator_id ORDER BY period DESC) AS rk
  FROM sp WHERE report_kind = 'stock' AND pos = 1
), l AS (SELECT * FROM s WHERE rk = 1)
SELECT l.indicator_id, l.period, l.value / 1e6 AS level,
       (l.value / nullif(l.prev, 0) - 1) * 100 AS pct_1,
       (l.value / nullif(y.value, 0) - 1) * 100 AS pct_yoy,
       (l.value / nullif(b1.value, 0) - 1) * 100 AS vs_2022_12,
       (l.value / nullif(b2.value, 0) - 1) * 100 AS vs_2019_12, NULL AS text
FROM l
LEFT JOIN s y ON y.indicator_id = l.indicator_id AND y.period = CAST(l.period - INTERVAL 12 MONTH AS DATE)
LEFT JOIN s b1 ON b1.indicator_id = l.indicator_id AND b1.period = DATE '2022-12-01'
LEFT JOIN s b2 ON b2.indicator_id = l.indicator_id AND b2.period = DATE '2019-12-01'
