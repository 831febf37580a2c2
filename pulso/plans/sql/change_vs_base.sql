-- latest stock level against fixed base dates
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
), s AS (SELECT * FROM sp WHERE report_kind = 'stock' AND pos = 1)
SELECT indicator_id, arg_max(period, period) AS period, arg_max(value, period) AS value,
  (arg_max(value, period) / nullif(max(value) FILTER (WHERE period = DATE '2022-12-01'), 0) - 1) * 100 AS vs_2022_12,
  (arg_max(value, period) / nullif(max(value) FILTER (WHERE period = DATE '2019-12-01'), 0) - 1) * 100 AS vs_2019_12
FROM s GROUP BY indicator_id
