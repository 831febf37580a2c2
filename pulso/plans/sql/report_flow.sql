-- currency flow report figures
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
), d AS (SELECT * FROM sp WHERE report_kind = 'flow' AND pos = 1),
last AS (SELECT indicator_id, max(period) AS period FROM d GROUP BY indicator_id),
t AS (
  SELECT d.indicator_id, last.period,
         coalesce(sum(value) FILTER (WHERE date_trunc('month', d.period) = date_trunc('month', last.period)), 0) AS month_total,
         coalesce(sum(value) FILTER (WHERE date_trunc('month', d.period) > date_trunc('month', last.period) - INTERVAL 12 MONTH), 0) AS total_12
  FROM d JOIN last USING (indicator_id) GROUP BY d.indicator_id, last.period
)
SELECT indicator_id, period, month_total, total_12,
       CASE WHEN month_total > 0 THEN 'inflow' ELSE 'outflow' END AS month_direction,
       CASE WHEN total_12 > 0 THEN 'inflow' ELSE 'outflow' END AS direction_12, NULL AS text
FROM t
