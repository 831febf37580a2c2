-- line chart rows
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
  SELECT *, row_number() OVER (PARTITION BY indicator_id, pos ORDER BY period DESC) AS rk
  FROM sp WHERE report_kind IN ('rates', 'index')
)
SELECT indicator_id, label AS measure, period, value, rk = 1 AS is_last
FROM r WHERE rk <= CASE WHEN report_kind = 'rates' THEN 61 ELSE 60 END
