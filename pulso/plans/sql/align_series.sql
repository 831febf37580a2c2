-- measures side by side per indicator and period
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
)
SELECT indicator_id, period,
       max(value) FILTER (WHERE pos = 1) AS m1, max(value) FILTER (WHERE pos = 2) AS m2,
       max(value) FILTER (WHERE pos = 3) AS m3, max(value) FILTER (WHERE pos = 4) AS m4,
       max(value) FILTER (WHERE pos = 5) AS m5
FROM sp GROUP BY indicator_id, period
