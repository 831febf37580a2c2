-- flow chart rows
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
), d AS (SELECT * FROM sp WHERE report_kind = 'flow' AND pos = 1),
span AS (
  SELECT indicator_id, date_trunc('month', min(period)) AS m0, date_trunc('month', max(period)) AS m1,
         max(period) AS last_point FROM d GROUP BY indicator_id
), months AS (
  SELECT indicator_id, last_point, CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
), sums AS (
  SELECT indicator_id, CAST(date_trunc('month', period) AS DATE) AS month, sum(value) AS total FROM d GROUP BY ALL
), t AS (
  SELECT months.indicator_id, last_day(months.month) AS month_end, coalesce(sums.total, 0) AS value, last_point,
         row_number() OVER (PARTITION BY months.indicator_id ORDER BY months.month DESC) AS rk
  FROM months LEFT JOIN sums USING (indicator_id, month)
)
SELECT indicator_id, month_end, value, CASE WHEN value > 0 THEN 'positive' WHEN value < 0 THEN 'negative' WHEN value = 0 THEN 'zero' END AS sign_class, last_point FROM t WHERE rk <= 13
