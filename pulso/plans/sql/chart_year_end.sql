-- stock chart rows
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
), s AS (SELECT indicator_id, period, value / 1e6 AS value FROM sp WHERE report_kind = 'stock' AND pos = 1),
info AS (
  SELECT indicator_id, max(period) AS last, max(period) FILTER (WHERE value IS NOT NULL) AS last_nn FROM s GROUP BY ALL
), years AS (
  SELECT indicator_id, last, last_nn, unnest(range(2019, year(last) + 1)) AS year FROM info
), y AS (
  SELECT indicator_id, year(period) AS year, arg_max(value, period) AS value FROM s
  WHERE value IS NOT NULL GROUP BY ALL
)
SELECT years.indicator_id, CAST(years.year AS INTEGER) AS year, y.value,
       CASE WHEN years.year = year(last) THEN strftime(last_nn, '%m/%Y') ELSE CAST(years.year AS VARCHAR) END AS x_label
FROM years LEFT JOIN y USING (indicator_id, year)
