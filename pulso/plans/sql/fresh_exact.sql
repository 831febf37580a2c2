-- whether each due release has data for exactly its reference period
WITH due AS (
  SELECT c.source, k.indicator_id, c.event, c.reference_period, min(c.release_time) AS release_time
  FROM calendar c JOIN catalog k ON k.source = c.source AND k.event = c.event
  WHERE c.release_date = DATE '2026-12-15'
  GROUP BY ALL
), obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations WHERE fetched_at < TIMESTAMP '2026-12-16 00:00:00'
), pts AS (
  SELECT series_id, period, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
), meas AS (
  SELECT indicator_id, source, report_kind, multiplier, CAST(u.i AS INTEGER) AS pos,
         measures[u.i].label AS label, measures[u.i].series_id AS series_id
  FROM catalog, unnest(range(1, len(measures) + 1)) AS u(i)
), latest AS (
  SELECT indicator_id, max(period) FILTER (WHERE value IS NOT NULL) AS latest_period, count(value) AS points
  FROM meas JOIN pts USING (series_id) GROUP BY indicator_id
)
SELECT due.indicator_id, due.reference_period, latest.latest_period,
       coalesce(latest.latest_period = due.reference_period, false) AS fresh
FROM due LEFT JOIN latest USING (indicator_id)
