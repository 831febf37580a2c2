-- statuses of the stats_office feed on 2026-12-15 (report text not compared)
WITH due AS (
  SELECT c.source, k.indicator_id, c.reference_period, any_value(k.report_kind) AS report_kind
  FROM calendar c JOIN catalog k ON k.source = c.source AND k.event = c.event
  WHERE c.release_date = DATE '2026-12-15' AND c.source = 'stats_office'
  GROUP BY c.source, k.indicator_id, c.reference_period
), done AS (
  SELECT DISTINCT source, indicator_id FROM ledger
  WHERE run_date = DATE '2026-12-15' AND posted AND indicator_id IS NOT NULL
), obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations WHERE fetched_at < TIMESTAMP '2026-12-16 00:00:00'
), pts AS (
  SELECT series_id, period, value FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
), meas AS (
  SELECT indicator_id, measures[u.i].series_id AS series_id
  FROM catalog, unnest(range(1, len(measures) + 1)) AS u(i)
), latest AS (
  SELECT indicator_id, max(period) FILTER (WHERE value IS NOT NULL) AS latest_period, count(value) AS points
  FROM meas JOIN pts USING (series_id) GROUP BY indicator_id
)
SELECT due.source, due.indicator_id, due.reference_period,
  CASE WHEN done.indicator_id IS NOT NULL THEN 'already_published'
       WHEN coalesce(latest.points, 0) = 0 THEN 'no_data'
       WHEN NOT (latest.latest_period IS NOT NULL AND latest.latest_period = due.reference_period) THEN 'stale'
       WHEN due.report_kind NOT IN ('rates','components','fiscal','balance','percent','flow','stock','index','grouped','counts') THEN 'error'
       ELSE 'published' END AS status,
  NULL AS text
FROM due LEFT JOIN done USING (source, indicator_id) LEFT JOIN latest USING (indicator_id)
