-- per source, whether everything due on 2026-12-15 is already posted
WITH due AS (
  SELECT c.source, k.indicator_id, c.event, c.reference_period, min(c.release_time) AS release_time
  FROM calendar c JOIN catalog k ON k.source = c.source AND k.event = c.event
  WHERE c.release_date = DATE '2026-12-15'
  GROUP BY ALL
), done AS (
  SELECT DISTINCT source, indicator_id FROM ledger
  WHERE run_date = DATE '2026-12-15' AND posted AND indicator_id IS NOT NULL
), d AS (
  SELECT due.*, done.indicator_id IS NOT NULL AS already FROM due LEFT JOIN done USING (source, indicator_id)
)
SELECT source, count(DISTINCT indicator_id) AS due, count(DISTINCT indicator_id) FILTER (WHERE already) AS done,
       count(DISTINCT indicator_id) = count(DISTINCT indicator_id) FILTER (WHERE already) AS complete
FROM d GROUP BY source
