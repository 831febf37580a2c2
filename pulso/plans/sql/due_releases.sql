-- indicators due on 2026-12-15
WITH due AS (
  SELECT c.source, k.indicator_id, c.event, c.reference_period, min(c.release_time) AS release_time
  FROM calendar c JOIN catalog k ON k.source = c.source AND k.event = c.event
  WHERE c.release_date = DATE '2026-12-15'
  GROUP BY ALL
)
SELECT source, indicator_id, event, reference_period, release_time FROM due
