-- when each announced release's reference period first had a value
WITH rel AS (
  SELECT DISTINCT k.indicator_id, c.reference_period
  FROM calendar c JOIN catalog k ON k.source = c.source AND k.event = c.event
  WHERE c.reference_period IS NOT NULL
), meas AS (
  SELECT DISTINCT indicator_id, measures[u.i].series_id AS series_id
  FROM catalog, unnest(range(1, len(measures) + 1)) AS u(i)
)
SELECT rel.indicator_id, rel.reference_period, min(o.fetched_at) AS first_seen
FROM rel JOIN meas USING (indicator_id)
JOIN observations o ON o.series_id = meas.series_id AND o.period = rel.reference_period
WHERE o.value IS NOT NULL AND NOT isnan(o.value)
GROUP BY rel.indicator_id, rel.reference_period
