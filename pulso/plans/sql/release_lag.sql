-- days from each announced release to the first value of its reference period
WITH rel AS (
  SELECT DISTINCT k.indicator_id, c.release_date, c.reference_period
  FROM calendar c JOIN catalog k ON k.source = c.source AND k.event = c.event
  WHERE c.reference_period IS NOT NULL
), meas AS (
  SELECT DISTINCT indicator_id, measures[u.i].series_id AS series_id
  FROM catalog, unnest(range(1, len(measures) + 1)) AS u(i)
), first AS (
  SELECT r.indicator_id, r.reference_period, min(o.fetched_at) AS first_seen
  FROM (SELECT DISTINCT indicator_id, reference_period FROM rel) r
  JOIN meas USING (indicator_id)
  JOIN observations o ON o.series_id = meas.series_id AND o.period = r.reference_period
  WHERE o.value IS NOT NULL AND NOT isnan(o.value)
  GROUP BY r.indicator_id, r.reference_period
)
SELECT rel.indicator_id, rel.reference_period, rel.release_date, first.first_seen,
       CAST(datediff('day', rel.release_date, CAST(first.first_seen AS DATE)) AS INTEGER) AS lag_days
FROM rel LEFT JOIN first USING (indicator_id, reference_period)
