-- published figures that differ from what was known at the end of their run day
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at FROM observations
), posted AS (
  SELECT DISTINCT source, indicator_id, reference_period, run_date FROM ledger
  WHERE posted AND reference_period IS NOT NULL
), figures AS (
  SELECT indicator_id, reference_period, run_date, multiplier, CAST(u.i AS INTEGER) AS pos,
         measures[u.i].label AS label, measures[u.i].series_id AS series_id
  FROM posted JOIN catalog USING (source, indicator_id), unnest(range(1, len(measures) + 1)) AS u(i)
), fetched AS (
  SELECT f.*, o.period, o.value, o.fetched_at < f.run_date + INTERVAL 1 DAY AS early,
         row_number() OVER (PARTITION BY f.indicator_id, reference_period, run_date, pos, o.period
                            ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rank_now,
         row_number() OVER (PARTITION BY f.indicator_id, reference_period, run_date, pos, o.period,
                                         o.fetched_at < f.run_date + INTERVAL 1 DAY
                            ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rank_early
  FROM figures f JOIN obs o ON o.series_id = f.series_id
                           AND date_trunc('month', o.period) = date_trunc('month', f.reference_period)
), sums AS (
  SELECT indicator_id, reference_period, run_date, pos, label, multiplier,
         sum(value) FILTER (WHERE early AND rank_early = 1) AS value_then,
         sum(value) FILTER (WHERE rank_now = 1) AS value_now
  FROM fetched GROUP BY ALL
)
SELECT indicator_id, reference_period, run_date, pos, label,
       value_then * multiplier AS value_then, value_now * multiplier AS value_now
FROM sums WHERE value_then IS NOT NULL AND (value_now IS NULL OR abs(value_now - value_then) > 0.001)
