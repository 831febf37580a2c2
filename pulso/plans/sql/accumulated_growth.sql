-- last twelve rows over the twelve before, minus one, in percent
WITH obs AS (
  SELECT series_id, period, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, fetched_at
  FROM observations
), pts AS (
  SELECT series_id, period, value, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, period
                                 ORDER BY fetched_at DESC, value IS NULL, value DESC) AS rn
    FROM obs) WHERE rn = 1
)
SELECT series_id, period, value,
       (CASE WHEN count(value) OVER w1 = 12 THEN sum(value) OVER w1 END
        / nullif(CASE WHEN count(value) OVER w0 = 12 THEN sum(value) OVER w0 END, 0) - 1) * 100 AS acc_12
FROM pts
WINDOW w1 AS (PARTITION BY series_id ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
       w0 AS (PARTITION BY series_id ORDER BY period ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING)
