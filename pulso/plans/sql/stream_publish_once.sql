-- posted attempts per indicator and day, first posting of each month marked
WITH c AS (
  SELECT source, indicator_id, run_date, count(*) AS attempts FROM ledger
  WHERE posted AND indicator_id IS NOT NULL GROUP BY ALL
)
SELECT *, run_date = min(run_date) OVER (PARTITION BY source, indicator_id, date_trunc('month', run_date)) AS first_of_month
FROM c
