-- whether each indicator was posted in the month up to 2026-12-15
WITH runs AS (
  SELECT source, indicator_id, max(run_date) AS last_run FROM ledger
  WHERE posted AND indicator_id IS NOT NULL AND run_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-15'
  GROUP BY ALL
)
SELECT c.indicator_id, runs.last_run IS NOT NULL AS posted_this_month, runs.last_run
FROM catalog c LEFT JOIN runs USING (source, indicator_id)
