-- every release handed over, with its ledger state and the last earlier day it was posted
WITH sent AS (
  SELECT source, indicator_id, reference_period, run_date, count(*) AS copies FROM outbox GROUP BY ALL
), state AS (
  SELECT sent.*,
         (SELECT count(*) FROM ledger l WHERE l.source = sent.source AND l.indicator_id = sent.indicator_id
            AND l.run_date = sent.run_date) AS attempts,
         (SELECT count(*) FROM ledger l WHERE l.source = sent.source AND l.indicator_id = sent.indicator_id
            AND l.run_date = sent.run_date AND l.posted) AS posted
  FROM sent
), named AS (
  SELECT source, indicator_id, reference_period, run_date, copies, attempts,
         CASE WHEN attempts = 0 THEN 'missing' WHEN posted > 0 THEN 'posted' ELSE 'failed' END AS ledger_state
  FROM state
)
SELECT named.*, (SELECT max(b.run_date) FROM named b
                 WHERE b.source = named.source AND b.indicator_id = named.indicator_id
                   AND b.reference_period = named.reference_period AND b.run_date < named.run_date
                   AND b.ledger_state = 'posted') AS posted_before
FROM named
