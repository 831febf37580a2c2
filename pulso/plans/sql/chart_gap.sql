-- rows behind the daily gap chart
WITH l AS (
  SELECT 'diesel' AS fuel, date, diesel_pct AS pct, diesel_brl AS brl FROM gap_history
  UNION ALL SELECT 'gasolina', date, gasolina_pct, gasolina_brl FROM gap_history
), cl AS (
  SELECT l.* FROM l JOIN gap_history g USING (date)
  WHERE g.diesel_pct IS NOT NULL AND g.diesel_brl IS NOT NULL AND g.gasolina_pct IS NOT NULL AND g.gasolina_brl IS NOT NULL
)
SELECT fuel, date, pct AS value, pct < -20 AS in_zone, date = max(date) OVER (PARTITION BY fuel) AS is_last,
       CASE WHEN pct >= 0 THEN 'positive' ELSE 'negative' END AS sign_class,
       floor(min(pct) OVER (PARTITION BY fuel) / 5) * 5 AS axis_low,
       ceil(max(pct) OVER (PARTITION BY fuel) / 5) * 5 AS axis_high
FROM cl
