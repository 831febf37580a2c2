-- latest complete gap per fuel and the mean of the last 252
WITH l AS (
  SELECT 'diesel' AS fuel, date, diesel_pct AS pct, diesel_brl AS brl FROM gap_history
  UNION ALL SELECT 'gasolina', date, gasolina_pct, gasolina_brl FROM gap_history
), cl AS (
  SELECT l.* FROM l JOIN gap_history g USING (date)
  WHERE g.diesel_pct IS NOT NULL AND g.diesel_brl IS NOT NULL AND g.gasolina_pct IS NOT NULL AND g.gasolina_brl IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY fuel ORDER BY date DESC) AS rk FROM cl)
SELECT fuel, arg_max(date, date) AS date, CAST(trunc(arg_max(pct, date)) AS BIGINT) AS gap_pct,
       arg_max(brl, date) AS brl,
       CASE WHEN count(*) FILTER (WHERE rk <= 252) = 252 THEN avg(pct) FILTER (WHERE rk <= 252) END AS mean_252,
       CASE WHEN arg_max(pct, date) >= 0 THEN 'up' ELSE 'down' END AS direction, NULL AS text
FROM r GROUP BY fuel
