-- days in the adjustment zone per fuel and year
WITH l AS (
  SELECT 'diesel' AS fuel, date, diesel_pct AS pct, diesel_brl AS brl FROM gap_history
  UNION ALL SELECT 'gasolina', date, gasolina_pct, gasolina_brl FROM gap_history
), cl AS (
  SELECT l.* FROM l JOIN gap_history g USING (date)
  WHERE g.diesel_pct IS NOT NULL AND g.diesel_brl IS NOT NULL AND g.gasolina_pct IS NOT NULL AND g.gasolina_brl IS NOT NULL
)
SELECT fuel, CAST(year(date) AS INTEGER) AS year, count(*) AS days, count(*) FILTER (WHERE pct < -20) AS zone_days,
       count(*) FILTER (WHERE pct < -20) / count(*) AS share
FROM l WHERE pct IS NOT NULL GROUP BY ALL
