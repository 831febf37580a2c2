-- offence feed statuses on 2026-12-15 (report text not compared)
WITH u AS (
  SELECT region, make_date(year, m.i, 1) AS period,
         [janeiro, fevereiro, marco, abril, maio, junho, julho, agosto, setembro, outubro, novembro, dezembro][m.i] AS count
  FROM offence_months, range(1, 13) AS m(i)
  WHERE lower(trim(offence)) = 'roubo - outros' AND region IN ('estado', 'capital')
), c AS (
  SELECT region, CAST(period AS DATE) AS period, max(count) AS count FROM u GROUP BY ALL
), kept AS (
  SELECT * FROM c WHERE period NOT IN (
    SELECT period FROM c GROUP BY period HAVING bool_and(coalesce(count = 0, false)))
), per AS (
  SELECT region, max(period) AS reference_period, count(count) AS points FROM kept GROUP BY region
), done AS (
  SELECT DISTINCT indicator_id AS region FROM ledger
  WHERE source = 'public_safety' AND posted AND run_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31'
), regions(region) AS (
  VALUES ('estado'), ('capital')
)
SELECT regions.region, per.reference_period,
  CASE WHEN regions.region IN (SELECT region FROM done WHERE region IS NOT NULL) THEN 'already_published'
       WHEN coalesce(per.points, 0) = 0 THEN 'no_data'
       WHEN per.reference_period IS DISTINCT FROM DATE '2026-11-01' THEN 'stale'
       ELSE 'published' END AS status,
  NULL AS text
FROM regions LEFT JOIN per USING (region)
