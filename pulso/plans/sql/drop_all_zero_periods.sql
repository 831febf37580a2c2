-- monthly counts without months where every offence of a region is zero
WITH u AS (
  SELECT region, offence, make_date(year, m.i, 1) AS period,
         [janeiro, fevereiro, marco, abril, maio, junho, julho, agosto, setembro, outubro, novembro, dezembro][m.i] AS count
  FROM offence_months, range(1, 13) AS m(i)
), c AS (
  SELECT region, offence, CAST(period AS DATE) AS period, max(count) AS count FROM u GROUP BY ALL
), z AS (
  SELECT region, period FROM c GROUP BY ALL HAVING bool_and(coalesce(count = 0, false))
)
SELECT c.* FROM c WHERE NOT EXISTS (SELECT 1 FROM z WHERE z.region = c.region AND z.period = c.period)
