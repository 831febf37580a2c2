-- state and capital counts of one offence on the months both have
WITH u AS (
  SELECT region, offence, make_date(year, m.i, 1) AS period,
         [janeiro, fevereiro, marco, abril, maio, junho, julho, agosto, setembro, outubro, novembro, dezembro][m.i] AS count
  FROM offence_months, range(1, 13) AS m(i)
), c AS (
  SELECT region, CAST(period AS DATE) AS period, max(count) AS count, count(*) AS n FROM u
  WHERE lower(trim(offence)) = 'roubo - outros' AND region IN ('estado', 'capital') GROUP BY ALL
)
SELECT e.period, e.count AS estado, k.count AS capital
FROM c e JOIN c k ON e.period = k.period AND e.region = 'estado' AND k.region = 'capital'
